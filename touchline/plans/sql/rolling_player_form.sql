SELECT appearance_id, player_id, date,
  CAST(COUNT(*) OVER w AS INTEGER) AS prior_appearances,
  CAST(COALESCE(SUM(goals) OVER w, 0) AS BIGINT) AS form_goals,
  CAST(COALESCE(SUM(minutes_played) OVER w, 0) AS BIGINT) AS form_minutes
FROM appearances_stage WHERE date IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY date, game_id, appearance_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)

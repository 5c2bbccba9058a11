SELECT player_id, player_club_id AS club_id, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS appearances,
  CAST(SUM(minutes_played) AS BIGINT) AS minutes, CAST(SUM(goals) AS BIGINT) AS goals
FROM appearances_stage GROUP BY player_id, player_club_id

SELECT competition_id, season_start, CAST(rnk AS INTEGER) AS rank, player_id, goals, appearances, minutes
FROM (
  SELECT *, row_number() OVER (PARTITION BY competition_id, season_start
                               ORDER BY goals DESC, minutes ASC NULLS LAST, player_id ASC) AS rnk
  FROM (
    SELECT competition_id, CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS season_start,
      player_id, CAST(SUM(goals) AS BIGINT) AS goals, COUNT(*) AS appearances,
      CAST(SUM(minutes_played) AS BIGINT) AS minutes
    FROM appearances_stage WHERE date IS NOT NULL
    GROUP BY ALL
  ) WHERE goals > 0
) WHERE rnk <= 10

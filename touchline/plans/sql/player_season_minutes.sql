SELECT player_id, season_start, COUNT(*) AS appearances, CAST(SUM(minutes_played) AS BIGINT) AS minutes,
  CAST(SUM(goals) AS BIGINT) AS goals, CAST(SUM(assists) AS BIGINT) AS assists,
  SUM(goals) * 90 / NULLIF(SUM(minutes_played), 0) AS goals_per_90
FROM (SELECT *, CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS season_start
      FROM appearances_stage)
GROUP BY player_id, season_start

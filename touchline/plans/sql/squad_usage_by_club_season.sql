SELECT player_club_id AS club_id, season_start, COUNT(DISTINCT player_id) AS players_used, COUNT(*) AS appearances,
  CAST(SUM(minutes_played) AS BIGINT) AS minutes, SUM(minutes_played) / COUNT(DISTINCT player_id) AS minutes_per_player
FROM (SELECT *, CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS season_start
      FROM appearances_stage WHERE date IS NOT NULL)
GROUP BY player_club_id, season_start

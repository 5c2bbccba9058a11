WITH credits AS (
  SELECT home_club_manager_name AS manager_name, home_club_id AS club_id, home_club_goals AS gf, away_club_goals AS ga
  FROM games_stage
  UNION ALL
  SELECT away_club_manager_name, away_club_id, away_club_goals, home_club_goals FROM games_stage
)
SELECT manager_name, COUNT(*) AS matches, COUNT(*) FILTER (WHERE gf > ga) AS wins,
  COUNT(*) FILTER (WHERE gf = ga) AS draws, COUNT(*) FILTER (WHERE gf < ga) AS losses,
  COUNT(DISTINCT club_id) AS clubs
FROM credits WHERE manager_name IS NOT NULL AND manager_name <> 'Unknown'
GROUP BY manager_name

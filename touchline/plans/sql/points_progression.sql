WITH scored AS (
  SELECT * FROM games_stage
  WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
    AND competition_id IN (SELECT competition_id FROM competitions_stage WHERE type = 'domestic_league')
), club_sides AS (
  SELECT competition_id, season, home_club_id AS club_id, game_id, date, home_club_goals AS gf, away_club_goals AS ga FROM scored
  UNION ALL
  SELECT competition_id, season, away_club_id, game_id, date, away_club_goals, home_club_goals FROM scored
)
SELECT competition_id, season, club_id, game_id, date,
  CAST(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS BIGINT) AS points,
  CAST(row_number() OVER (PARTITION BY competition_id, season, club_id ORDER BY date, game_id) AS INTEGER) AS match_number,
  CAST(SUM(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) OVER (
       PARTITION BY competition_id, season, club_id ORDER BY date, game_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_points
FROM club_sides

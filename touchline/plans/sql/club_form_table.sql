WITH scored AS (
  SELECT * FROM games_stage
  WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
), club_sides AS (
  SELECT home_club_id AS club_id, game_id, date, home_club_goals AS gf, away_club_goals AS ga FROM scored
  UNION ALL SELECT away_club_id, game_id, date, away_club_goals, home_club_goals FROM scored
), pointed AS (
  SELECT *, CAST(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS BIGINT) AS points FROM club_sides
)
SELECT club_id, game_id, date, points,
  CAST(COUNT(*) OVER w AS INTEGER) AS form_games,
  CAST(COALESCE(SUM(points) OVER w, 0) AS BIGINT) AS form_points,
  CAST(COALESCE(SUM(gf) OVER w, 0) AS BIGINT) AS form_goals_for,
  CAST(COALESCE(SUM(ga) OVER w, 0) AS BIGINT) AS form_goals_against
FROM pointed
WINDOW w AS (PARTITION BY club_id ORDER BY date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)

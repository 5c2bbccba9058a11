WITH scored AS (
  SELECT * FROM games_stage
  WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
    AND competition_id IN (SELECT competition_id FROM competitions_stage WHERE type = 'domestic_league')
), club_sides AS (
  SELECT competition_id, season, home_club_id AS club_id, home_club_goals AS gf, away_club_goals AS ga FROM scored
  UNION ALL
  SELECT competition_id, season, away_club_id, away_club_goals, home_club_goals FROM scored
), totals AS (
  SELECT competition_id, season, club_id,
    COUNT(*) FILTER (WHERE gf > ga) AS won, COUNT(*) FILTER (WHERE gf = ga) AS drawn,
    COUNT(*) FILTER (WHERE gf < ga) AS lost, CAST(SUM(gf) AS BIGINT) AS goals_for, CAST(SUM(ga) AS BIGINT) AS goals_against
  FROM club_sides GROUP BY competition_id, season, club_id
)
SELECT competition_id, season, club_id, won + drawn + lost AS played, won, drawn, lost, goals_for, goals_against,
  goals_for - goals_against AS goal_difference, 3 * won + drawn AS points,
  CAST(row_number() OVER (PARTITION BY competition_id, season
       ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, club_id ASC) AS INTEGER) AS position
FROM totals

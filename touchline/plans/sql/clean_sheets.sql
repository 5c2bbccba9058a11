WITH scored AS (
  SELECT * FROM games_stage
  WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
), club_sides AS (
  SELECT season, home_club_id AS club_id, home_club_goals AS gf, away_club_goals AS ga FROM scored
  UNION ALL SELECT season, away_club_id, away_club_goals, home_club_goals FROM scored
)
SELECT club_id, season, COUNT(*) AS matches, COUNT(*) FILTER (WHERE ga = 0) AS clean_sheets,
  COUNT(*) FILTER (WHERE gf = 0) AS failed_to_score, COUNT(*) FILTER (WHERE ga = 0) / COUNT(*) AS clean_sheet_share
FROM club_sides GROUP BY club_id, season

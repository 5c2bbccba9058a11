SELECT g.competition_id, g.season, COUNT(*) AS games,
  COUNT(*) FILTER (WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL) AS scored_games,
  CAST(SUM(home_club_goals + away_club_goals) AS BIGINT) AS total_goals,
  SUM(home_club_goals + away_club_goals)
    / NULLIF(COUNT(*) FILTER (WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL), 0) AS goals_per_game,
  COUNT(*) FILTER (WHERE attendance >= 0) AS attended_games,
  AVG(attendance) FILTER (WHERE attendance >= 0) AS avg_attendance,
  MAX(c.distinct_clubs) AS distinct_clubs
FROM games_stage AS g
JOIN (
  SELECT competition_id, season, COUNT(DISTINCT club) AS distinct_clubs
  FROM (SELECT competition_id, season, home_club_id AS club FROM games_stage
        UNION ALL SELECT competition_id, season, away_club_id FROM games_stage)
  GROUP BY competition_id, season
) AS c ON c.competition_id = g.competition_id AND c.season IS NOT DISTINCT FROM g.season
GROUP BY g.competition_id, g.season

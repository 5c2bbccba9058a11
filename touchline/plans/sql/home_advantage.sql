SELECT competition_id, season, COUNT(*) AS matches,
  COUNT(*) FILTER (WHERE home_club_goals > away_club_goals) AS home_wins,
  COUNT(*) FILTER (WHERE home_club_goals = away_club_goals) AS draws,
  COUNT(*) FILTER (WHERE home_club_goals < away_club_goals) AS away_wins,
  COUNT(*) FILTER (WHERE home_club_goals > away_club_goals) / COUNT(*) AS home_win_share,
  CASE WHEN SUM(home_club_goals + away_club_goals) = 0 THEN NULL
       ELSE SUM(home_club_goals) / SUM(home_club_goals + away_club_goals) END AS home_goal_share
FROM games_stage
WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
GROUP BY competition_id, season

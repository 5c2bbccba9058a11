SELECT game_id, home_club_goals, away_club_goals, home_goal_events, away_goal_events,
  home_goal_events = home_club_goals AND away_goal_events = away_club_goals AS consistent
FROM (
  SELECT g.game_id, g.home_club_goals, g.away_club_goals,
    (SELECT COUNT(*) FROM game_events_stage AS e WHERE e.game_id = g.game_id AND e.type = 'Goals'
       AND e.club_id = g.home_club_id) AS home_goal_events,
    (SELECT COUNT(*) FROM game_events_stage AS e WHERE e.game_id = g.game_id AND e.type = 'Goals'
       AND e.club_id = g.away_club_id) AS away_goal_events
  FROM games_stage AS g
  WHERE g.home_club_goals IS NOT NULL AND g.away_club_goals IS NOT NULL
)

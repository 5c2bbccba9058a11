SELECT player_id, COUNT(DISTINCT game_id) AS games,
  COUNT(*) FILTER (WHERE type = 'starting_lineup') AS starts,
  COUNT(*) FILTER (WHERE type = 'substitutes') AS bench,
  COUNT(*) FILTER (WHERE type IS NULL OR type NOT IN ('starting_lineup', 'substitutes')) AS unknown_role,
  COUNT(*) FILTER (WHERE team_captain = 1) AS captaincies
FROM game_lineups_stage GROUP BY player_id

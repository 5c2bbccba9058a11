SELECT 'competitions' AS entity, CAST(SUM(n) AS BIGINT) AS valid_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE versions > 1) AS conflicting_keys,
  COUNT(*) FILTER (WHERE n > 1) - COUNT(*) FILTER (WHERE versions > 1) AS exact_keys,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS removed_rows
FROM (SELECT competition_id, COUNT(*) AS n, COUNT(DISTINCT r) AS versions
      FROM (SELECT competition_id, competitions AS r FROM competitions WHERE competition_id IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL AND country_id IS NOT NULL AND confederation IS NOT NULL) GROUP BY competition_id)
UNION ALL
SELECT 'clubs' AS entity, CAST(SUM(n) AS BIGINT) AS valid_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE versions > 1) AS conflicting_keys,
  COUNT(*) FILTER (WHERE n > 1) - COUNT(*) FILTER (WHERE versions > 1) AS exact_keys,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS removed_rows
FROM (SELECT club_id, COUNT(*) AS n, COUNT(DISTINCT r) AS versions
      FROM (SELECT club_id, clubs AS r FROM clubs WHERE club_id IS NOT NULL AND name IS NOT NULL AND domestic_competition_id IS NOT NULL) GROUP BY club_id)
UNION ALL
SELECT 'players' AS entity, CAST(SUM(n) AS BIGINT) AS valid_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE versions > 1) AS conflicting_keys,
  COUNT(*) FILTER (WHERE n > 1) - COUNT(*) FILTER (WHERE versions > 1) AS exact_keys,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS removed_rows
FROM (SELECT player_id, COUNT(*) AS n, COUNT(DISTINCT r) AS versions
      FROM (SELECT player_id, players AS r FROM players WHERE player_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND country_of_citizenship IS NOT NULL AND current_club_id IS NOT NULL) GROUP BY player_id)
UNION ALL
SELECT 'games' AS entity, CAST(SUM(n) AS BIGINT) AS valid_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE versions > 1) AS conflicting_keys,
  COUNT(*) FILTER (WHERE n > 1) - COUNT(*) FILTER (WHERE versions > 1) AS exact_keys,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS removed_rows
FROM (SELECT game_id, COUNT(*) AS n, COUNT(DISTINCT r) AS versions
      FROM (SELECT game_id, games AS r FROM games WHERE game_id IS NOT NULL AND competition_id IS NOT NULL AND date IS NOT NULL AND home_club_id IS NOT NULL AND away_club_id IS NOT NULL) GROUP BY game_id)
UNION ALL
SELECT 'club_games' AS entity, CAST(SUM(n) AS BIGINT) AS valid_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE versions > 1) AS conflicting_keys,
  COUNT(*) FILTER (WHERE n > 1) - COUNT(*) FILTER (WHERE versions > 1) AS exact_keys,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS removed_rows
FROM (SELECT game_id, COUNT(*) AS n, COUNT(DISTINCT r) AS versions
      FROM (SELECT game_id, club_games AS r FROM club_games WHERE game_id IS NOT NULL AND club_id IS NOT NULL AND opponent_id IS NOT NULL) GROUP BY game_id)
UNION ALL
SELECT 'appearances' AS entity, CAST(SUM(n) AS BIGINT) AS valid_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE versions > 1) AS conflicting_keys,
  COUNT(*) FILTER (WHERE n > 1) - COUNT(*) FILTER (WHERE versions > 1) AS exact_keys,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS removed_rows
FROM (SELECT appearance_id, COUNT(*) AS n, COUNT(DISTINCT r) AS versions
      FROM (SELECT appearance_id, appearances AS r FROM appearances WHERE appearance_id IS NOT NULL AND game_id IS NOT NULL AND player_id IS NOT NULL AND player_club_id IS NOT NULL AND competition_id IS NOT NULL) GROUP BY appearance_id)
UNION ALL
SELECT 'game_lineups' AS entity, CAST(SUM(n) AS BIGINT) AS valid_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE versions > 1) AS conflicting_keys,
  COUNT(*) FILTER (WHERE n > 1) - COUNT(*) FILTER (WHERE versions > 1) AS exact_keys,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS removed_rows
FROM (SELECT game_lineups_id, COUNT(*) AS n, COUNT(DISTINCT r) AS versions
      FROM (SELECT game_lineups_id, game_lineups AS r FROM game_lineups WHERE game_lineups_id IS NOT NULL AND game_id IS NOT NULL AND club_id IS NOT NULL AND player_id IS NOT NULL) GROUP BY game_lineups_id)
UNION ALL
SELECT 'game_events' AS entity, CAST(SUM(n) AS BIGINT) AS valid_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE versions > 1) AS conflicting_keys,
  COUNT(*) FILTER (WHERE n > 1) - COUNT(*) FILTER (WHERE versions > 1) AS exact_keys,
  CAST(SUM(n) - COUNT(*) AS BIGINT) AS removed_rows
FROM (SELECT game_event_id, COUNT(*) AS n, COUNT(DISTINCT r) AS versions
      FROM (SELECT game_event_id, game_events AS r FROM game_events WHERE game_event_id IS NOT NULL AND game_id IS NOT NULL AND club_id IS NOT NULL AND player_id IS NOT NULL) GROUP BY game_event_id)

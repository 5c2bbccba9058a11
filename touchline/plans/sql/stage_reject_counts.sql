SELECT entity, raw_rows, raw_rows - valid_rows AS rejected_rows, valid_rows - stage_rows AS duplicate_rows, stage_rows
FROM (
  SELECT 'competitions' AS entity, (SELECT COUNT(*) FROM competitions) AS raw_rows,
    (SELECT COUNT(*) FROM competitions WHERE competition_id IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL
       AND country_id IS NOT NULL AND confederation IS NOT NULL) AS valid_rows,
    (SELECT COUNT(*) FROM competitions_stage) AS stage_rows
  UNION ALL
  SELECT 'clubs', (SELECT COUNT(*) FROM clubs),
    (SELECT COUNT(*) FROM clubs WHERE club_id IS NOT NULL AND name IS NOT NULL AND domestic_competition_id IS NOT NULL),
    (SELECT COUNT(*) FROM clubs_stage)
  UNION ALL
  SELECT 'players', (SELECT COUNT(*) FROM players),
    (SELECT COUNT(*) FROM players WHERE player_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
       AND country_of_citizenship IS NOT NULL AND current_club_id IS NOT NULL),
    (SELECT COUNT(*) FROM players_stage)
  UNION ALL
  SELECT 'games', (SELECT COUNT(*) FROM games),
    (SELECT COUNT(*) FROM games WHERE game_id IS NOT NULL AND competition_id IS NOT NULL AND date IS NOT NULL
       AND home_club_id IS NOT NULL AND away_club_id IS NOT NULL),
    (SELECT COUNT(*) FROM games_stage)
  UNION ALL
  SELECT 'club_games', (SELECT COUNT(*) FROM club_games),
    (SELECT COUNT(*) FROM club_games WHERE game_id IS NOT NULL AND club_id IS NOT NULL AND opponent_id IS NOT NULL),
    (SELECT COUNT(*) FROM club_games_stage)
  UNION ALL
  SELECT 'appearances', (SELECT COUNT(*) FROM appearances),
    (SELECT COUNT(*) FROM appearances WHERE appearance_id IS NOT NULL AND game_id IS NOT NULL AND player_id IS NOT NULL
       AND player_club_id IS NOT NULL AND competition_id IS NOT NULL),
    (SELECT COUNT(*) FROM appearances_stage)
  UNION ALL
  SELECT 'game_lineups', (SELECT COUNT(*) FROM game_lineups),
    (SELECT COUNT(*) FROM game_lineups WHERE game_lineups_id IS NOT NULL AND game_id IS NOT NULL AND club_id IS NOT NULL
       AND player_id IS NOT NULL),
    (SELECT COUNT(*) FROM game_lineups_stage)
  UNION ALL
  SELECT 'game_events', (SELECT COUNT(*) FROM game_events),
    (SELECT COUNT(*) FROM game_events WHERE game_event_id IS NOT NULL AND game_id IS NOT NULL AND club_id IS NOT NULL
       AND player_id IS NOT NULL),
    (SELECT COUNT(*) FROM game_events_stage)
  UNION ALL
  SELECT 'player_valuations', (SELECT COUNT(*) FROM player_valuations),
    (SELECT COUNT(*) FROM player_valuations WHERE player_id IS NOT NULL AND date IS NOT NULL
       AND market_value_in_eur IS NOT NULL AND NOT isnan(market_value_in_eur)),
    (SELECT COUNT(*) FROM player_valuations_stage)
  UNION ALL
  SELECT 'transfers', (SELECT COUNT(*) FROM transfers),
    (SELECT COUNT(*) FROM transfers WHERE player_id IS NOT NULL AND transfer_date IS NOT NULL
       AND from_club_name IS NOT NULL AND to_club_name IS NOT NULL),
    (SELECT COUNT(*) FROM transfers_stage)
) AS counts

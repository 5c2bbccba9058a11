SELECT relation, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT found) AS orphans,
  COUNT(DISTINCT v) FILTER (WHERE NOT found) AS orphan_keys
FROM (
  SELECT 'games.home_club_id>clubs.club_id' AS relation, CAST(home_club_id AS VARCHAR) AS v,
    home_club_id IN (SELECT club_id FROM clubs_stage) AS found FROM games_stage
    WHERE home_club_id IS NOT NULL AND home_club_id <> -1
  UNION ALL SELECT 'games.away_club_id>clubs.club_id', CAST(away_club_id AS VARCHAR),
    away_club_id IN (SELECT club_id FROM clubs_stage) FROM games_stage WHERE away_club_id IS NOT NULL AND away_club_id <> -1
  UNION ALL SELECT 'appearances.player_club_id>clubs.club_id', CAST(player_club_id AS VARCHAR),
    player_club_id IN (SELECT club_id FROM clubs_stage) FROM appearances_stage
    WHERE player_club_id IS NOT NULL AND player_club_id <> -1
  UNION ALL SELECT 'appearances.player_id>players.player_id', CAST(player_id AS VARCHAR),
    player_id IN (SELECT player_id FROM players_stage) FROM appearances_stage WHERE player_id IS NOT NULL AND player_id <> -1
  UNION ALL SELECT 'appearances.game_id>games.game_id', CAST(game_id AS VARCHAR),
    game_id IN (SELECT game_id FROM games_stage) FROM appearances_stage WHERE game_id IS NOT NULL AND game_id <> -1
  UNION ALL SELECT 'players.current_club_id>clubs.club_id', CAST(current_club_id AS VARCHAR),
    current_club_id IN (SELECT club_id FROM clubs_stage) FROM players_stage
    WHERE current_club_id IS NOT NULL AND current_club_id <> -1
  UNION ALL SELECT 'transfers.player_id>players.player_id', CAST(player_id AS VARCHAR),
    player_id IN (SELECT player_id FROM players_stage) FROM transfers_stage WHERE player_id IS NOT NULL AND player_id <> -1
  UNION ALL SELECT 'clubs.domestic_competition_id>competitions.competition_id', domestic_competition_id,
    domestic_competition_id IN (SELECT competition_id FROM competitions_stage) FROM clubs_stage
    WHERE domestic_competition_id IS NOT NULL AND domestic_competition_id <> '-1'
  UNION ALL SELECT 'game_lineups.game_id>games.game_id', CAST(game_id AS VARCHAR),
    game_id IN (SELECT game_id FROM games_stage) FROM game_lineups_stage WHERE game_id IS NOT NULL AND game_id <> -1
  UNION ALL SELECT 'game_events.game_id>games.game_id', CAST(game_id AS VARCHAR),
    game_id IN (SELECT game_id FROM games_stage) FROM game_events_stage WHERE game_id IS NOT NULL AND game_id <> -1
)
GROUP BY relation

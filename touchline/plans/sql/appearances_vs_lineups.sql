WITH l AS (SELECT DISTINCT game_id, player_id FROM game_lineups_stage),
a AS (SELECT DISTINCT game_id, player_id FROM appearances_stage WHERE game_id IN (SELECT game_id FROM l))
SELECT game_id,
  COUNT(*) FILTER (WHERE in_l) AS lineup_players, COUNT(*) FILTER (WHERE in_a) AS appearance_players,
  COUNT(*) FILTER (WHERE in_l AND in_a) AS in_both, COUNT(*) FILTER (WHERE in_l AND NOT in_a) AS lineup_only,
  COUNT(*) FILTER (WHERE in_a AND NOT in_l) AS appearance_only
FROM (
  SELECT COALESCE(l.game_id, a.game_id) AS game_id, l.player_id IS NOT NULL AS in_l, a.player_id IS NOT NULL AS in_a
  FROM l FULL OUTER JOIN a ON l.game_id = a.game_id AND l.player_id = a.player_id
)
GROUP BY game_id

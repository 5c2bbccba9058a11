SELECT player_assist_id AS assister_id, player_id AS scorer_id, COUNT(*) AS goals, COUNT(DISTINCT game_id) AS games
FROM game_events_stage WHERE type = 'Goals' AND player_assist_id <> -1
GROUP BY player_assist_id, player_id

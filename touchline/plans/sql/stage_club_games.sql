SELECT game_id, club_id, own_goals, COALESCE(own_position, -1) AS own_position,
       COALESCE(own_manager_name, 'Unknown') AS own_manager_name, opponent_id, opponent_goals,
       COALESCE(opponent_position, -1) AS opponent_position,
       COALESCE(opponent_manager_name, 'Unknown') AS opponent_manager_name, hosting
FROM club_games
WHERE game_id IS NOT NULL AND club_id IS NOT NULL AND opponent_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY club_id ASC NULLS LAST, own_goals ASC NULLS LAST, own_position ASC NULLS LAST,
             own_manager_name ASC NULLS LAST, opponent_id ASC NULLS LAST, opponent_goals ASC NULLS LAST,
             opponent_position ASC NULLS LAST, opponent_manager_name ASC NULLS LAST, hosting ASC NULLS LAST) = 1

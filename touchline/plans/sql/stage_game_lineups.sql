SELECT game_lineups_id, game_id, player_id, club_id, COALESCE(type, 'Unknown') AS type,
       COALESCE(position, 'Unknown') AS position, COALESCE(number, -1) AS number,
       COALESCE(team_captain, -1) AS team_captain
FROM game_lineups
WHERE game_lineups_id IS NOT NULL AND game_id IS NOT NULL AND club_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_lineups_id
    ORDER BY date ASC NULLS LAST, game_id ASC NULLS LAST, player_id ASC NULLS LAST, club_id ASC NULLS LAST,
             player_name ASC NULLS LAST, type ASC NULLS LAST, position ASC NULLS LAST, number ASC NULLS LAST,
             team_captain ASC NULLS LAST) = 1

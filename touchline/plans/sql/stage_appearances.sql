SELECT appearance_id, game_id, player_id, player_club_id, date, competition_id,
       yellow_cards, red_cards, goals, assists, minutes_played
FROM appearances
WHERE appearance_id IS NOT NULL AND game_id IS NOT NULL AND player_id IS NOT NULL
  AND player_club_id IS NOT NULL AND competition_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY appearance_id
    ORDER BY game_id ASC NULLS LAST, player_id ASC NULLS LAST, player_club_id ASC NULLS LAST,
             player_current_club_id ASC NULLS LAST, date ASC NULLS LAST, player_name ASC NULLS LAST,
             competition_id ASC NULLS LAST, yellow_cards ASC NULLS LAST, red_cards ASC NULLS LAST,
             goals ASC NULLS LAST, assists ASC NULLS LAST, minutes_played ASC NULLS LAST) = 1

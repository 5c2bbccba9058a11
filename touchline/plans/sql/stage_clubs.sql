SELECT club_id, club_code, name, domestic_competition_id, squad_size, stadium_name, stadium_seats,
       COALESCE(coach_name, 'Unknown') AS coach_name
FROM clubs
WHERE club_id IS NOT NULL AND name IS NOT NULL AND domestic_competition_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY club_id
    ORDER BY club_code ASC NULLS LAST, name ASC NULLS LAST, domestic_competition_id ASC NULLS LAST,
             total_market_value ASC NULLS LAST, squad_size ASC NULLS LAST, average_age ASC NULLS LAST,
             foreigners_number ASC NULLS LAST, foreigners_percentage ASC NULLS LAST,
             national_team_players ASC NULLS LAST, stadium_name ASC NULLS LAST, stadium_seats ASC NULLS LAST,
             net_transfer_record ASC NULLS LAST, coach_name ASC NULLS LAST, last_season ASC NULLS LAST,
             filename ASC NULLS LAST, url ASC NULLS LAST) = 1

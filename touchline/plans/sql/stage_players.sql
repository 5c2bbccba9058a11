SELECT player_id, first_name, last_name, last_season, current_club_id,
       COALESCE(country_of_birth, 'Unknown') AS country_of_birth, country_of_citizenship, date_of_birth,
       COALESCE(sub_position, 'Unknown') AS sub_position, position, COALESCE(foot, 'Unknown') AS foot,
       COALESCE(height_in_cm, 0) AS height_in_cm,
       COALESCE(contract_expiration_date, TIMESTAMP '2099-12-31 23:59:59') AS contract_expiration_date,
       COALESCE(market_value_in_eur, 0) AS market_value_in_eur
FROM players
WHERE player_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND country_of_citizenship IS NOT NULL AND current_club_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id
    ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, name ASC NULLS LAST,
             last_season ASC NULLS LAST, current_club_id ASC NULLS LAST, player_code ASC NULLS LAST,
             country_of_birth ASC NULLS LAST, city_of_birth ASC NULLS LAST,
             country_of_citizenship ASC NULLS LAST, date_of_birth ASC NULLS LAST, sub_position ASC NULLS LAST,
             position ASC NULLS LAST, foot ASC NULLS LAST, height_in_cm ASC NULLS LAST,
             contract_expiration_date ASC NULLS LAST, agent_name ASC NULLS LAST, image_url ASC NULLS LAST,
             url ASC NULLS LAST, current_club_domestic_competition_id ASC NULLS LAST,
             current_club_name ASC NULLS LAST, market_value_in_eur ASC NULLS LAST,
             highest_market_value_in_eur ASC NULLS LAST) = 1

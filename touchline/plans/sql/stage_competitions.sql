SELECT competition_id, name, sub_type, type, country_id,
       COALESCE(country_name, 'International') AS country_name,
       COALESCE(domestic_league_code, 'INT') AS domestic_league_code, confederation
FROM competitions
WHERE competition_id IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL
  AND country_id IS NOT NULL AND confederation IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY competition_id
    ORDER BY competition_code ASC NULLS LAST, name ASC NULLS LAST, sub_type ASC NULLS LAST,
             type ASC NULLS LAST, country_id ASC NULLS LAST, country_name ASC NULLS LAST,
             domestic_league_code ASC NULLS LAST, confederation ASC NULLS LAST, url ASC NULLS LAST) = 1

SELECT l.competition_id, l.country_name,
  COUNT(*) FILTER (WHERE p.country_of_citizenship = l.country_name) AS national,
  COUNT(*) FILTER (WHERE p.country_of_citizenship <> l.country_name) AS "foreign",
  COUNT(*) FILTER (WHERE p.country_of_citizenship <> l.country_name) / COUNT(*) AS foreign_share
FROM competitions_stage AS l
JOIN clubs_stage AS c ON c.domestic_competition_id = l.competition_id
JOIN players_stage AS p ON p.current_club_id = c.club_id
WHERE l.type = 'domestic_league'
GROUP BY l.competition_id, l.country_name

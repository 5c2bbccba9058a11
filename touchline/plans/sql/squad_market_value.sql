SELECT c.club_id, c.name AS club_name, COUNT(p.player_id) AS players,
  CAST(COALESCE(SUM(p.market_value_in_eur), 0) AS BIGINT) AS total_value, MAX(p.market_value_in_eur) AS max_value,
  SUM(p.market_value_in_eur) / NULLIF(COUNT(p.player_id), 0) AS avg_value
FROM clubs_stage AS c LEFT JOIN players_stage AS p ON p.current_club_id = c.club_id
GROUP BY c.club_id, c.name

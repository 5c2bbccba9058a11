SELECT current_club_id AS club_id, CAST(year(contract_expiration_date) AS INTEGER) AS year, COUNT(*) AS players,
  CAST(SUM(market_value_in_eur) AS BIGINT) AS market_value
FROM players_stage WHERE CAST(contract_expiration_date AS DATE) <> DATE '2099-12-31'
GROUP BY ALL

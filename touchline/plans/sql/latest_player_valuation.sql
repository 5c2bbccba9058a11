SELECT player_id, MIN(date) AS first_date, MAX(date) AS latest_date,
  MAX(market_value_in_eur) FILTER (WHERE date = latest) AS latest_value, COUNT(*) AS valuations
FROM (SELECT *, MAX(date) OVER (PARTITION BY player_id) AS latest FROM player_valuations_stage)
GROUP BY player_id

SELECT CAST(year(date) AS INTEGER) AS year, COUNT(*) AS valuations, COUNT(DISTINCT player_id) AS players,
  AVG(market_value_in_eur) AS mean_value, quantile_cont(market_value_in_eur, 0.5) AS median_value
FROM player_valuations_stage GROUP BY ALL

SELECT player_id, date, market_value_in_eur
FROM player_valuations
WHERE player_id IS NOT NULL AND date IS NOT NULL AND market_value_in_eur IS NOT NULL
  AND NOT isnan(market_value_in_eur)

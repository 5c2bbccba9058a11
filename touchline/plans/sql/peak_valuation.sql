SELECT player_id, peak_value, MIN(date) FILTER (WHERE market_value_in_eur = peak_value) AS peak_date,
  MAX(market_value_in_eur) FILTER (WHERE date = latest) AS latest_value,
  peak_value - MAX(market_value_in_eur) FILTER (WHERE date = latest) AS drop_from_peak
FROM (SELECT *, MAX(market_value_in_eur) OVER (PARTITION BY player_id) AS peak_value,
             MAX(date) OVER (PARTITION BY player_id) AS latest
      FROM player_valuations_stage)
GROUP BY player_id, peak_value

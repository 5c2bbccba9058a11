SELECT player_id, date, value, previous_date, previous_value, value - previous_value AS change,
  (value - previous_value) / NULLIF(previous_value, 0) AS pct_change
FROM (
  SELECT player_id, date, value,
    lag(date) OVER (PARTITION BY player_id ORDER BY date) AS previous_date,
    lag(value) OVER (PARTITION BY player_id ORDER BY date) AS previous_value
  FROM (SELECT player_id, date, MAX(market_value_in_eur) AS value FROM player_valuations_stage GROUP BY ALL)
)

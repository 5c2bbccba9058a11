SELECT t.player_id, t.transfer_date, t.from_club_name, t.to_club_name, t.transfer_fee,
  v.date AS valuation_date, v.value AS valuation_eur
FROM transfers_stage AS t
ASOF LEFT JOIN (SELECT player_id, date, MAX(market_value_in_eur) AS value FROM player_valuations_stage GROUP BY ALL) AS v
  ON v.player_id = t.player_id AND v.date <= t.transfer_date

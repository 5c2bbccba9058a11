WITH daily AS (
  SELECT player_id, date, MAX(market_value_in_eur) AS value FROM player_valuations_stage GROUP BY ALL
), before AS (
  SELECT t.player_id, t.transfer_date, t.from_club_name, t.to_club_name, t.transfer_fee,
         t.transfer_date + INTERVAL 365 DAY AS later_date, v.value AS value_before
  FROM transfers_stage AS t
  ASOF LEFT JOIN daily AS v ON v.player_id = t.player_id AND v.date <= t.transfer_date
)
SELECT b.player_id, b.transfer_date, b.from_club_name, b.to_club_name, b.transfer_fee, b.value_before,
       a.value AS value_after, a.value - b.value_before AS value_change
FROM before AS b
ASOF LEFT JOIN daily AS a ON a.player_id = b.player_id AND a.date >= b.later_date

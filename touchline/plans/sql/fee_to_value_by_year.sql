SELECT CAST(year(transfer_date) AS INTEGER) AS year, COUNT(*) AS transfers, CAST(SUM(transfer_fee) AS BIGINT) AS total_fee,
  CAST(SUM(market_value_in_eur) AS BIGINT) AS total_value, SUM(transfer_fee) / SUM(market_value_in_eur) AS fee_to_value
FROM transfers_stage WHERE transfer_fee > 0 AND market_value_in_eur > 0
GROUP BY ALL

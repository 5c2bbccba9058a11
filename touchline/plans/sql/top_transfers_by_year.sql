SELECT year, CAST(rnk AS INTEGER) AS rank, player_id, transfer_date, from_club_name, to_club_name, transfer_fee
FROM (
  SELECT *, CAST(year(transfer_date) AS INTEGER) AS year,
    row_number() OVER (PARTITION BY year(transfer_date)
                       ORDER BY transfer_fee DESC, transfer_date, player_id, from_club_name, to_club_name) AS rnk
  FROM transfers_stage WHERE transfer_fee > 0
) WHERE rnk <= 10

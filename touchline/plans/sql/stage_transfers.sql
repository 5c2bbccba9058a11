SELECT player_id, transfer_date, from_club_name, to_club_name, COALESCE(transfer_fee, -1) AS transfer_fee,
       COALESCE(market_value_in_eur, -1) AS market_value_in_eur
FROM transfers
WHERE player_id IS NOT NULL AND transfer_date IS NOT NULL AND from_club_name IS NOT NULL
  AND to_club_name IS NOT NULL

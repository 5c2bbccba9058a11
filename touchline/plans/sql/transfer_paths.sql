SELECT player_id,
  first(from_club_name ORDER BY transfer_date, to_club_name, from_club_name) AS first_from_club,
  list(to_club_name ORDER BY transfer_date, to_club_name, from_club_name) AS path,
  COUNT(*) AS moves, MIN(transfer_date) AS first_date, MAX(transfer_date) AS last_date
FROM transfers_stage GROUP BY player_id

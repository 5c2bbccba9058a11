SELECT player_club_id AS club_id, season_start, COUNT(*) AS appearances,
  CAST(COALESCE(SUM(yellow_cards), 0) AS BIGINT) AS yellow_cards, CAST(COALESCE(SUM(red_cards), 0) AS BIGINT) AS red_cards,
  (COALESCE(SUM(yellow_cards), 0) + COALESCE(SUM(red_cards), 0)) / COUNT(*) AS cards_per_appearance
FROM (SELECT *, CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS season_start
      FROM appearances_stage)
GROUP BY player_club_id, season_start

SELECT type, band, COUNT(*) AS events, COUNT(DISTINCT game_id) AS games
FROM (SELECT type, game_id,
        CAST(CASE WHEN minute <= 15 THEN 1 WHEN minute <= 30 THEN 2 WHEN minute <= 45 THEN 3
                  WHEN minute <= 60 THEN 4 WHEN minute <= 75 THEN 5 ELSE 6 END AS INTEGER) AS band
      FROM game_events_stage WHERE minute IS NOT NULL)
GROUP BY type, band

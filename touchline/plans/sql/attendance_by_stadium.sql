SELECT stadium, COUNT(*) AS games, CAST(SUM(attendance) AS BIGINT) AS total_attendance,
  MAX(attendance) AS max_attendance, SUM(attendance) / COUNT(*) AS avg_attendance
FROM games_stage
WHERE stadium IS NOT NULL AND stadium <> 'Unknown' AND attendance >= 0
GROUP BY stadium

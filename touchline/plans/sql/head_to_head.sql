WITH scored AS (
  SELECT least(home_club_id, away_club_id) AS club_low, greatest(home_club_id, away_club_id) AS club_high,
    CASE WHEN home_club_id < away_club_id THEN home_club_goals ELSE away_club_goals END AS lg,
    CASE WHEN home_club_id < away_club_id THEN away_club_goals ELSE home_club_goals END AS hg
  FROM games_stage
  WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
)
SELECT club_low, club_high, COUNT(*) AS meetings, COUNT(*) FILTER (WHERE lg > hg) AS low_wins,
  COUNT(*) FILTER (WHERE hg > lg) AS high_wins, COUNT(*) FILTER (WHERE hg = lg) AS draws,
  CAST(SUM(lg) AS BIGINT) AS low_goals, CAST(SUM(hg) AS BIGINT) AS high_goals
FROM scored GROUP BY club_low, club_high

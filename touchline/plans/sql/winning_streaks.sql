WITH scored AS (
  SELECT * FROM games_stage
  WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
), club_sides AS (
  SELECT season, home_club_id AS club_id, game_id, date, home_club_goals AS gf, away_club_goals AS ga FROM scored
  UNION ALL SELECT season, away_club_id, game_id, date, away_club_goals, home_club_goals FROM scored
), marked AS (
  SELECT *,
    SUM(CASE WHEN gf > ga THEN 0 ELSE 1 END) OVER w AS non_wins_before,
    SUM(CASE WHEN gf >= ga THEN 0 ELSE 1 END) OVER w AS losses_before
  FROM club_sides
  WINDOW w AS (PARTITION BY club_id, season ORDER BY date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), win_runs AS (
  SELECT club_id, season, non_wins_before, COUNT(*) FILTER (WHERE gf > ga) AS run FROM marked GROUP BY ALL
), unbeaten_runs AS (
  SELECT club_id, season, losses_before, COUNT(*) FILTER (WHERE gf >= ga) AS run FROM marked GROUP BY ALL
)
SELECT m.club_id, m.season, m.matches,
  CAST(w.longest AS BIGINT) AS longest_win_streak, CAST(u.longest AS BIGINT) AS longest_unbeaten_streak
FROM (SELECT club_id, season, COUNT(*) AS matches FROM club_sides GROUP BY ALL) AS m
JOIN (SELECT club_id, season, MAX(run) AS longest FROM win_runs GROUP BY ALL) AS w
  ON w.club_id = m.club_id AND w.season IS NOT DISTINCT FROM m.season
JOIN (SELECT club_id, season, MAX(run) AS longest FROM unbeaten_runs GROUP BY ALL) AS u
  ON u.club_id = m.club_id AND u.season IS NOT DISTINCT FROM m.season

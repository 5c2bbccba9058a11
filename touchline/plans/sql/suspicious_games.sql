SELECT game_id, date, season, self_match, missing_score, season_mismatch
FROM (
  SELECT game_id, date, season,
    home_club_id = away_club_id AS self_match,
    home_club_goals IS NULL OR away_club_goals IS NULL AS missing_score,
    season IS NULL OR season <> CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS season_mismatch
  FROM games_stage
)
WHERE self_match OR missing_score OR season_mismatch

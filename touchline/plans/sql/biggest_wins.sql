SELECT competition_id, CAST(rnk AS INTEGER) AS rank, game_id, date, home_club_id, away_club_id,
       home_club_goals, away_club_goals, margin
FROM (
  SELECT *, abs(home_club_goals - away_club_goals) AS margin,
    row_number() OVER (PARTITION BY competition_id ORDER BY abs(home_club_goals - away_club_goals) DESC,
                       home_club_goals + away_club_goals DESC, game_id ASC) AS rnk
  FROM games_stage
  WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL AND home_club_id <> away_club_id
)
WHERE rnk <= 10

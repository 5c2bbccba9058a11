WITH refereed AS (SELECT * FROM games_stage WHERE referee IS NOT NULL AND referee <> 'Unknown'),
cards AS (
  SELECT r.referee, CAST(COALESCE(SUM(a.yellow_cards), 0) AS BIGINT) AS yellow_cards,
         CAST(COALESCE(SUM(a.red_cards), 0) AS BIGINT) AS red_cards
  FROM refereed AS r LEFT JOIN appearances_stage AS a ON a.game_id = r.game_id
  GROUP BY r.referee
)
SELECT g.referee, COUNT(*) AS games,
  CAST(SUM(home_club_goals + away_club_goals) AS BIGINT) AS total_goals,
  SUM(home_club_goals + away_club_goals)
    / NULLIF(COUNT(*) FILTER (WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL), 0) AS goals_per_game,
  MAX(c.yellow_cards) AS yellow_cards, MAX(c.red_cards) AS red_cards,
  (MAX(c.yellow_cards) + MAX(c.red_cards)) / COUNT(*) AS cards_per_game
FROM refereed AS g JOIN cards AS c ON c.referee = g.referee
GROUP BY g.referee

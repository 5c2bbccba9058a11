SELECT d.player_id, d.date AS debut_date, d.game_id, d.player_club_id AS club_id, d.competition_id,
  CAST(year(d.date) - year(p.date_of_birth)
       - CASE WHEN month(d.date) < month(p.date_of_birth)
                OR (month(d.date) = month(p.date_of_birth) AND day(d.date) < day(p.date_of_birth)) THEN 1 ELSE 0 END
       AS BIGINT) AS age_years
FROM (
  SELECT * FROM appearances_stage WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY date, game_id, player_club_id, competition_id) = 1
) AS d
LEFT JOIN players_stage AS p ON p.player_id = d.player_id

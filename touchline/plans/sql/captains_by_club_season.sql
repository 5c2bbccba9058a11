WITH captained AS (
  SELECT l.game_id, l.club_id, l.player_id, g.season
  FROM game_lineups_stage AS l JOIN games_stage AS g ON g.game_id = l.game_id
  WHERE l.team_captain = 1
), per_player AS (
  SELECT club_id, season, player_id, COUNT(DISTINCT game_id) AS games FROM captained GROUP BY ALL
), main AS (
  SELECT club_id, season, player_id AS main_captain, games AS main_captain_games FROM per_player
  QUALIFY row_number() OVER (PARTITION BY club_id, season ORDER BY games DESC, player_id ASC) = 1
)
SELECT c.club_id, c.season, c.captain_games, c.captains, m.main_captain, m.main_captain_games
FROM (SELECT club_id, season, COUNT(DISTINCT game_id) AS captain_games, COUNT(DISTINCT player_id) AS captains
      FROM captained GROUP BY ALL) AS c
JOIN main AS m ON m.club_id = c.club_id AND m.season IS NOT DISTINCT FROM c.season

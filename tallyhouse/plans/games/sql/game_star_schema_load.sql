-- Each fact with the attributes of its player, team and game.
WITH kept AS (
    SELECT *
    FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player_id
        ORDER BY team_abbreviation DESC, player_name DESC, start_position DESC,
            comment_text DESC, min_played DESC, fgm DESC, fga DESC, fg3m DESC, fg3a DESC, ftm DESC,
            fta DESC, oreb DESC, dreb DESC, reb DESC, ast DESC, stl DESC, blk DESC, turnovers DESC,
            pf DESC, pts DESC, plus_minus DESC) = 1
),
clubs AS (
    SELECT *
    FROM teams
    QUALIFY row_number() OVER (
        PARTITION BY team_id
        ORDER BY abbreviation DESC, nickname DESC, city DESC, arena DESC, yearfounded DESC) = 1
),
players AS (
    SELECT player_id, coalesce(max(player_name), '-') AS name FROM game_details GROUP BY player_id
)
SELECT game_id, team_id, player_id, game_date_est AS game_date, season, name AS player_name,
    nickname AS team_nickname, city AS team_city, clubs.team_id IS NOT NULL AS team_known, pts
FROM kept JOIN games USING (game_id) JOIN players USING (player_id) LEFT JOIN clubs USING (team_id)

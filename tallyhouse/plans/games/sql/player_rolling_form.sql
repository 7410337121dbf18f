-- Running scoring figures of each player, game by game.
WITH kept AS (
    SELECT *
    FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id
        ORDER BY team_id DESC, team_abbreviation DESC, player_name DESC, start_position DESC,
            comment_text DESC, min_played DESC, fgm DESC, fga DESC, fg3m DESC, fg3a DESC, ftm DESC,
            fta DESC, oreb DESC, dreb DESC, reb DESC, ast DESC, stl DESC, blk DESC, turnovers DESC,
            pf DESC, pts DESC, plus_minus DESC) = 1
)
SELECT player_id, game_id, game_date_est AS game_date, pts,
    (row_number() OVER career)::INT AS game_number,
    (sum(pts) OVER career)::BIGINT AS career_points,
    avg(pts) OVER (career ROWS 4 PRECEDING) AS recent_average,
    (pts <= max(pts) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
        AS is_career_high
FROM kept JOIN games USING (game_id)
WHERE pts IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY game_date_est, game_id)

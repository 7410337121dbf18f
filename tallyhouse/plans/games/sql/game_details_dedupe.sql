-- The greatest line per game and player, with its numbers of copies and versions.
WITH kept AS (
    SELECT *
    FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id
        ORDER BY team_id DESC, team_abbreviation DESC, player_name DESC, start_position DESC,
            comment_text DESC, min_played DESC, fgm DESC, fga DESC, fg3m DESC, fg3a DESC, ftm DESC,
            fta DESC, oreb DESC, dreb DESC, reb DESC, ast DESC, stl DESC, blk DESC, turnovers DESC,
            pf DESC, pts DESC, plus_minus DESC) = 1
),
copies AS (
    SELECT game_id, player_id, count(*) AS copies FROM game_details GROUP BY ALL
),
variants AS (
    SELECT game_id, player_id, count(*) AS variants
    FROM (SELECT DISTINCT * FROM game_details)
    GROUP BY ALL
)
SELECT game_id, player_id, kept.* EXCLUDE (game_id, player_id), copies.copies, variants.variants
FROM kept JOIN copies USING (game_id, player_id) JOIN variants USING (game_id, player_id)

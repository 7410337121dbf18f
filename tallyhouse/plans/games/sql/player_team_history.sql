-- Each player's runs of consecutive games for one team.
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
moves AS (
    SELECT player_id, team_id, game_date_est, game_id,
        team_id IS DISTINCT FROM
            lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date_est, game_id) AS moved
    FROM kept JOIN games USING (game_id)
),
numbered AS (
    SELECT *,
        count_if(moved) OVER (PARTITION BY player_id ORDER BY game_date_est, game_id) AS spell,
        count_if(moved) OVER (PARTITION BY player_id) AS spells
    FROM moves
)
SELECT player_id, spell::INT AS spell, team_id, min(game_date_est) AS start_date,
    max(game_date_est) AS end_date, count(*) AS num_games, bool_or(spell = spells) AS is_current
FROM numbered
GROUP BY player_id, spell, team_id

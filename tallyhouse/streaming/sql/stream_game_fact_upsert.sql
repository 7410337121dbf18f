-- The live game facts once both streams have arrived.
WITH kept AS (
    SELECT *
    FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player_id
        ORDER BY team_abbreviation DESC, player_name DESC, start_position DESC,
            comment_text DESC, min_played DESC, fgm DESC, fga DESC, fg3m DESC, fg3a DESC, ftm DESC,
            fta DESC, oreb DESC, dreb DESC, reb DESC, ast DESC, stl DESC, blk DESC, turnovers DESC,
            pf DESC, pts DESC, plus_minus DESC) = 1
)
SELECT game_id AS dim_game_id, team_id AS dim_team_id, player_id AS dim_player_id,
    game_date_est AS dim_game_date, season AS dim_season, player_name AS dim_player_name,
    team_id = home_team_id AS dim_is_playing_at_home, pts AS m_pts, reb AS m_reb, ast AS m_ast
FROM kept JOIN games USING (game_id)

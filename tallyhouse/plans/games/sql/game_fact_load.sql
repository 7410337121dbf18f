-- One fact per game, team and player of a known game.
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
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(min_played, ' *[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)? *')
            THEN string_split(trim(min_played, ' '), ':') END::DOUBLE[] AS clock
    FROM kept
)
SELECT game_id AS dim_game_id, game_date_est AS dim_game_date, season AS dim_season,
    team_id AS dim_team_id, player_id AS dim_player_id, player_name AS dim_player_name,
    start_position AS dim_start_position,
    team_id = home_team_id AS dim_is_playing_at_home,
    (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
    (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
    (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
    clock[1] + coalesce(clock[2], 0) / 60 AS m_minutes,
    fgm AS m_fgm, fga AS m_fga, fg3m AS m_fg3m, fg3a AS m_fg3a, oreb AS m_oreb, dreb AS m_dreb,
    reb AS m_reb, ast AS m_ast, stl AS m_stl, blk AS m_blk, turnovers, pf AS m_pf, pts AS m_pts,
    plus_minus AS m_plus_minus
FROM timed JOIN games USING (game_id)

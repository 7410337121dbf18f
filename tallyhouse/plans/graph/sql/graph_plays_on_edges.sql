-- One edge from each player to each of their teams.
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
SELECT player_id::TEXT AS subject_identifier, 'player' AS subject_type,
    team_id::TEXT AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
    count(*) AS num_games, sum(pts)::BIGINT AS total_points,
    min(game_date_est) AS first_game_date, max(game_date_est) AS last_game_date
FROM kept LEFT JOIN games USING (game_id)
GROUP BY player_id, team_id

-- All player-pair totals, rebuilt in full, and how many games the latest season adds.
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
meetings AS (
    SELECT game_id, a.player_id AS player, b.player_id AS other, a.pts, b.pts AS other_pts,
        if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type
    FROM kept a JOIN kept b USING (game_id)
    WHERE a.player_id != b.player_id
)
SELECT player AS subject_player_id, other AS object_player_id, edge_type, count(*) AS num_games,
    count(*) FILTER (season = (SELECT max(season) FROM games)) AS added_games,
    sum(pts)::BIGINT AS subject_points, sum(other_pts)::BIGINT AS object_points
FROM meetings LEFT JOIN games USING (game_id)
GROUP BY player, other, edge_type

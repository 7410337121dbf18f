-- Each game's score beside the sum of its players' points.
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
SELECT game_id, pts_home, pts_away,
    (sum(pts) FILTER (team_id = home_team_id))::BIGINT AS box_pts_home,
    (sum(pts) FILTER (team_id = visitor_team_id))::BIGINT AS box_pts_away,
    CASE WHEN count(game_date_est) = 0 THEN 'no_header'
        WHEN count(player_id) = 0 THEN 'no_details'
        WHEN box_pts_home + box_pts_away + pts_home + pts_away IS NULL THEN 'incomplete'
        WHEN pts_home = box_pts_home AND pts_away = box_pts_away THEN 'ok'
        ELSE 'mismatch' END AS status
FROM games FULL JOIN kept USING (game_id)
GROUP BY game_id, pts_home, pts_away

-- Fact totals at four grains.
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
SELECT ['', 'player_team', 'player_season', '', 'team_season', '', '', 'total']
        [1 + grouping(player_id, team_id, season)] AS level,
    player_id, team_id, season, count(*) AS fact_rows, count(DISTINCT game_id) AS num_games,
    sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast
FROM kept JOIN games USING (game_id)
GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id, season), ())
HAVING count(*) > 0

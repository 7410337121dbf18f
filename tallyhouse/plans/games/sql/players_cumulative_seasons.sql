-- Each player's season totals so far, in every season from their first.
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
totals AS (
    SELECT player_id, season, count(*) AS num_games, sum(pts)::BIGINT AS pts,
        sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast
    FROM kept JOIN games USING (game_id)
    GROUP BY player_id, season
)
SELECT player_id, c.season,
    list({'season': t.season, 'num_games': num_games, 'pts': pts, 'reb': reb, 'ast': ast}
        ORDER BY t.season) AS seasons,
    max(t.season) = c.season AS is_active, c.season - max(t.season) AS seasons_idle
FROM totals t JOIN (SELECT DISTINCT season FROM games) c ON t.season <= c.season
GROUP BY player_id, c.season

-- Each player's scoring per season beside that of the season before.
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
seasons AS (
    SELECT player_id, season, count(*) AS games_played, sum(pts)::BIGINT AS total_points,
        total_points / games_played AS points_per_game
    FROM kept JOIN games USING (game_id)
    WHERE pts IS NOT NULL AND season IS NOT NULL
    GROUP BY player_id, season
)
SELECT s.*, p.points_per_game AS previous_points_per_game,
    s.points_per_game / nullif(p.points_per_game, 0) AS scoring_ratio,
    rank() OVER (PARTITION BY s.season ORDER BY s.total_points DESC) AS season_rank
FROM seasons s LEFT JOIN seasons p ON p.player_id = s.player_id AND p.season = s.season - 1

-- Runs of consecutive seasons with the same team and position, rebuilt in full.
WITH states AS (
    SELECT player_id, season, max(team_id) AS team_id, max(start_position) AS start_position
    FROM game_details JOIN games USING (game_id)
    WHERE season IS NOT NULL
    GROUP BY player_id, season
),
islands AS (
    SELECT *,
        season - row_number() OVER (PARTITION BY player_id, team_id, start_position ORDER BY season)
            AS island
    FROM states
)
SELECT player_id, team_id, start_position, min(season) AS start_season, max(season) AS end_season,
    (SELECT max(season) FROM states) AS current_season
FROM islands
GROUP BY player_id, team_id, start_position, island

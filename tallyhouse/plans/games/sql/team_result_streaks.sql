-- Each team's runs of wins and of losses within each season.
WITH sides AS (
    SELECT season, game_date_est, game_id, (home_team_wins = 1) IS TRUE AS home_won,
        unnest([home_team_id, visitor_team_id]) AS team_id, unnest([true, false]) AS at_home
    FROM games
    WHERE season + home_team_id + visitor_team_id + pts_home + pts_away IS NOT NULL
        AND home_team_id != visitor_team_id
),
turns AS (
    SELECT *, home_won = at_home AS won,
        won IS DISTINCT FROM lag(home_won = at_home)
            OVER (PARTITION BY team_id, season ORDER BY game_date_est, game_id) AS turned
    FROM sides
),
numbered AS (
    SELECT *, count_if(turned) OVER (campaign ORDER BY game_date_est, game_id) AS streak,
        count_if(turned) OVER campaign AS streaks
    FROM turns
    WINDOW campaign AS (PARTITION BY team_id, season)
)
SELECT team_id, season, streak::BIGINT AS streak, won, min(game_date_est) AS start_date,
    max(game_date_est) AS end_date, count(*) AS num_games,
    bool_or(streak = streaks) AS ends_season
FROM numbered
GROUP BY team_id, season, streak, won

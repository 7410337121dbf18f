-- All game, player and team vertices with their properties as columns.
WITH clubs AS (
    SELECT *
    FROM teams
    QUALIFY row_number() OVER (
        PARTITION BY team_id
        ORDER BY abbreviation DESC, nickname DESC, city DESC, arena DESC, yearfounded DESC) = 1
)
SELECT game_id::TEXT AS identifier, 'game' AS type, pts_home, pts_away,
    if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team
FROM games
UNION ALL BY NAME
SELECT player_id::TEXT AS identifier, 'player' AS type, max(player_name) AS player_name,
    count(*) AS number_of_games, sum(pts)::BIGINT AS total_points,
    list_sort(list(DISTINCT team_id)) AS teams
FROM game_details
GROUP BY player_id
UNION ALL BY NAME
SELECT team_id::TEXT AS identifier, 'team' AS type, abbreviation, nickname, city, arena,
    yearfounded AS year_founded
FROM clubs

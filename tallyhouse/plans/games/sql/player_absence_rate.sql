-- Per player name, the share of games spent away from the team.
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
SELECT player_name AS dim_player_name, count(*) AS num_games,
    count(*) FILTER (comment_text LIKE '%NWT%') AS num_not_with_team,
    num_not_with_team / num_games AS bail
FROM kept JOIN games USING (game_id)
GROUP BY player_name
ORDER BY bail DESC

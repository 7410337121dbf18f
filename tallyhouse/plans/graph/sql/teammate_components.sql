-- The smallest player and the size of each player's connected group of teammates.
WITH RECURSIVE kept AS (
    SELECT *
    FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id
        ORDER BY team_id DESC, team_abbreviation DESC, player_name DESC, start_position DESC,
            comment_text DESC, min_played DESC, fgm DESC, fga DESC, fg3m DESC, fg3a DESC, ftm DESC,
            fta DESC, oreb DESC, dreb DESC, reb DESC, ast DESC, stl DESC, blk DESC, turnovers DESC,
            pf DESC, pts DESC, plus_minus DESC) = 1
),
mates AS (
    SELECT DISTINCT a.player_id, b.player_id AS mate
    FROM kept a JOIN kept b USING (game_id, team_abbreviation)
    WHERE a.player_id != b.player_id
),
labels(player_id, label) USING KEY (player_id) AS (
    SELECT DISTINCT player_id, player_id FROM kept
    UNION ALL
    SELECT mate, min(sender.label)
    FROM labels sender
    JOIN mates USING (player_id)
    JOIN recurring.labels receiver ON receiver.player_id = mate
    WHERE sender.label < receiver.label
    GROUP BY mate
)
SELECT player_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels

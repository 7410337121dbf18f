-- The closed triangles of teammates around each player.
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
mates AS (
    SELECT DISTINCT a.player_id, b.player_id AS mate
    FROM kept a JOIN kept b USING (game_id, team_abbreviation)
    WHERE a.player_id != b.player_id
),
degrees AS (
    SELECT player_id, count(*) AS degree FROM mates GROUP BY player_id
),
closed AS (
    SELECT x.player_id, count(*) AS found
    FROM mates x
    JOIN mates y ON y.player_id = x.player_id AND x.mate < y.mate
    JOIN mates z ON z.player_id = x.mate AND z.mate = y.mate
    GROUP BY x.player_id
)
SELECT player_id, coalesce(degree, 0) AS teammate_count, coalesce(found, 0) AS triangles,
    triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM (SELECT DISTINCT player_id FROM kept)
LEFT JOIN degrees USING (player_id)
LEFT JOIN closed USING (player_id)

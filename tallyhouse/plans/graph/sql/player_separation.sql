-- Each player's shortest chain of teammates to their group's most experienced player.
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
seniority AS (
    SELECT player_id, row_number() OVER (ORDER BY count(*) DESC, player_id) AS label
    FROM kept
    GROUP BY player_id
),
labels(player_id, label) USING KEY (player_id) AS (
    SELECT player_id, label FROM seniority
    UNION ALL
    SELECT mate, min(sender.label)
    FROM labels sender
    JOIN mates USING (player_id)
    JOIN recurring.labels receiver ON receiver.player_id = mate
    WHERE sender.label < receiver.label
    GROUP BY mate
),
routes(player_id, anchor_id, hops, via_player_id) USING KEY (player_id) AS (
    SELECT player_id, player_id, 0, NULL::BIGINT FROM seniority JOIN labels USING (player_id, label)
    UNION ALL
    SELECT mate, anchor_id, hops + 1, min(player_id)
    FROM routes JOIN mates USING (player_id)
    WHERE mate NOT IN (SELECT player_id FROM recurring.routes)
    GROUP BY mate, anchor_id, hops
)
SELECT * FROM routes

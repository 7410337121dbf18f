-- Each team's record per season.
WITH played AS (
    SELECT *, (home_team_wins = 1) IS TRUE AS home_won
    FROM games
    WHERE COLUMNS(['season', 'home_team_id', 'visitor_team_id', 'pts_home', 'pts_away']) IS NOT NULL
),
sides(team_id, season, at_home, won, scored, conceded) AS (
    SELECT home_team_id, season, true, home_won, pts_home, pts_away FROM played
    UNION ALL
    SELECT visitor_team_id, season, false, NOT home_won, pts_away, pts_home FROM played
),
records AS (
    SELECT team_id, season, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
        count(*) FILTER (won AND at_home) AS home_wins, sum(scored)::BIGINT AS points_for,
        sum(conceded)::BIGINT AS points_against, wins / count(*) AS win_rate
    FROM sides
    GROUP BY team_id, season
)
SELECT r.*, p.win_rate AS previous_win_rate
FROM records r LEFT JOIN records p ON p.team_id = r.team_id AND p.season = r.season - 1

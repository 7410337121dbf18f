"""Checks for jobs that cannot be expressed in SQL: approximations, iterative scores and ML models.

Each check computes the exact result or a baseline by brute force, asserts that the job meets its
accuracy target, and returns the metrics that it compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import run_sql

DEDUPLICATED_VIEW_SQL = """
    CREATE VIEW kept AS
    SELECT game_id, player_id, team_id, team_abbreviation FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id ORDER BY team_id DESC, team_abbreviation DESC) = 1;
"""
PLAYED_VIEW_SQL = """
    CREATE VIEW played AS SELECT * FROM games
    WHERE season + home_team_id + visitor_team_id + pts_home + pts_away IS NOT NULL;
"""
HITS_VIEW_SQL = """
    CREATE VIEW hits AS
    SELECT user_id::TEXT AS user_id, device_id, host AS host_name, event_time::DATE AS day
    FROM web_events WHERE event_time IS NOT NULL;
"""


def player_pagerank(result: pd.DataFrame, data_dir: str) -> dict:
    rosters = _query("SELECT DISTINCT player_id, game_id FROM game_details", data_dir)
    incidence = pd.crosstab(rosters.player_id, rosters.game_id).astype(float)
    weights = incidence.values @ incidence.values.T
    np.fill_diagonal(weights, 0)
    totals = weights.sum(axis=0)
    transition = weights / np.maximum(totals, 1)
    exact = np.linalg.solve(
        np.eye(len(totals)) - 0.85 * transition, np.full(len(totals), 0.15)
    )
    result = result.sort_values("player_id")
    assert list(result.player_id) == list(incidence.index)
    assert list(result.total_weight) == list(totals)
    error = np.abs(result.score.values / exact - 1).max()
    assert error <= 1e-3
    return {"error": error}


def team_strength_ratings(result: pd.DataFrame, data_dir: str) -> dict:
    games = _query(
        PLAYED_VIEW_SQL + "FROM played WHERE home_team_id != visitor_team_id", data_dir
    )
    assert set(result.season) == set(games.season)
    errors = []
    for season, season_games in games.groupby("season"):
        teams = np.union1d(season_games.home_team_id, season_games.visitor_team_id)
        is_home = season_games.home_team_id.values[:, None] == teams
        design = is_home.astype(float) - (
            season_games.visitor_team_id.values[:, None] == teams
        )
        margins = design.T @ (season_games.pts_home - season_games.pts_away).values
        exact = np.linalg.solve(
            design.T @ design + 2 * np.eye(len(teams)), 200 + margins
        )
        ratings = result[result.season == season].sort_values("team_id")
        assert list(ratings.team_id) == list(teams)
        assert list(ratings.num_games) == list(np.abs(design).sum(axis=0))
        assert list(ratings.total_margin) == list(margins)
        errors.append(np.abs(ratings.rating.values / exact - 1).max())
    assert max(errors) <= 1e-4
    return {"error": max(errors)}


def player_communities(result: pd.DataFrame, data_dir: str) -> dict:
    edges = _query(
        DEDUPLICATED_VIEW_SQL
        + """SELECT a.player_id AS a, b.player_id AS b, count(*) AS weight
        FROM kept a JOIN kept b USING (game_id, team_abbreviation)
        WHERE a.player_id != b.player_id GROUP BY ALL""",
        data_dir,
    )
    teams = _query(
        DEDUPLICATED_VIEW_SQL
        + """SELECT player_id, first(team_id ORDER BY games DESC, team_id) AS main_team
        FROM (SELECT player_id, team_id, count(*) AS games FROM kept GROUP BY ALL) GROUP BY ALL""",
        data_dir,
    )
    players = _join_with_exact(result, teams, ["player_id"]).set_index(
        "player_id", drop=False
    )
    degrees = edges.groupby("a").size().reindex(players.index, fill_value=0)
    members = players.groupby("community_id").player_id
    assert (players.teammate_count == degrees).all()
    assert (players.community_id == members.transform("min")).all()
    assert (players.community_size == members.transform("size")).all()
    assert (players.community_size[degrees == 0] == 1).all()
    actual = modularity(edges, players.community_id)
    baseline = modularity(edges, players.main_team)
    assert actual >= baseline - 0.08
    return {"modularity": actual, "by_team": baseline}


def modularity(edges: pd.DataFrame, labels: pd.Series) -> float:
    src_labels = labels[edges.a].values
    dst_labels = labels[edges.b].values
    weights = edges.weight / edges.weight.sum()
    return (
        weights[src_labels == dst_labels].sum()
        - (weights.groupby(src_labels).sum() ** 2).sum()
    )


def active_users_approx(result: pd.DataFrame, data_dir: str) -> dict:
    exact = _query(
        HITS_VIEW_SQL + """WITH active AS (
            SELECT DISTINCT browser_type, user_id, day
            FROM hits JOIN devices USING (device_id) WHERE user_id IS NOT NULL),
        days AS (
            SELECT browser_type, unnest(generate_series(
                min(day), (SELECT max(day) FROM active), INTERVAL 1 DAY))::DATE AS date
            FROM active GROUP BY browser_type)
        SELECT browser_type, date,
            count(DISTINCT user_id) FILTER (date - day BETWEEN 0 AND 6) AS weekly_users,
            count(DISTINCT user_id) FILTER (date - day BETWEEN 0 AND 29) AS monthly_users
        FROM days JOIN active USING (browser_type) GROUP BY ALL""",
        data_dir,
    )
    joined = _join_with_exact(result, exact, ["browser_type", "date"])
    return {
        name: _max_relative_error(joined, name)
        for name in ("weekly_users", "monthly_users")
    }


def host_visitors_approx(result: pd.DataFrame, data_dir: str) -> dict:
    exact = _query(
        HITS_VIEW_SQL
        + """SELECT level, name AS host_name, date_trunc('month', day)::DATE AS month_start,
            count(*) AS hits, count(DISTINCT user_id) AS visitors
        FROM (SELECT unnest(['host', 'all']) AS level, unnest([host_name, '*']) AS name, *
            FROM hits WHERE host_name IS NOT NULL)
        GROUP BY ALL""",
        data_dir,
    )
    joined = _join_with_exact(
        result, exact, ["level", "host_name", "month_start", "hits"]
    )
    return {"visitors": _max_relative_error(joined, "visitors")}


def daily_hits_quantiles(result: pd.DataFrame, data_dir: str) -> dict:
    exact = _query(
        HITS_VIEW_SQL
        + """SELECT day AS date, count(*) AS active_users, max(n) AS max_hits, list(n) AS counts
        FROM (SELECT day, count(*) AS n FROM hits WHERE user_id IS NOT NULL GROUP BY day, user_id)
        GROUP BY day""",
        data_dir,
    )
    for day in _join_with_exact(
        result, exact, ["date", "active_users", "max_hits"]
    ).itertuples():
        assert day.p50 <= day.p90 <= day.p99 <= day.max_hits
        for value, quantile in ((day.p50, 0.5), (day.p90, 0.9), (day.p99, 0.99)):
            assert value in day.counts
            assert (day.counts < value).sum() <= (
                quantile + 0.005
            ) * day.active_users + 1
            assert (day.counts <= value).sum() >= (
                quantile - 0.005
            ) * day.active_users - 1
    return {}


def host_audience_overlap_approx(result: pd.DataFrame, data_dir: str) -> dict:
    exact = _query(
        """WITH visits AS (
            SELECT host, user_id, count(*) OVER (PARTITION BY host) AS size
            FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL
            GROUP BY host, user_id QUALIFY size >= 10)
        SELECT a.host AS host_a, b.host AS host_b, a.size AS audience_a, b.size AS audience_b,
            count(*) / (a.size + b.size - count(*)) AS exact
        FROM visits a JOIN visits b USING (user_id) WHERE a.host < b.host GROUP BY 1, 2, 3, 4""",
        data_dir,
    )
    joined = result.merge(exact, how="outer", validate="1:1")
    is_reported = joined.similarity.notna()
    assert is_reported[joined.exact >= 0.2].all()
    assert ((joined.similarity - joined.exact)[is_reported].abs() <= 0.04).all()
    assert (joined.exact[is_reported] >= 0.13).all()
    return {"pairs": len(result)}


def stream_host_live_alerts(result: pd.DataFrame, data_dir: str) -> dict:
    """Validate each alert's values. Triggering is tested separately on synthetic cases."""
    on_time_events = _query(
        """SELECT host, time_bucket(INTERVAL 5 MINUTES, loaded_at) AS tick FROM web_events
        WHERE abs(epoch(loaded_at - event_time)) <= 3600""",
        data_dir,
    )
    for alert in result.itertuples():
        inclusive = "both" if alert.kind == "spike" else "left"
        in_window = on_time_events.tick.between(
            alert.since, alert.raised_at, inclusive=inclusive
        )
        assert (
            in_window & (on_time_events.host == alert.host_name)
        ).sum() == alert.observed_hits
        assert (alert.observed_hits > alert.expected_hits) == (alert.kind == "spike")
    return {"alerts": len(result)}


def user_churn_model(result: pd.DataFrame, data_dir: str) -> dict:
    exact = _query(
        HITS_VIEW_SQL + """SELECT user_id,
            count(DISTINCT day) FILTER (day BETWEEN '2023-01-04' AND '2023-01-31') AS active_days,
            NOT bool_or(day BETWEEN '2023-02-01' AND '2023-02-07') AS churned
        FROM hits WHERE user_id IS NOT NULL GROUP BY user_id HAVING active_days > 0""",
        data_dir,
    )
    users = _join_with_exact(result, exact, list(exact.columns))
    assert users.churn_probability.between(0, 1).all()
    if len(users) < 300:
        return {}
    metrics = {
        "auc": _auc(users.churn_probability, users.churned),
        "auc_of_active_days": _auc(-users.active_days, users.churned),
        "squared_error": ((users.churn_probability - users.churned) ** 2).mean(),
        "squared_error_of_constant": users.churned.var(ddof=0),
    }
    assert metrics["auc"] >= metrics["auc_of_active_days"], metrics
    assert metrics["squared_error"] < metrics["squared_error_of_constant"], metrics
    return metrics


def user_activity_segments(result: pd.DataFrame, data_dir: str) -> dict:
    days = _query(
        HITS_VIEW_SQL + """SELECT DISTINCT user_id, day FROM hits
        WHERE user_id IS NOT NULL AND day BETWEEN '2023-01-01' AND '2023-01-31'""",
        data_dir,
    )
    patterns = pd.crosstab(days.user_id, days.day)
    users = result.set_index("user_id").sort_index()
    assert list(users.index) == list(patterns.index)
    assert (users.active_days == patterns.sum(axis=1)).all()
    assert users.segment.between(0, 4).all()
    assert (users.segment.groupby(patterns.apply(tuple, axis=1)).nunique() == 1).all()

    def squared_distances(groups: pd.Series) -> pd.Series:
        return ((patterns - patterns.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        )

    assert np.allclose(users.distance, squared_distances(users.segment))
    if len(users) < 300:
        return {}
    centroids = patterns.groupby(users.segment).mean().values
    min_distances = (
        ((patterns.values[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    metrics = {
        "settled": (users.distance <= min_distances + 1e-9).mean(),
        "distance": users.distance.sum(),
        "distance_of_two_halves": squared_distances(
            users.active_days > users.active_days.mean()
        ).sum(),
    }
    assert metrics["settled"] >= 0.95, metrics
    assert metrics["distance"] <= metrics["distance_of_two_halves"], metrics
    return metrics


def game_outcome_model(result: pd.DataFrame, data_dir: str) -> dict:
    all_games = _query(
        PLAYED_VIEW_SQL
        + "SELECT game_id, season, (home_team_wins = 1) IS TRUE AS home_won FROM played",
        data_dir,
    )
    is_latest = all_games.season == all_games.season.max()
    games = _join_with_exact(result, all_games[is_latest], list(all_games.columns))
    assert games.home_win_probability.between(0, 1).all()
    if len(games) < 500:
        return {}
    metrics = {
        "squared_error": ((games.home_win_probability - games.home_won) ** 2).mean(),
        "squared_error_of_share": (
            (all_games.home_won[~is_latest].mean() - games.home_won) ** 2
        ).mean(),
    }
    assert metrics["squared_error"] < metrics["squared_error_of_share"], metrics
    return metrics


def host_traffic_forecast(result: pd.DataFrame, data_dir: str) -> dict:
    exact = _query(
        HITS_VIEW_SQL + """SELECT host_name, DATE '2023-02-01' + range::INT AS date,
            count(*) FILTER (day - DATE '2023-02-01' = range) AS actual_hits,
            count(*) FILTER (day - DATE '2023-01-25' = range) AS last_week_hits
        FROM hits, range(7) WHERE host_name IS NOT NULL GROUP BY ALL
        HAVING bool_or(day BETWEEN '2023-01-01' AND '2023-01-31')""",
        data_dir,
    )
    days = _join_with_exact(result, exact, list(exact.columns))
    assert np.isfinite(days.forecast_hits).all() and (days.forecast_hits >= 0).all()
    if days.host_name.nunique() < 100:
        return {}
    metrics = {
        "error": (days.forecast_hits - days.actual_hits).abs().sum(),
        "error_of_last_week": (days.last_week_hits - days.actual_hits).abs().sum(),
    }
    assert metrics["error"] < metrics["error_of_last_week"], metrics
    return metrics


def _query(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def _join_with_exact(
    result: pd.DataFrame, exact: pd.DataFrame, key: list[str]
) -> pd.DataFrame:
    joined = result.merge(exact, on=key, suffixes=("", "_exact"), validate="1:1")
    assert len(joined) == len(result) == len(exact)
    return joined


def _max_relative_error(joined: pd.DataFrame, name: str) -> float:
    exact = joined[f"{name}_exact"]
    error = (joined[name] - exact).abs()
    assert (error <= np.maximum(0.08 * exact, 3)).all()
    assert (error[exact == 0] == 0).all()
    return (error / exact.clip(lower=1)).max()


def _auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~is_positive).sum()
    )

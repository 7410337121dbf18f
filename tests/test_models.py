"""Trained models beat their baselines on held-out data and do not leak future data."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.activity import user_churn_model
from tallyhouse.plans.games import game_outcome_model
from tallyhouse.plans.graph import player_communities
from tallyhouse.plans.traffic import host_traffic_forecast
from tests import brute_force
from tests.awkward_rows import make_game as awkward_game
from tests.job_checks import check_job
from tests.support import make_hit, rows, sample_dir, write_raw_tables


@pytest.mark.parametrize(
    ("name", "scale"),
    [
        ("game_outcome_model", "sf0.1"),
        ("user_churn_model", "sf0.01"),
        ("user_activity_segments", "sf0.01"),
        ("host_traffic_forecast", "sf0.01"),
        ("host_visitors_approx", "sf0.1"),
        ("daily_hits_quantiles", "sf0.1"),
    ],
)
def test_accuracy_on_larger_samples(spark, name, scale):
    check_job(spark, name, sample_dir(scale))


def assert_same_predictions(first, second):
    assert first
    assert [row[:-1] for row in first] == [row[:-1] for row in second]
    assert [row[-1] for row in first] == pytest.approx(
        [row[-1] for row in second], abs=1e-9
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (user_churn_model, ("user_id", "churn_probability")),
        (host_traffic_forecast, ("host_name", "date", "forecast_hits")),
    ],
)
def test_future_hits_do_not_leak_into_predictions(
    spark, sample, tmp_path, job, columns
):
    hits = pq.read_table(f"{sample}/web_events.parquet").to_pylist()
    past_hits = [
        hit
        for hit in hits
        if hit["event_time"] and hit["event_time"] < datetime(2023, 2, 1)
    ]
    without_future = job(spark, write_raw_tables(tmp_path, web_events=past_hits))
    assert_same_predictions(
        rows(job(spark, sample), *columns), rows(without_future, *columns)
    )


def test_outcome_model_is_robust_to_misdated_games(spark, tmp_path):
    games = pq.read_table(f"{sample_dir('sf0.1')}/games.parquet").to_pylist()
    misdated = [
        awkward_game(-1, date(2001, 1, 1), 2022),
        awkward_game(-2, date(2031, 1, 1), 2019),
    ]
    check_job(
        spark, "game_outcome_model", write_raw_tables(tmp_path, games=games + misdated)
    )


def test_same_day_and_future_results_do_not_leak_into_game_predictions(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    games = pq.read_table(f"{data_dir}/games.parquet").to_pylist()
    cutoff = min(
        game["game_date_est"]
        for game in games
        if game["game_date_est"] > date(2023, 1, 1)
    )
    away_win = {"pts_home": 0, "pts_away": 200, "home_team_wins": 0}
    altered_games = [
        (
            game | away_win
            if game["game_date_est"] >= cutoff and game["pts_home"]
            else game
        )
        for game in games
    ]
    ids_through_cutoff = {
        game["game_id"] for game in games if game["game_date_est"] <= cutoff
    }

    def get_predictions(input_dir):
        predicted = rows(
            game_outcome_model(spark, input_dir), "game_id", "home_win_probability"
        )
        return [row for row in predicted if row[0] in ids_through_cutoff]

    assert_same_predictions(
        get_predictions(data_dir),
        get_predictions(write_raw_tables(tmp_path, games=altered_games)),
    )


def test_games_in_overlapping_seasons_get_model_predictions(spark, tmp_path):
    games = pq.read_table(f"{sample_dir('sf0.01')}/games.parquet").to_pylist()
    prior_season_game = next(
        game for game in games if game["season"] == 2021 and game["pts_home"]
    )
    games.append(prior_season_game | {"game_id": -1, "season": 2022})
    predicted = game_outcome_model(spark, write_raw_tables(tmp_path, games=games))
    assert predicted.where("game_id = -1").count() == 1
    assert predicted.where("home_win_probability = 0.5").isEmpty()


def test_forecast_learns_weekly_seasonality_from_single_host(spark, tmp_path):
    days = [datetime(2022, 10, 1) + timedelta(days=offset) for offset in range(130)]
    hits = [
        make_hit(1, day) for day in days for _ in range(30 if day.weekday() >= 5 else 5)
    ]
    forecast = host_traffic_forecast(spark, write_raw_tables(tmp_path, web_events=hits))
    actual, predicted = zip(*rows(forecast, "actual_hits", "forecast_hits"))
    assert predicted == pytest.approx(actual, abs=2)


def test_communities_approach_best_known_modularity(spark):
    data_dir = sample_dir("sf0.1")
    communities = player_communities(spark, data_dir).toArrow().to_pandas()
    assert brute_force.player_communities(communities, data_dir)["modularity"] >= 0.85

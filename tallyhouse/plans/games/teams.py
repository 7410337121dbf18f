"""Team reports by season: standings, streaks and opponent-adjusted ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tallyhouse.functions.dates import truncate_to_week
from tallyhouse.operators.equilibrium import compute_opponent_adjusted_ratings
from tallyhouse.operators.sequences import lag_one_period, collapse_into_spells
from tallyhouse.plans.games.model import read_played_games, to_team_results


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record and points per season, with its previous season's win rate."""
    won = col("won")
    return (
        to_team_results(read_played_games(spark, data_dir))
        .groupBy("team_id", "season")
        .agg(
            count_if(won).alias("wins"),
            count_if(~won).alias("losses"),
            count_if(won & col("at_home")).alias("home_wins"),
            F.sum("scored").alias("points_for"),
            F.sum("conceded").alias("points_against"),
        )
        .withColumn("win_rate", expr("wins / (wins + losses)"))
        .withColumn(
            "previous_win_rate", lag_one_period("win_rate", "team_id", "season")
        )
    )


def team_result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's winning and losing streaks within each season."""
    results = _read_results_excluding_self_matches(spark, data_dir)
    key_columns = ["team_id", "season"]
    order_columns = ["game_date_est", "game_id"]
    streaks = collapse_into_spells(
        results.select(*key_columns, *order_columns, "won"),
        key_columns,
        truncate_to_week(order_columns[0]),
        order_columns,
        "won",
    )
    return streaks.toDF(
        *key_columns,
        "streak",
        "won",
        "start_date",
        "end_date",
        "num_games",
        "ends_season",
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season by its point margins plus the ratings of its opponents.

    A prior of two ties against a team rated 100 shrinks small-sample ratings towards the mean and
    anchors the average at 100.
    """
    margin = col("scored") - col("conceded")
    results = _read_results_excluding_self_matches(spark, data_dir).withColumn(
        "margin", margin
    )
    return compute_opponent_adjusted_ratings(
        results,
        "team_id",
        "opponent_id",
        "margin",
        within=["season"],
        prior=100,
        prior_games=2,
    )


def _read_results_excluding_self_matches(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return to_team_results(
        read_played_games(spark, data_dir).filter("home_team_id != visitor_team_id")
    )

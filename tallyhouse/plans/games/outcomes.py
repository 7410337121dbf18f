"""A logistic regression model that predicts game outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from tallyhouse.operators.learning import fit_logistic_regression
from tallyhouse.plans.games.model import (
    home_team_won,
    read_played_games,
    to_team_results,
)
from tallyhouse.runtime.scratch import materialize

# Lookback window in days for each form feature: a team's mean point margin before the game.
FORM_DAYS = {"season_form": 200, "two_season_form": 565, "long_form": 1500}
# Pseudo-count of zero-margin games that shrinks small-sample means towards the league average.
PRIOR_GAMES = 6
# The features are highly correlated, so their weights are regularized. The strength is expressed
# as an equivalent number of additional games.
REGULARIZATION_STRENGTH = 20


def game_outcome_model(
    spark: SparkSession, data_dir: str, refit_growth: float = 1.5
) -> DataFrame:
    """Predict home wins in the latest season from the difference in the two teams' form.

    To avoid data leakage, the model is trained on all earlier-season games that precede the games
    it scores, and form features use only earlier dates. Where seasons overlap, it is refitted
    whenever the training set has grown by a factor of ``refit_growth``. With a factor of 1, every
    prediction uses all available training games.
    """
    games = read_played_games(spark, data_dir)
    is_latest_season = col("season") == lit(games.agg(F.max("season")).first()[0])
    game_date = col("game_date_est")
    matchups = _build_matchup_features(games)
    daily_counts = (
        games.groupBy(game_date)
        .agg(count_if(is_latest_season), count_if(~is_latest_season))
        .collect()
    )

    probability = lit(None).cast("double")
    train_size = 0
    last_fit_size = -1
    for cutoff_date, scoring_count, train_count in sorted(daily_counts):
        if scoring_count and train_size > last_fit_size * refit_growth:
            training_set = matchups.filter(
                ~is_latest_season & (game_date < cutoff_date)
            )
            prediction = fit_logistic_regression(
                training_set, list(FORM_DAYS), "home_won", REGULARIZATION_STRENGTH
            )
            probability = when(game_date >= cutoff_date, prediction).otherwise(
                probability
            )
            last_fit_size = train_size
        train_size += train_count
    return matchups.filter(is_latest_season).select(
        "game_id", "season", "home_won", probability.alias("home_win_probability")
    )


def _build_matchup_features(games: DataFrame) -> DataFrame:
    """Add the ``home_won`` label and the home-minus-visitor difference for each form feature."""
    form = materialize(_compute_team_form(games))
    for side in ("home", "visitor"):
        join_keys = [f"{side}_team_id", "game_date_est"]
        games = games.join(form.toDF(*join_keys, side), join_keys)
    form_diffs = {name: col("home")[name] - col("visitor")[name] for name in FORM_DAYS}
    return games.withColumns({"home_won": home_team_won(), **form_diffs})


def _compute_team_form(games: DataFrame) -> DataFrame:
    """Compute form features per team and game date, using only games before that date."""
    team_window = Window.partitionBy("team_id").orderBy("day")

    def smoothed_mean_margin(days: int) -> Column:
        lookback_window = team_window.rangeBetween(-days, -1)
        smoothed_mean = F.sum("margin").over(lookback_window) / (
            F.sum("games").over(lookback_window) + PRIOR_GAMES
        )
        return coalesce(smoothed_mean, lit(0.0))

    return (
        to_team_results(games)
        .groupBy("team_id", "game_date_est")
        .agg(expr("sum(scored - conceded)").alias("margin"), count("*").alias("games"))
        .withColumn("day", unix_date("game_date_est"))
        .withColumns(
            {name: smoothed_mean_margin(days) for name, days in FORM_DAYS.items()}
        )
        .select("team_id", "game_date_est", struct(*FORM_DAYS).alias("form"))
    )

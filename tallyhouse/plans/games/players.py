"""Player history: cumulative season snapshots, SCD Type 2 tables and scoring trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, try_divide

from tallyhouse.functions.dates import truncate_to_week
from tallyhouse.operators.cumulative import cumulative_collect
from tallyhouse.operators.history import Scd2Layout, scd2_backfill, scd2_increment
from tallyhouse.operators.sequences import (
    lag_one_period,
    rank_descending,
    with_running_stats,
    collapse_into_spells,
)
from tallyhouse.plans.games.model import (
    APPEARANCE_GRAIN,
    FACT_GRAIN,
    read_box_scores_with_dates,
    game_id_range_filter,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.raw import GAME_DETAILS, GAMES
from tallyhouse.sources.tables import TableSpec, Warehouse

GAME_ORDER = ("game_date", "game_id")

ROLE_HISTORY_LAYOUT = Scd2Layout(
    key=("player_id",),
    period="season",
    tracked=("team_id", "start_position"),
    start="start_season",
    end="end_season",
    stamp="current_season",
)
# Each partition is the complete history as of one season.
PLAYER_HISTORY = TableSpec(
    "players_history_scd",
    """player_id bigint, team_id bigint, start_position string, start_season int, end_season int,
    current_season int""",
    key=("player_id", "start_season"),
    partition="current_season",
)


def players_cumulative_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot per player and season since their debut, listing season totals to date."""
    all_seasons = sorted(
        GAMES.read(spark, data_dir).agg(collect_set("season")).first()[0]
    ) or [0]
    totals = (
        read_box_scores_with_dates(spark, data_dir, FACT_GRAIN, "pts", "reb", "ast")
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("num_games"),
            *(F.sum(measure).alias(measure) for measure in ("pts", "reb", "ast")),
        )
    )
    fields = ["season", "num_games", "pts", "reb", "ast"]
    snapshots = cumulative_collect(
        totals,
        "player_id",
        "season",
        fields,
        all_seasons[0],
        all_seasons[-1],
        items="seasons",
    )
    seasons_idle = col("season") - col("last_active")
    return snapshots.filter(col("season").isin(all_seasons)).select(
        "player_id",
        "season",
        "seasons",
        (seasons_idle == 0).alias("is_active"),
        seasons_idle.alias("seasons_idle"),
    )


def player_history_increment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Load a season (the latest by default) into the SCD Type 2 team and position history.

    Handles skipped seasons, retired players and null positions. If the previous season's partition
    does not exist, it is backfilled first.
    """
    games = GAMES.read(spark, data_dir).select("game_id", "season")
    box_scores = GAME_DETAILS.read(spark, data_dir)

    def filter_box_scores(season_filter: Column) -> DataFrame:
        selected_games = games.filter(season_filter)
        return box_scores.filter(game_id_range_filter(selected_games)).join(
            selected_games, "game_id"
        )

    def build_snapshots(season_filter: Column) -> DataFrame:
        tracked_aggs = (F.max(name).alias(name) for name in ROLE_HISTORY_LAYOUT.tracked)
        return (
            filter_box_scores(season_filter)
            .groupBy("player_id", "season")
            .agg(*tracked_aggs)
        )

    season_col = col("season")
    if season is None:
        seasons_desc = sorted(
            games.agg(collect_set(season_col)).first()[0], reverse=True
        )
        season = next(
            (
                year
                for year in seasons_desc
                if not filter_box_scores(season_col == year).isEmpty()
            ),
            0,
        )
    table = Warehouse(spark, output_dir).table(PLAYER_HISTORY)
    if not table.has_partition(season - 1):
        backfilled_history = scd2_backfill(
            build_snapshots(season_col < season), ROLE_HISTORY_LAYOUT, season - 1
        )
        table.replace_partitions(backfilled_history, [season - 1])
    updated_history = scd2_increment(
        table.read([season - 1]),
        build_snapshots(season_col == season),
        ROLE_HISTORY_LAYOUT,
        season,
    )
    return table.replace_partitions(updated_history, [season])


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's spells: the runs of consecutive games for one team."""
    appearances = read_box_scores_with_dates(
        spark, data_dir, APPEARANCE_GRAIN, "team_id"
    )
    return collapse_into_spells(
        appearances, "player_id", truncate_to_week("game_date"), GAME_ORDER, "team_id"
    ).select(
        "player_id",
        col("spell").cast("int"),
        "team_id",
        col("first").alias("start_date"),
        col("last").alias("end_date"),
        col("rows").alias("num_games"),
        col("is_last").alias("is_current"),
    )


def player_rolling_form(
    spark: SparkSession, data_dir: str, recent_games: int = 5
) -> DataFrame:
    """Compute running career points, a rolling average and a career-high flag per player and game."""
    game_points = read_box_scores_with_dates(
        spark, data_dir, APPEARANCE_GRAIN, "pts"
    ).filter("pts IS NOT NULL")
    running_stats = with_running_stats(
        game_points,
        "player_id",
        truncate_to_week("game_date"),
        GAME_ORDER,
        "pts",
        recent_games,
    )
    return running_stats.select(
        "player_id",
        "game_id",
        "game_date",
        "pts",
        col("position").cast("int").alias("game_number"),
        col("running_total").alias("career_points"),
        col("recent_mean").alias("recent_average"),
        coalesce(col("pts") > col("earlier_max"), lit(True)).alias("is_career_high"),
    )


def player_season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's points per game with the previous season, and rank by total points."""
    season_stats = (
        read_box_scores_with_dates(spark, data_dir, FACT_GRAIN, "pts")
        .filter("pts IS NOT NULL AND season IS NOT NULL")
        .groupBy("player_id", "season")
        .agg(count("*").alias("games_played"), F.sum("pts").alias("total_points"))
        .withColumn("points_per_game", col("total_points") / col("games_played"))
        .withColumn(
            "previous_points_per_game",
            lag_one_period("points_per_game", "player_id", "season"),
        )
        .withColumn(
            "scoring_ratio", try_divide("points_per_game", "previous_points_per_game")
        )
    )
    ranked = rank_descending(
        materialize(season_stats), "season", "total_points", "season_rank"
    )
    return ranked.select(*season_stats.columns, "season_rank")

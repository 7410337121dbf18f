"""The player-game fact table, with its data quality checks and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    expr,
    grouping_id,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.text import clock_minutes, contains_code
from tallyhouse.operators.facts import dedupe_with_counts, compute_flag_rate
from tallyhouse.operators.quality import find_key_violations
from tallyhouse.plans.games.model import (
    ABSENCE_CODES,
    APPEARANCE_GRAIN,
    FACT_GRAIN,
    GAME_FACTS,
    read_box_scores_with_dates,
    game_facts,
    game_id_range_filter,
    read_deduplicated_box_scores,
)
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.sources.raw import GAME_DETAILS, GAMES
from tallyhouse.sources.tables import TableSpec, Warehouse

SAME_DAY_DUPLICATES = TableSpec(
    "fct_game_details_same_day_repeats",
    "dim_game_date date, dim_team_id bigint, dim_player_id bigint, row_count bigint",
)
UNPARSEABLE_MINUTES = TableSpec(
    "fct_game_details_unreadable_minutes",
    "game_id bigint, team_id bigint, player_id bigint, min_played string",
)

ROLLUP_COLUMNS = ("player_id", "team_id", "season")
ROLLUP_LEVELS = {
    "player_team": ("player_id", "team_id"),
    "player_season": ("player_id", "season"),
    "team_season": ("team_id", "season"),
    "total": (),
}


def game_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Rebuild ``fct_game_details`` (one row per game, team and player) and two quality reports.

    One report lists players with multiple games for a team on the same day, which would violate a
    (date, team, player) key. The other lists raw rows with unparseable minutes. If ``season`` is
    given, only that season's facts and report rows are rebuilt; the rest are preserved.
    """
    warehouse = Warehouse(spark, output_dir)

    def load_facts() -> DataFrame:
        table = warehouse.table(GAME_FACTS)
        report = warehouse.table(SAME_DAY_DUPLICATES)
        game_date = col("dim_game_date")
        is_reloaded = lit(True)
        if season is None:
            table.replace(game_facts(spark, data_dir))
        else:
            old_facts = table.read([season])
            new_facts = table.replace_partitions(
                game_facts(spark, data_dir, season), [season]
            )
            if report.exists():
                is_reloaded = game_date.isin(
                    old_facts.union(new_facts).agg(collect_set(game_date)).first()[0]
                )
        facts = table.read()
        duplicates = find_key_violations(
            facts.filter(is_reloaded), SAME_DAY_DUPLICATES.schema.names[:-1]
        )
        report.replace(
            duplicates.drop("has_null").unionByName(report.read().filter(~is_reloaded))
        )
        return facts

    def report_unparseable_minutes() -> None:
        report = warehouse.table(UNPARSEABLE_MINUTES)
        minutes = col("min_played")
        box_scores = GAME_DETAILS.read(spark, data_dir).select(
            UNPARSEABLE_MINUTES.schema.names
        )
        unparseable = box_scores.filter(
            minutes.isNotNull() & clock_minutes(minutes).isNull()
        )
        if season is not None:
            games = GAMES.read(spark, data_dir).filter(col("season") == season)
            unparseable = unparseable.filter(game_id_range_filter(games)).join(
                games, "game_id", "left_semi"
            )
            unparseable = unparseable.unionByName(
                report.read().join(games, "game_id", "left_anti")
            )
        report.replace(unparseable)

    facts, _ = run_concurrently(spark, load_facts, report_unparseable_minutes)
    return facts


def game_details_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one whole row per game and player, with counts of duplicates and conflicting versions."""
    return dedupe_with_counts(GAME_DETAILS.read(spark, data_dir), APPEARANCE_GRAIN)


def player_absence_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank player names by ``bail``, the share of games in which they were not with the team."""
    if warehouse_dir:
        facts = Warehouse(spark, warehouse_dir).published(GAME_FACTS)
        rates = compute_flag_rate(facts, "dim_player_name", "dim_not_with_team")
    else:
        box_scores = read_box_scores_with_dates(
            spark, data_dir, FACT_GRAIN, "player_name", "comment_text"
        )
        is_absent = contains_code(col("comment_text"), ABSENCE_CODES["not_with_team"])
        rates = compute_flag_rate(box_scores, "player_name", is_absent)
    return rates.toDF("dim_player_name", "num_games", "num_not_with_team", "bail")


def game_fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the facts by player and team, player and season, team and season, and overall."""
    level = lit(None).cast("string")
    for level_name, group_columns in ROLLUP_LEVELS.items():
        bitmask = "".join(
            "0" if column in group_columns else "1" for column in ROLLUP_COLUMNS
        )
        level = when(grouping_id() == int(bitmask, 2), level_name).otherwise(level)
    return (
        read_box_scores_with_dates(spark, data_dir, FACT_GRAIN, "pts", "reb", "ast")
        .groupingSets(list(ROLLUP_LEVELS.values()), *ROLLUP_COLUMNS)
        .agg(
            level.alias("level"),
            count("*").alias("fact_rows"),
            count_distinct("game_id").alias("num_games"),
            *(F.sum(measure).alias(measure) for measure in ("pts", "reb", "ast")),
        )
        .select("level", *ROLLUP_COLUMNS, "fact_rows", "num_games", "pts", "reb", "ast")
    )


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's final score with the sum of its deduplicated player points."""
    team_points = (
        read_deduplicated_box_scores(spark, data_dir, FACT_GRAIN, "pts")
        .groupBy("game_id", "team_id")
        .agg(F.sum("pts").alias("pts"))
    )
    score_columns = ["pts_home", "pts_away", "box_pts_home", "box_pts_away"]
    status = (
        when(isnull("game_date_est"), "no_header")
        .when(col("teams") == 0, "no_details")
        .when(exists(array(*score_columns), lambda score: score.isNull()), "incomplete")
        .when(expr("pts_home != box_pts_home OR pts_away != box_pts_away"), "mismatch")
        .otherwise("ok")
    )
    return (
        GAMES.read(spark, data_dir)
        .join(team_points, "game_id", "full")
        .groupBy("game_id", "game_date_est", "pts_home", "pts_away")
        .agg(
            count("team_id").alias("teams"),
            expr("sum(pts) FILTER (WHERE team_id = home_team_id)").alias(
                "box_pts_home"
            ),
            expr("sum(pts) FILTER (WHERE team_id = visitor_team_id)").alias(
                "box_pts_away"
            ),
        )
        .select("game_id", *score_columns, status.alias("status"))
    )

"""The box scores as a star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.text import clock_minutes
from tallyhouse.operators.facts import keep_max_row_per_key
from tallyhouse.operators.quality import enforce_foreign_keys
from tallyhouse.plans.games.model import FACT_GRAIN
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.sources.raw import GAME_DETAILS, GAMES, TEAMS
from tallyhouse.sources.tables import TableSpec, Warehouse

PLAYER_DIMENSION = TableSpec(
    "dim_player", "player_id bigint, player_name string", key=("player_id",)
)
TEAM_DIMENSION = TableSpec(
    "dim_team", f"{TEAMS.columns}, team_known boolean", key=("team_id",)
)
GAME_DIMENSION = TableSpec("dim_game", GAMES.columns, key=("game_id",))
BOX_SCORES = TableSpec(
    "fct_box_score",
    """game_id bigint, team_id bigint, player_id bigint, minutes double, fgm int, fga int,
    fg3m int, fg3a int, ftm int, fta int, oreb int, dreb int, reb int, ast int, stl int, blk int,
    turnovers int, pf int, pts int, plus_minus int""",
    key=FACT_GRAIN,
)


def game_star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the player, team and game dimensions and a narrow fact table; return their join.

    The fact table is published last, and only if foreign key checks pass for all three dimensions.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_box_scores = GAME_DETAILS.read(spark, data_dir)
    raw_games = GAMES.read(spark, data_dir)
    players, teams, games = run_concurrently(
        spark,
        lambda: warehouse.table(PLAYER_DIMENSION).replace(
            _build_player_dimension(raw_box_scores)
        ),
        lambda: warehouse.table(TEAM_DIMENSION).replace(
            _build_team_dimension(TEAMS.read(spark, data_dir), raw_box_scores)
        ),
        lambda: warehouse.table(GAME_DIMENSION).replace(raw_games),
    )
    box_scores = (
        keep_max_row_per_key(raw_box_scores, FACT_GRAIN)
        .join(games.select("game_id"), "game_id")
        .withColumn("minutes", clock_minutes(col("min_played")))
    )
    dimensions = {"player_id": players, "team_id": teams, "game_id": games}
    facts = warehouse.table(BOX_SCORES).replace(
        box_scores,
        check=partial(enforce_foreign_keys, name=BOX_SCORES.name, targets=dimensions),
    )
    for join_key, dimension in dimensions.items():
        facts = facts.join(dimension, join_key)
    return facts.select(
        *FACT_GRAIN,
        col("game_date_est").alias("game_date"),
        "season",
        "player_name",
        col("nickname").alias("team_nickname"),
        col("city").alias("team_city"),
        "team_known",
        "pts",
    )


def _build_player_dimension(box_scores: DataFrame) -> DataFrame:
    player_name = coalesce(F.max("player_name"), lit("-"))
    return box_scores.groupBy("player_id").agg(player_name.alias("player_name"))


def _build_team_dimension(teams: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Deduplicate teams and add a placeholder row for each team found only in the box scores."""
    return (
        keep_max_row_per_key(teams, "team_id")
        .withColumn("team_known", lit(True))
        .join(box_scores.select("team_id").distinct(), "team_id", "full")
        .fillna({"team_known": False})
    )

"""Streaming upserts into the game fact table from the box score and game streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, shiftright, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.names import union_all
from tallyhouse.operators.facts import build_fact, keep_max_row_per_key
from tallyhouse.plans.games.model import FACT_GRAIN, GAME_FACTS, fact_columns
from tallyhouse.runtime.concurrency import run_concurrently
from tallyhouse.runtime.scratch import temporary
from tallyhouse.sources.raw import BYTES_PER_BATCH, GAME_DETAILS, GAMES
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.live import (
    AppendOnlyTable,
    UpsertTable,
    start_foreach_batch,
    scale_shuffle_partitions,
)

# Rows are buffered indefinitely, since a box score's game or a higher-ranking duplicate may arrive
# late. Each partition covers 2 ** 12 game ids; ids mostly increase, so a batch touches few partitions.
RANGE_BITS = 12
BUFFERED_BOX_SCORES = TableSpec(
    "held_box_score_lines",
    f"{GAME_DETAILS.columns}, id_range bigint",
    partition="id_range",
)
BUFFERED_GAMES = TableSpec(
    "held_games", f"{GAMES.columns}, id_range bigint", partition="id_range"
)

SUMMARY_COLUMNS = (
    """dim_game_id dim_team_id dim_player_id dim_game_date dim_season dim_player_name
    dim_is_playing_at_home m_pts m_reb m_ast""".split()
)


def maintain_game_facts(
    game_details: DataFrame,
    games: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Buffer both streams and upsert the facts for every game that appears in a batch."""
    box_scores_table = AppendOnlyTable(warehouse, BUFFERED_BOX_SCORES)
    games_table = AppendOnlyTable(warehouse, BUFFERED_GAMES)
    fact_table = UpsertTable(warehouse, GAME_FACTS)
    columns = fact_columns()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming_box_scores = batch.filter("is_header IS NULL").selectExpr(
            *BUFFERED_BOX_SCORES.schema.names
        )
        rows_per_game = batch.groupBy("game_id", "id_range").count()
        stat_exprs = {
            "ranges": collect_set("id_range"),
            "arrived": zeroifnull(F.sum("count")),
        }
        with temporary(rows_per_game, **stat_exprs) as (staged_counts, stats):
            game_ids = staged_counts.select("game_id")
            id_ranges = stats["ranges"]
            scale_shuffle_partitions(
                batch, stats["arrived"] + box_scores_table.read(id_ranges).count()
            )
            run_concurrently(
                warehouse.spark,
                lambda: box_scores_table.add(
                    keep_max_row_per_key(incoming_box_scores, FACT_GRAIN), batch_id
                ),
                lambda: games_table.add(batch.filter("is_header"), batch_id),
            )
            # A join runs in its left side's session, which here has the scaled shuffle partitions.
            buffered_box_scores = game_ids.join(
                box_scores_table.read(id_ranges), "game_id"
            ).drop("id_range")
            buffered_games = (
                games_table.read(id_ranges)
                .drop("id_range")
                .join(game_ids, "game_id", "semi")
            )
            # Repartition by the fact grain so a skewed game does not stay in one task after the join.
            repartitioned = buffered_box_scores.repartition(*FACT_GRAIN)
            facts = build_fact(
                repartitioned, buffered_games.distinct(), "game_id", FACT_GRAIN, columns
            )
            fact_table.add(facts, batch_id)

    combined = union_all([game_details, games.withColumn("is_header", lit(True))])
    with_id_range = combined.withColumn("id_range", shiftright("game_id", RANGE_BITS))
    return start_foreach_batch(
        with_id_range, warehouse, GAME_FACTS.name, process_batch, every
    )


def stream_game_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert game facts, joining box scores to games regardless of arrival order.

    The table has the same columns as the batch-loaded one; the job returns only the summary columns.
    """
    warehouse = Warehouse(spark, output_dir)
    streams = (
        table.stream(spark, data_dir, bytes_per_batch)
        for table in (GAME_DETAILS, GAMES)
    )
    maintain_game_facts(*streams, warehouse).awaitTermination()
    return UpsertTable(warehouse, GAME_FACTS).read().select(SUMMARY_COLUMNS)

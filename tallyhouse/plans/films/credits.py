"""Jobs that build the deduplicated credits table and the co-star graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyhouse.operators.facts import keep_max_row_per_key, upsert
from tallyhouse.operators.pairs import mirror_pairs, build_cooccurrence_pairs
from tallyhouse.plans.films.model import CREDITS, NEXT_YEAR, read_credits
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.raw import ACTOR_FILMS
from tallyhouse.sources.tables import Warehouse

# The only columns that an upsert may update on an existing row.
REVISED_COLUMNS = ("votes", "rating")


def actor_films_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(NEXT_YEAR, 1, 1),
) -> DataFrame:
    """Upsert the credits loaded on or after ``since`` into ``credits``, keyed by actor and film.

    The latest record per key is kept, and ``action`` records what this upsert did to each row.
    A missing table is first initialized from the earlier records. The last processed batch is
    tracked in the table metadata, so a rerun is a no-op that also preserves ``action``.
    """
    raw_credits = ACTOR_FILMS.read(spark, data_dir)
    is_update = col("loaded_at").cast("date") >= since
    table = Warehouse(spark, output_dir).table(CREDITS)
    if not table.exists():
        table.replace(
            _get_latest_credits(raw_credits.filter(~is_update)).withColumn(
                "action", lit("inserted")
            )
        )

    batch_id = f"{since}/{Folder(spark, data_dir).fingerprint(ACTOR_FILMS.file_name)}"
    if table.note("deliveries") == batch_id:
        return table.read()
    updates = _get_latest_credits(raw_credits.filter(is_update))
    merged = upsert(table.read().drop("action"), updates, CREDITS.key, REVISED_COLUMNS)
    return table.replace(merged, notes={"deliveries": batch_id})


def costar_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build co-star edges in both directions, with the count and year range of shared films."""
    film_actors = materialize(
        read_credits(spark, data_dir)
        .groupBy("filmid", "actorid")
        .agg(F.min("year").alias("year"))
    )
    pairs = (
        build_cooccurrence_pairs(film_actors, "filmid", "actorid")
        .groupBy(
            col("a.actorid").alias("subject_actorid"),
            col("b.actorid").alias("object_actorid"),
        )
        .agg(
            count("*").alias("num_films"),
            struct(F.min("a.year").alias("first"), F.max("a.year").alias("last")).alias(
                "own"
            ),
            struct(F.min("b.year").alias("first"), F.max("b.year").alias("last")).alias(
                "other"
            ),
        )
    )
    return mirror_pairs(
        pairs, ("subject_actorid", "object_actorid"), ("own", "other")
    ).select(
        "subject_actorid",
        "object_actorid",
        "num_films",
        col("own.first").alias("first_year"),
        col("own.last").alias("last_year"),
    )


def _get_latest_credits(raw_credits: DataFrame) -> DataFrame:
    return keep_max_row_per_key(raw_credits, CREDITS.key, first=["loaded_at"])

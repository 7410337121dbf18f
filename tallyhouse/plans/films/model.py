"""Models, table specs and transformations for deriving actor states from film credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.cumulative import CumulativeModel, build_cumulative_states
from tallyhouse.operators.history import Scd2Layout, scd2_backfill
from tallyhouse.sources.raw import ACTOR_FILMS
from tallyhouse.sources.tables import TableSpec, Warehouse

# Default backfill range, and the year added by the next incremental load.
FIRST_YEAR = 1970
LAST_YEAR = 2020
NEXT_YEAR = 2021

# The mean career rating an actor must exceed for each class, and the fallback class.
CLASS_THRESHOLDS = {"star": 8, "good": 7, "average": 6}
LOWEST_CLASS = "bad"
QUALITY_CLASSES = (*CLASS_THRESHOLDS, LOWEST_CLASS)

CAREER_MODEL = CumulativeModel(
    key="actorid",
    name="actor",
    period="year",
    items="films",
    item_cols=("film", "votes", "rating", "filmid"),
    score="rating",
    thresholds=CLASS_THRESHOLDS,
    default_class=LOWEST_CLASS,
)
HISTORY_LAYOUT = Scd2Layout(
    key=("actorid",),
    period="year",
    tracked=("quality_class", "is_active"),
    carry=("actor_name",),
)

ACTORS = TableSpec(
    "actors",
    """actor string, actorid string,
    films array<struct<film:string,votes:int,rating:float,filmid:string>>,
    year int, quality_class string, is_active boolean""",
    key=("actorid", "year"),
    partition="year",
    required=("quality_class",),
    domains={"quality_class": QUALITY_CLASSES},
    defaults={"is_active": False},
)
# Each partition is the complete history as of one year.
ACTORS_HISTORY = TableSpec(
    "actors_history_scd",
    """actorid string, actor_name string, quality_class string, is_active boolean,
    start_date int, end_date int, current_year int""",
    key=("actorid", "start_date"),
    partition="current_year",
    required=("quality_class", "end_date"),
    domains={"quality_class": QUALITY_CLASSES},
)
# Each partition holds career totals as of one year, used by the next incremental history load.
CAREER_TOTALS = TableSpec(
    "actor_career_totals",
    "actorid string, year int, actor string, score_sum double, score_count bigint, as_of int",
    partition="as_of",
)
CREDITS = TableSpec(
    "credits",
    """actorid string, filmid string, actor string, film string, film_year int, votes int,
    rating float, action string""",
    key=("actorid", "filmid"),
)


def read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw credits, renaming ``film_year`` to ``year``."""
    return ACTOR_FILMS.read(spark, data_dir).withColumnRenamed("film_year", "year")


def build_actor_states(
    credits: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return each actor's name, quality class and active flag for every year since their debut."""
    return to_actor_states(
        build_cumulative_states(credits, CAREER_MODEL, first_year, last_year)
    )


def to_actor_states(actors: DataFrame) -> DataFrame:
    """Select and rename the ``actors`` columns needed by the SCD2 history."""
    return actors.selectExpr(
        "actorid", "year", "actor AS actor_name", *HISTORY_LAYOUT.tracked
    )


def build_actor_history(
    credits: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build the SCD2 history of actor states as of ``last_year``."""
    return scd2_backfill(
        build_actor_states(credits, first_year, last_year), HISTORY_LAYOUT, last_year
    )


def get_states_for_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, as_of: int
) -> DataFrame:
    """Return yearly states through ``as_of`` from the warehouse if given, else from raw credits."""
    if warehouse_dir:
        states = (
            Warehouse(spark, warehouse_dir)
            .published(ACTORS)
            .filter(col("year") <= as_of)
        )
    else:
        states = build_actor_states(read_credits(spark, data_dir), FIRST_YEAR, as_of)
    return states.select("actorid", "year", *HISTORY_LAYOUT.tracked)


def get_history_for_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, as_of: int
) -> DataFrame:
    """Return the SCD2 history as of a year from the warehouse if given, else from raw credits."""
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).published(ACTORS_HISTORY, as_of)
    return build_actor_history(read_credits(spark, data_dir), FIRST_YEAR, as_of)

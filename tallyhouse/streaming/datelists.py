"""Generic streaming updates to per-entity date lists from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, isnotnull, sort_array
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.datelists import DateListModel
from tallyhouse.sources.tables import TableSpec, Warehouse
from tallyhouse.streaming.live import UpsertTable, start_aggregate_upserts


def stream_datelist(
    events: DataFrame,
    warehouse: Warehouse,
    model: DateListModel,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch's active dates, including late ones, into the stored lists in sorted order."""
    active_dates = (
        events.filter(isnotnull(model.key) & isnotnull(model.timestamp))
        .groupBy(col(model.key).cast("string").alias(model.key))
        .agg(collect_set(col(model.timestamp).cast("date")).alias(model.dates))
    )

    def sort_dates(updated_df: DataFrame) -> DataFrame:
        return updated_df.withColumn(
            model.dates, sort_array(model.dates, not model.newest_first)
        )

    return start_aggregate_upserts(
        active_dates,
        warehouse,
        UpsertTable(warehouse, _build_table_spec(model)),
        sort_dates,
        every,
    )


def read_datelist(warehouse: Warehouse, model: DateListModel) -> DataFrame:
    """Return the current snapshot, with ``date`` set to the latest date across all lists."""
    datelists = UpsertTable(warehouse, _build_table_spec(model)).read()
    return datelists.withColumn(
        "date", datelists.agg(F.max(array_max(model.dates))).scalar()
    )


def _build_table_spec(model: DateListModel) -> TableSpec:
    schema_ddl = f"{model.key} string, {model.dates} array<date>"
    return TableSpec(f"{model.dates}_by_{model.key}", schema_ddl, key=(model.key,))

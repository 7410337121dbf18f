"""Idempotent table sinks that commit each micro-batch exactly once.

Spark replays a batch after a failure. Each table records its last batch id in the same commit as
that batch's rows, and skips the replay. Batch ids are specific to one checkpoint, so the checkpoint
is stored in the same warehouse as the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.names import union_all
from tallyhouse.operators.sieve import split_by_bloom_filter
from tallyhouse.operators.skew import get_shuffle_partitions, estimate_task_count
from tallyhouse.sources.tables import (
    Metadata,
    TableSpec,
    Warehouse,
    get_latest_batch_rows,
)

# Compact a partition's small loads once this many batches have appended to it.
COMPACT_AFTER = 16

# A running stream deletes the files it has superseded once they are this many versions old.
KEPT_VERSIONS = 64

# Target number of batch rows per task when comparing them with each other and with existing rows.
ROWS_PER_TASK = 500_000


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint for ``name``.

    With a trigger interval such as ``every="1 minute"`` the query keeps running. Otherwise it stops
    after processing all available data. For an aggregated stream, a batch holds the updated groups.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/live/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_aggregate_upserts(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: UpsertTable,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``transform`` to the groups updated by each batch and upsert the result.

    The aggregates are kept in Spark's state store, so a batch does not need to read the table.
    """

    def process_batch(updated_df: DataFrame, batch_id: int) -> None:
        if table.has_taken(batch_id):
            # Force evaluation on replay: the state store advances only when the batch is computed.
            updated_df.write.format("noop").mode("append").save()
        table.add(transform(updated_df), batch_id)

    return start_foreach_batch(
        aggregated_df, warehouse, table.table.spec.name, process_batch, every
    )


def scale_shuffle_partitions(batch: DataFrame, rows: int) -> None:
    """Ensure that queries derived from ``batch`` have enough shuffle partitions for ``rows`` rows.

    Each stream runs in its own session, so other jobs are unaffected. The stream must not use the
    state store, whose partition count is fixed.
    """
    num_partitions = max(
        get_shuffle_partitions(batch), estimate_task_count(batch, rows, ROWS_PER_TASK)
    )
    batch.sparkSession.conf.set("spark.sql.shuffle.partitions", num_partitions)


class AppendOnlyTable:
    """An append-only table that stores each row's micro-batch id in a ``batch`` column."""

    entity: Sequence[str] = ()

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.table = warehouse.streamed(spec)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        return get_latest_batch_rows(self.table.read(partitions), self.entity).drop(
            "batch"
        )

    def has_taken(self, batch_id: int) -> bool:
        return batch_id <= self.table.note("batch", -1)

    def add(
        self, rows: DataFrame, batch_id: int, notes: Metadata | None = None
    ) -> None:
        """Commit the rows of a batch, unless that batch has already been committed."""
        if not self.has_taken(batch_id):
            self._compact()
            with_batch_id = rows.withColumn("batch", lit(batch_id))
            self.table.append(
                with_batch_id,
                {"batch": batch_id, "entity": self.entity, **(notes or {})},
            )

    def added_by(self, batch_id: int, partitions: Iterable | None = None) -> DataFrame:
        """Return the rows committed by the latest batch, even on a replay that skipped the write."""
        return (
            self.table.read(partitions).filter(col("batch") == batch_id).drop("batch")
        )

    def before(self, batch_id: int, partitions: Iterable | None = None) -> DataFrame:
        """Return the rows of earlier batches. The result is the same on every retry of this batch."""
        return self.table.read(partitions).filter(col("batch") < batch_id)

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct ``rows`` not written by an earlier batch, clustered by partition.

        Comparison is null-safe. Only the partitions present in ``rows`` are read, and they are
        prefiltered by hash before any full rows are shuffled. A single shuffle, sized to the batch,
        then deduplicates, compares full rows and keeps the number of output files low.
        """
        partition_col = self.table.spec.partition
        columns = rows.columns
        rows_per_partition = dict(rows.groupBy(partition_col).count().collect())
        incoming_df, existing_df = (
            df.select(*columns, xxhash64(*columns).alias("_hash"))
            for df in (rows, self.before(batch_id, rows_per_partition))
        )
        matching_hashes = existing_df.select("_hash").join(
            incoming_df.select("_hash"), "_hash", "left_semi"
        )
        possible_duplicates, _ = split_by_bloom_filter(existing_df, matching_hashes)
        num_partitions = estimate_task_count(
            rows, sum(rows_per_partition.values()), ROWS_PER_TASK
        )
        return (
            union_all(
                [incoming_df, possible_duplicates.withColumn("_known", lit(True))]
            )
            .repartitionByRange(num_partitions, partition_col, "_hash")
            .groupBy(*columns, "_hash")
            .agg(count("_known").alias("_known"))
            .filter("_known = 0")
            .select(columns)
        )

    def _compact(self) -> None:
        """Compact small loads before a batch is written, so its prior state survives for a replay."""
        loads_to_compact = {
            partition: self._small_loads(loads)
            for partition, loads in self.table.manifest().folders.items()
            if len(loads) >= COMPACT_AFTER
        }
        if loads_to_compact:
            compacted_df = get_latest_batch_rows(
                self.table.scan(loads_to_compact), self.entity
            )
            self.table.append(compacted_df, instead_of=loads_to_compact)
            self.table.expire_own_loads(KEPT_VERSIONS)

    def _small_loads(self, loads: list[str]) -> list[str]:
        """Return the newest loads (at least two), stopping before one larger than their total size.

        A large load is therefore rewritten only after an equal amount of new data has been added.
        """
        sizes = [self.table.size(load) for load in loads]
        num_selected = 2
        while num_selected < len(loads) and sizes[-num_selected - 1] <= sum(
            sizes[-num_selected:]
        ):
            num_selected += 1
        return loads[-num_selected:]


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table in which a batch replaces all rows for each ``entity`` key it contains.

    A batch writes only the affected entities, and readers select each entity's latest rows. An
    entity must stay in one partition.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, entity: Sequence[str] | None = None
    ):
        super().__init__(warehouse, spec)
        self.entity = list(entity or spec.key)

    def touched_by(
        self, changes: DataFrame, on: Sequence[str], batch_id: int, partitions: Iterable
    ) -> DataFrame:
        """Return the pre-batch rows in ``partitions`` that match ``changes`` on the join keys."""
        matched_df = self.before(batch_id, partitions).join(
            changes, list(on), "left_semi"
        )
        return get_latest_batch_rows(matched_df, self.entity).drop("batch")

"""Table writes are atomic, enforce constraints and preserve data they do not replace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.operators.quality import ConstraintViolation
from tallyhouse.runtime.scratch import materialize, get_scratch_root
from tallyhouse.sources.tables import TableSpec
from tests.support import make_df, jan, rows

SPEC = TableSpec(
    "readings",
    "id int, level string, day date",
    key=("id",),
    partition="day",
    required=("level",),
    domains={"level": ("low", "high")},
)
INITIAL_ROWS = [(1, "low", jan(1)), (1, "low", jan(2)), (2, "high", None)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(make_df(spark, SPEC.columns, INITIAL_ROWS), notes={"source": "first"})
    return table


def test_missing_table_reads_as_empty(warehouse):
    table = warehouse.table(SPEC)
    assert not table.exists()
    assert table.read().dtypes == [("id", "int"), ("level", "string"), ("day", "date")]
    assert rows(table.read()) == []


def test_read_prunes_unrequested_partitions(table):
    assert rows(table.read([None])) == [(2, "high", None)]
    assert rows(table.read([jan(2), jan(9)])) == [(1, "low", jan(2))]
    assert all("day=2023-01-02" in path for path in table.read([jan(2)]).inputFiles())


def test_replace_keeps_previous_version_readable(spark, table):
    table.replace(
        make_df(spark, "day date, level string, id bigint", [(jan(3), "high", 7)])
    )
    assert rows(table.read()) == [(7, "high", jan(3))]
    assert rows(table.read(version=1)) == INITIAL_ROWS


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    table.replace_partitions(
        make_df(spark, SPEC.columns, [(3, "low", jan(1))]), [jan(2)]
    )
    assert rows(table.read()) == [(2, "high", None), (3, "low", jan(1))]
    assert table.has_partition(jan(2))
    assert table.note("source") == "first"


def test_table_can_be_replaced_from_its_own_rows(table):
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert rows(table.read(), "id") == [(11,), (11,), (12,)]


@pytest.mark.parametrize(
    ("bad_row", "message"),
    [
        ((5, "high", jan(5)), "repeats its key"),
        ((None, "low", jan(5)), "invalid values"),
        ((6, None, jan(5)), "invalid values"),
        ((6, "HIGH", jan(5)), "invalid values"),
    ],
)
def test_constraint_violation_prevents_commit(spark, table, bad_row, message):
    with pytest.raises(ConstraintViolation, match=message):
        table.replace(make_df(spark, SPEC.columns, [(5, "low", jan(5)), bad_row]))
    assert rows(table.read()) == INITIAL_ROWS


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = when(col("id") == 2, raise_error("lost")).otherwise(col("id"))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("id", failing_expr))
    assert rows(table.read()) == INITIAL_ROWS


def test_concurrent_write_conflict_rejects_later_commit(spark, table):
    concurrent_df = make_df(spark, SPEC.columns, [(8, "low", jan(8))])
    with pytest.raises(FileExistsError):
        table.replace(table.read(), check=lambda _: table.replace(concurrent_df))
    assert rows(table.read()) == [(8, "low", jan(8))]


def test_unused_loads_lists_loads_unreferenced_by_retained_versions(table):
    first_load = Path(table.read().inputFiles()[0]).parent.parent.name
    table.replace(table.read())
    assert table.unused_loads(keep_versions=2) == []
    assert [Path(path).name for path in table.unused_loads()] == [first_load]


def test_materialize_writes_to_shared_scratch_dir(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_data_files_use_zstd_compression(table):
    assert all(path.endswith(".zstd.parquet") for path in table.read().inputFiles())

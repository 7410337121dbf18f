import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.operators.quality import (
    ConstraintViolation,
    conform_to_schema,
    find_domain_violations,
    enforce_constraints,
    enforce_foreign_keys,
    find_key_violations,
    split_conforming,
)
from tests.support import make_df, rows


def test_duplicate_and_null_keys_are_violations(spark):
    keys = make_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    assert rows(find_key_violations(keys, "id")) == [(None, 1, True), (1, 2, False)]


def test_domain_check_allows_null_unless_column_is_required(spark):
    classes = make_df(spark, "class string", [("star",), ("great",), (None,)])
    domain_violation = ("class", "domain", "great", 1)
    null_violation = ("class", "required", "<null>", 1)
    assert rows(find_domain_violations(classes, {"class": ["star"]})) == [
        domain_violation
    ]
    assert rows(find_domain_violations(classes, {"class": ["star"]}, ["class"])) == [
        domain_violation,
        null_violation,
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    schema = StructType.fromDDL("id string, active boolean")
    defaults = {"active": False}
    missing_column_df = make_df(spark, "extra int, id int", [(0, 1)])
    null_value_df = make_df(spark, "active boolean, id int", [(None, 1)])
    assert rows(conform_to_schema(missing_column_df, schema, defaults)) == [
        ("1", False)
    ]
    assert rows(conform_to_schema(null_value_df, schema, defaults)) == [("1", None)]
    with pytest.raises(ValueError, match="active"):
        conform_to_schema(missing_column_df, schema)


def test_rejected_rows_include_source_values_and_rejection_reason(spark):
    source_df = make_df(
        spark, "id int, size string", [(1, "7"), (2, None), (None, "seven")]
    )
    schema = StructType.fromDDL("id int, size int")
    accepted_df, rejected_df = split_conforming(source_df, schema, not_null=["id"])
    assert rows(accepted_df) == [(1, 7), (2, None)]
    assert rows(rejected_df) == [
        (None, "seven", "id is required; size is not a valid int")
    ]


def test_hash_collisions_are_not_key_violations(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: col("id") % 2)
    enforce_constraints(spark.range(10), "numbers", key=["id"])


def test_rejects_orphaned_foreign_key(spark):
    enforce_foreign_keys(spark.range(3), "facts", {"id": spark.range(3)})
    with pytest.raises(ConstraintViolation, match="missing rows"):
        enforce_foreign_keys(spark.range(4), "facts", {"id": spark.range(3)})

"""The CLI parses options into job parameters."""

import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.plans.activity.model import USERS_CUMULATED
from tests.awkward_rows import BIG, BIG_TWIN
from tests.support import jan, rows


def test_runs_job_with_typed_options(spark, awkward, warehouse, tmp_path):
    result_path = str(tmp_path / "result")
    options = ["--first-day", "2023-01-01", "--day", "2023-01-30", "--no-newest-first"]
    path_args = [
        "--data-dir",
        awkward,
        "--output-dir",
        warehouse.root,
        "--save",
        result_path,
    ]
    main(["users_cumulated_daily_load", *options, *path_args])
    expected = [
        (str(BIG_TWIN), [jan(1)], jan(30)),
        (str(BIG), [jan(4), jan(30)], jan(30)),
    ]
    assert rows(spark.read.parquet(result_path)) == expected
    assert rows(warehouse.table(USERS_CUMULATED).read([jan(30)])) == expected


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["user_sessions"],
        ["user_activity_bitmask", "--data-dir", "raw", "--as-of", "yesterday"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)


def test_parses_list_and_key_value_options():
    parse = build_parser().parse_args
    path_args = ["--data-dir", "raw"]
    days = parse(
        ["activity_warehouse_sync", *path_args, "--days", "2023-01-02", "2023-01-05"]
    ).days
    match_args = parse(
        ["user_activity_pattern_match", *path_args, "--patterns", "a=01", "b=10"]
    )
    assert (days, match_args.patterns) == ([jan(2), jan(5)], {"a": "01", "b": "10"})

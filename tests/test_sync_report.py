"""The sync report counts restated rows without joining every restated day."""

from tallyhouse.operators.datelists import activity_map_snapshots
from tallyhouse.plans.activity.model import (
    BROWSER_ACTIVITY_MODEL,
    USER_DEVICES_CUMULATED,
)
from tallyhouse.plans.warehouse import sync
from tests.support import make_df, jan, physical_plan, rows

COUNT_COLUMNS = ("row_count", "inserted_rows", "updated_rows", "total")


def publish(table, end_date, days_by_user, synced=True):
    records = [
        (
            user,
            [
                (browser, list(map(jan, days)))
                for browser, days in days_by_browser.items()
            ],
        )
        for user, days_by_browser in days_by_user.items()
    ]
    schema = (
        f"user_id string, {BROWSER_ACTIVITY_MODEL.activity} map<string,array<date>>"
    )
    snapshots_df = activity_map_snapshots(
        make_df(table.spark, schema, records), BROWSER_ACTIVITY_MODEL, jan(1), end_date
    )
    sync_metadata = {"day": str(end_date), "version": table.manifest().version + 1}
    table.replace(snapshots_df, {"sync": sync_metadata} if synced else None)


def test_extended_datelists_are_compared_on_last_common_day(warehouse):
    table = warehouse.table(USER_DEVICES_CUMULATED)
    initial = {
        "idle": {"a": [1]},
        "earlier": {"a": [3]},
        "second browser": {"a": [1, 2]},
    }
    extended = {"earlier": {"a": [2, 3]}, "second browser": {"a": [1, 2], "b": [2]}}
    publish(table, jan(3), initial)
    publish(table, jan(4), {**initial, **extended, "late": {"b": [3, 4]}})
    report = sync._describe_run(table, jan(4))
    assert "hashpartitioning(id#" not in physical_plan(report)
    assert "Join [id#" not in physical_plan(report)
    assert rows(report, "period", *COUNT_COLUMNS) == [
        (jan(1), 2, 0, 0, 2),
        (jan(2), 3, 1, 1, 5),
        (jan(3), 4, 1, 2, 7),
        (jan(4), 4, 4, 0, 8),
    ]


def test_datelists_written_by_another_job_are_compared_row_by_row(warehouse):
    table = warehouse.table(USER_DEVICES_CUMULATED)
    publish(table, jan(1), {"changed": {"a": [1]}, "removed": {"a": [1]}}, synced=False)
    publish(table, jan(1), {"changed": {"b": [1]}, "added": {"a": [1]}})
    assert rows(sync._describe_run(table, jan(1)), *COUNT_COLUMNS) == [(2, 1, 1, 2)]

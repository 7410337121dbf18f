"""Multi-table load jobs and cross-table consistency checks."""

from tallyhouse.plans.warehouse.consistency import warehouse_consistency_report
from tallyhouse.plans.warehouse.refresh import warehouse_full_refresh
from tallyhouse.plans.warehouse.sync import activity_warehouse_sync

__all__ = [
    "activity_warehouse_sync",
    "warehouse_consistency_report",
    "warehouse_full_refresh",
]

"""User activity: date-list snapshots and bitmasks, engagement reports, journeys and models."""

from tallyhouse.plans.activity.devices import (
    active_users_approx,
    browser_overlap,
    user_device_clusters,
)
from tallyhouse.plans.activity.engagement import (
    active_users_rolling,
    cohort_retention,
    daily_hits_quantiles,
    user_activity_streaks,
    user_growth_accounting,
)
from tallyhouse.plans.activity.journeys import (
    page_transitions,
    signup_funnel,
    user_sessions,
)
from tallyhouse.plans.activity.masks import (
    engagement_histogram,
    user_activity_bitmask,
    user_activity_calendar,
    user_activity_pattern_match,
    user_device_bitmask,
)
from tallyhouse.plans.activity.predictions import (
    user_activity_segments,
    user_churn_model,
)
from tallyhouse.plans.activity.snapshots import (
    activity_snapshots_catch_up,
    hosts_cumulated_backfill,
    user_browsers_first_seen,
    user_devices_cumulated_backfill,
    user_devices_daily_merge,
    users_cumulated_backfill,
    users_cumulated_daily_load,
)

__all__ = [
    "active_users_approx",
    "active_users_rolling",
    "activity_snapshots_catch_up",
    "browser_overlap",
    "cohort_retention",
    "daily_hits_quantiles",
    "engagement_histogram",
    "hosts_cumulated_backfill",
    "page_transitions",
    "signup_funnel",
    "user_activity_bitmask",
    "user_activity_calendar",
    "user_activity_pattern_match",
    "user_activity_segments",
    "user_activity_streaks",
    "user_browsers_first_seen",
    "user_churn_model",
    "user_device_bitmask",
    "user_device_clusters",
    "user_devices_cumulated_backfill",
    "user_devices_daily_merge",
    "user_growth_accounting",
    "user_sessions",
    "users_cumulated_backfill",
    "users_cumulated_daily_load",
]

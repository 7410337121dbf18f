"""Site traffic: monthly metric arrays per user and host, and the reports derived from them."""

from tallyhouse.plans.traffic.audiences import (
    host_audience_overlap_approx,
    host_visitors_approx,
)
from tallyhouse.plans.traffic.forecast import host_traffic_forecast
from tallyhouse.plans.traffic.host_arrays import (
    host_metric_array_month_load,
    host_metric_array_rollup,
    late_hits_repair,
)
from tallyhouse.plans.traffic.trends import host_traffic_anomalies, host_traffic_trend
from tallyhouse.plans.traffic.user_arrays import (
    metric_array_daily_totals,
    metric_array_length_check,
    user_metric_array_backfill,
    user_metric_array_daily_upsert,
)

__all__ = [
    "host_audience_overlap_approx",
    "host_metric_array_month_load",
    "host_metric_array_rollup",
    "host_traffic_anomalies",
    "host_traffic_forecast",
    "host_traffic_trend",
    "host_visitors_approx",
    "late_hits_repair",
    "metric_array_daily_totals",
    "metric_array_length_check",
    "user_metric_array_backfill",
    "user_metric_array_daily_upsert",
]

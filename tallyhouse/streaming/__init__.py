"""Structured Streaming jobs that update tables incrementally as rows arrive.

Each ``maintain_*`` function, like the generic ``stream_datelist``, accepts any streaming DataFrame
and returns the started query. Each job exported here streams the raw table files in place through
one of these functions until all available input is processed, then returns the resulting table.
Rerunning a job on the same warehouse processes only the files that have arrived since.

These tables accept arbitrarily late data, so their state cannot be evicted by a watermark. Per-user
and per-actor state is an aggregate in Spark's state store, and each batch writes the updated groups.
State that grows over time is kept in partitioned tables, and each batch reads the affected partitions.
"""

from tallyhouse.streaming.actors import stream_actors_history
from tallyhouse.streaming.alerts import stream_host_live_alerts
from tallyhouse.streaming.games import stream_game_fact_upsert
from tallyhouse.streaming.hosts import (
    stream_hit_dedupe,
    stream_host_hourly_traffic,
    stream_host_metric_arrays,
)
from tallyhouse.streaming.users import (
    stream_user_bitmask,
    stream_user_datelist,
    stream_user_devices,
    stream_user_sessions,
)

__all__ = [
    "stream_actors_history",
    "stream_game_fact_upsert",
    "stream_hit_dedupe",
    "stream_host_hourly_traffic",
    "stream_host_live_alerts",
    "stream_host_metric_arrays",
    "stream_user_bitmask",
    "stream_user_datelist",
    "stream_user_devices",
    "stream_user_sessions",
]

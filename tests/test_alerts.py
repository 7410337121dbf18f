"""Live alerts on bursty synthetic traffic with daily seasonality and injected spikes and outages."""

import math
import random
from datetime import datetime, timedelta

import pytest

from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.streaming import stream_host_live_alerts
from tests.support import jan_timestamp, make_hit, rows, write_file

# Visits per day. A visit has two hits on average.
HOSTS = {f"h{i}": (10, 18, 80, 500)[i % 4] for i in range(32)}
# Traffic multiplier per (host, day). Outages take longer to detect on low-traffic hosts.
SPIKES = {(f"h{i}", 10 + i % 3): 10 for i in range(8)}
OUTAGES = {(f"h{i}", day): 0 for i in range(8, 16) for day in (11, 12, 13)}
INJECTED_ANOMALIES = {
    (host, "spike"): jan_timestamp(day, 0) for host, day in SPIKES
} | {(host, "silence"): jan_timestamp(11, 0) for host, _ in OUTAGES}


@pytest.fixture(scope="module")
def hits():
    rng, events = random.Random(0), []
    for host, visits in HOSTS.items():
        for day in range(1, 16):
            peak_rate = 1.7 * visits * (SPIKES | OUTAGES).get((host, day), 1)
            day_fraction = 0.0
            while (
                peak_rate
                and (day_fraction := day_fraction + rng.expovariate(peak_rate)) < 1
            ):
                if 1.7 * rng.random() < 1 - 0.7 * math.cos(2 * math.pi * day_fraction):
                    start = jan_timestamp(day, 0) + timedelta(days=day_fraction)
                    hit_times = [
                        start + timedelta(minutes=n) for n in range(rng.randint(1, 3))
                    ]
                    events += [
                        make_hit(1, hit_time, host=host) for hit_time in hit_times
                    ]
    return sorted(events, key=lambda row: row["loaded_at"])


def get_alerts_after_batches(spark, data_dir, *batches):
    for batch_id, batch in enumerate(batches):
        write_file(
            data_dir / WEB_EVENTS.file_name / f"{batch_id}.parquet", WEB_EVENTS, batch
        )
        alerts_df = stream_host_live_alerts(
            spark, str(data_dir), str(data_dir / "warehouse")
        )
    return rows(alerts_df, "host_name", "kind", "raised_at")


@pytest.fixture(scope="module")
def alerts(spark, hits, tmp_path_factory):
    return get_alerts_after_batches(spark, tmp_path_factory.mktemp("alerts"), hits)


def test_injected_anomalies_alert_once_and_promptly_for_all_host_sizes(alerts):
    delays = {
        (host, kind): time - INJECTED_ANOMALIES.get((host, kind), jan_timestamp(1))
        for host, kind, time in alerts
    }
    detected = {
        key
        for key, delay in delays.items()
        if timedelta(0) <= delay <= timedelta(days=3)
    }
    assert len(detected) >= 0.9 * len(INJECTED_ANOMALIES)
    assert len(detected) >= 0.9 * len(alerts)
    assert {(HOSTS[host], kind) for host, kind in detected} >= {
        (10, "spike"),
        (10, "silence"),
    }
    assert max(
        delays[key] for key in INJECTED_ANOMALIES if HOSTS[key[0]] == 500
    ) <= timedelta(hours=8)


def test_batching_and_late_or_future_hits_do_not_change_alerts(
    spark, hits, alerts, tmp_path
):
    next_year = datetime(2024, 1, 9)
    split = len(hits) * 2 // 3
    future_hits = [
        make_hit(1, next_year, host="h3"),
        make_hit(1, jan_timestamp(9), host="h7", loaded_at=next_year),
    ]
    late_hits = [
        make_hit(1, jan_timestamp(8), host="h20", loaded_at=jan_timestamp(9))
    ] * 500
    assert (
        get_alerts_after_batches(
            spark, tmp_path, hits[:split] + future_hits + late_hits, hits[split:]
        )
        == alerts
    )


def test_out_of_order_batch_is_not_dropped(spark, hits, alerts, tmp_path):
    earlier_hits = [row for row in hits if row["loaded_at"] < jan_timestamp(15, 0)]
    assert (
        get_alerts_after_batches(
            spark, tmp_path, hits[len(earlier_hits) :], earlier_hits
        )
        == alerts
    )

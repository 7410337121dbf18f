"""Data quality: raw table audits and profiles, and a load that quarantines invalid rows."""

from tallyhouse.plans.quality.audits import (
    source_domain_violations,
    source_key_violations,
    source_orphan_references,
)
from tallyhouse.plans.quality.conformance import web_events_conform
from tallyhouse.plans.quality.profiles import hit_delivery_lag, source_column_profile

__all__ = [
    "hit_delivery_lag",
    "source_column_profile",
    "source_domain_violations",
    "source_key_violations",
    "source_orphan_references",
    "web_events_conform",
]

"""HyperLogLog sketches for approximate distinct counts.

Unlike distinct counts, sketches can be merged across days and entities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2 ** 14 registers: at most 16 KB per sketch, 0.8% standard error, and exact for small sets.
SKETCH_PRECISION = 14


def build_distinct_sketch(values: Column | str) -> Column:
    """Aggregate the non-null integers or strings of a group into one sketch."""
    return hll_sketch_agg(values, SKETCH_PRECISION)


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge a group's sketches and estimate the distinct count; 0 if there are no sketches."""
    return hll_sketch_estimate(hll_union_agg(sketches))

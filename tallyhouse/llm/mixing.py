"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.llm.steps import (
    materialize_range_slices,
    lot,
    materialize,
    materialize_with_metrics,
    materialize_lookup,
    with_prefix_sum,
)


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return a unique ``row_id``, ``doc_id``, ``source`` and ``size`` (words, 0 for null text)."""
    word_count = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )
    row_id = monotonically_increasing_id().alias("row_id")
    return materialize(
        docs.select(row_id, "doc_id", "source", word_count.alias("size"))
    )


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum ``size`` by ``source`` into ``source_size``, treating null as its own source."""
    return materialize(
        doc_sizes.groupBy("source").agg(zeroifnull(F.sum("size")).alias("source_size"))
    )


def with_cycling_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``weights`` to sources in code point order, nulls last."""
    order = asc_nulls_last("source")
    weight = lit([float(weight) for weight in weights])[col("before") % len(weights)]
    ranked = with_prefix_sum(
        materialize_range_slices(sources, order), [], [order], lit(1)
    )
    return ranked.withColumn("weight", weight).drop("before")


def compute_repetition_rates(
    sources: DataFrame, size_multiplier: float, max_rate: float
) -> DataFrame:
    """Add ``target``, ``rate`` and ``phase`` to rows of ``source``, ``source_size``, ``weight``.

    A budget of ``size_multiplier`` times the total size is allocated by weight. Each target is
    capped at ``max_rate`` times its source size, and the excess is redistributed until no target
    exceeds its cap or all are capped. A source with no size or weight gets a target of zero.
    """
    sources, metrics = materialize_with_metrics(
        sources.fillna({"weight": 0}), size=F.sum("source_size")
    )
    budget = size_multiplier * (metrics["size"] or 0)
    cap = col("source_size") * float(max_rate)
    size_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= size_per_weight * col("weight")
        capped_count, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count
    target = least(cap, size_per_weight * col("weight"))
    rate = zeroifnull(try_divide(target, col("source_size")))
    return materialize_lookup(
        sources.withColumns({"target": target, "rate": rate, "phase": lit(0.0)})
    )


def with_closest_phases(
    rates: DataFrame, doc_sizes: DataFrame, n_phases: int = 16
) -> DataFrame:
    """Set each source's ``phase`` to the one whose sampled size is closest to its target.

    The search covers ``n_phases`` evenly spaced phases. Any phase works for a large source, but a
    few long documents can dominate a small one. Averaged over all phases, the sampled size equals
    the target, so it crosses the target at some phase.
    """

    def evaluate_phase(phase: Column) -> Column:
        sampled_size = F.sum(col("size") * _compute_copy_count("doc_id", phase))
        return struct(
            F.abs(sampled_size - F.max("target")).alias("miss"), phase.alias("phase")
        )

    candidates = array(
        *(evaluate_phase(lit(step / n_phases)) for step in range(n_phases))
    )
    best_phases = (
        doc_sizes.selectExpr("doc_id", "size", "source AS drawn")
        .join(rates, expr("drawn <=> source"))
        .groupBy("drawn")
        .agg(array_min(candidates).phase.alias("best"))
    )
    tuned_rates = rates.join(best_phases, expr("drawn <=> source")).withColumn(
        "phase", col("best")
    )
    return materialize_lookup(tuned_rates.select(rates.columns))


def mix_sources(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Sampling uses a hash of ``doc_id`` offset by the source's ``phase``, so it is deterministic
    regardless of partitioning. The input columns are preserved. Rows are sampled regardless of
    their text, and rows with the same id (including null) share one draw. The join on ``source``
    is null-safe, and sources without a rate are dropped.
    """
    return (
        docs.select(struct("*").alias("row"))
        .join(rates.select("source", "rate", "phase"), expr("row.source <=> source"))
        .select(
            "row",
            explode(
                array_repeat(lit(0), _compute_copy_count("row.doc_id", col("phase")))
            ),
        )
        .select("row.*")
    )


def _compute_copy_count(id_col: str, phase: Column) -> Column:
    base_copies = floor("rate").cast("int")
    draw = (lot(col(id_col).cast("bigint")) + phase) % 1
    return base_copies + (draw < col("rate") - base_copies).cast("int")

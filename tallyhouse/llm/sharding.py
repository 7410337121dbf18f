"""Sharding by balanced label propagation (based on Ugander and Backstrom, 2013).

Linked and large documents start evenly distributed. Each pass proposes moving them to the shard
with most of their neighbours, and accepts moves in order of gain as far as shard capacity allows.
Small unlinked documents are assigned last to balance the shard sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.steps import (
    materialize_range_slices,
    lot,
    materialize,
    materialize_with_metrics,
    materialize_lookup,
    stored_result,
    with_prefix_sum,
)
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.runtime.scratch import release_materialized

# Moves are accepted in priority groups: by floor(log2(gain)), then by one of these hash buckets.
PRIORITY_BUCKETS = 64

# Rows sharing an id form one node up to this limit. Above it, each row becomes its own node.
MAX_ROWS_PER_NODE = 64


def byte_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for a separator."""
    return zeroifnull(octet_length(text)).cast("bigint") + 1


def build_group_links(docs: DataFrame, group_key: Column) -> DataFrame:
    """Link each document ``b`` to the smallest id ``a`` with the same non-null ``group_key``."""
    members = materialize(
        docs.select(col("doc_id").alias("b"), group_key.alias("group"))
    )
    id_ranges = members.groupBy("group").agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    id_ranges = materialize(id_ranges.filter("a < last"))
    return members.join(id_ranges, "group").filter("a < b").select("a", "b")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    size: Column,
    shards: int = 16,
    slack: float = 0.01,
    max_passes: int = 12,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    ``links`` has two columns of ids that should share a shard. A shard's total ``size`` is at most
    ``1 + slack`` times the mean plus one document, so oversized linked groups are split. ``slot``
    is a zero-based row index within the shard, in deterministic pseudorandom order. Label
    propagation stops when no moves remain, or after ``max_passes``.

    Rows with a duplicate or null id each get their own slot. They are placed as one document unless
    they exceed ``MAX_ROWS_PER_NODE``, in which case only one row keeps the id's links. Null sizes
    count as 0. Duplicate links, self-loops and links to unknown documents are ignored.
    """
    node = _build_node_key(col("doc_id")).alias("node")
    rows = docs.select(node, size.alias("size"), struct("*").alias("row"))
    nodes, metrics = _compute_node_sizes(rows)
    if metrics["crowded"]:
        hot_keys = materialize_lookup(
            nodes.filter(col("rows") > MAX_ROWS_PER_NODE).select("node")
        )
        split_rows = _split_into_row_nodes(rows.join(hot_keys, "node", "left_semi"))
        rows = rows.join(hot_keys, "node", "left_anti").unionByName(split_rows)
        nodes, metrics = _compute_node_sizes(rows)
    a, b = (_build_node_key(col(name)) for name in links.columns)
    edge_pair = array(
        *(struct(x.alias("node"), y.alias("neighbour")) for x, y in ((a, b), (b, a)))
    )
    edges = materialize(
        links.dropna().filter(a != b).select(inline(edge_pair)).distinct()
    )

    mean_load = (metrics["size"] or 0) / shards
    is_large = col("size") > slack * mean_load
    linked_nodes = edges.select("node").distinct()
    graph_nodes = (
        nodes.filter(~is_large)
        .join(linked_nodes, "node", "left_semi")
        .union(nodes.filter(is_large))
    )
    graph_nodes = materialize(_distribute_nodes(graph_nodes, [0] * shards))
    graph_nodes, loads = _propagate_labels(
        graph_nodes, edges, shards, (1 + slack) * mean_load, max_passes
    )
    assignments = materialize(
        graph_nodes.unionByName(
            _distribute_nodes(nodes.join(graph_nodes, "node", "left_anti"), loads)
        )
    )
    slot_offsets = materialize(
        with_prefix_sum(
            _with_hash_slice(assignments), ["shard"], _get_hash_order(), col("rows")
        )
    )

    row_number = F.row_number().over(Window.partitionBy("node").orderBy("size"))
    sharded_rows = rows.join(slot_offsets.select("node", "shard", "before"), "node")
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    indexed_rows = sharded_rows.withColumn("slot", col("before") + row_number - 1)
    return indexed_rows.select(row.alias("row")).select("row.*")


def _build_node_key(doc_id: Column) -> Column:
    """Wrap the id in a struct for null-safe joins. ``part`` is set only when an id is split."""
    return struct(
        doc_id.cast("bigint").alias("id"), lit(None).cast("bigint").alias("part")
    )


def _compute_node_sizes(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize per-node ``size`` and ``rows``, with total size and hot key count as metrics."""
    size = zeroifnull(F.sum("size")).alias("size")
    row_count = count("*").alias("rows")
    return materialize_with_metrics(
        rows.groupBy("node").agg(size, row_count),
        size=F.sum("size"),
        crowded=count_if(col("rows") > MAX_ROWS_PER_NODE),
    )


@stored_result
def _split_into_row_nodes(rows: DataFrame) -> DataFrame:
    """Give each row its own node, ordered by content hash. Identical rows are interchangeable."""
    sort_keys = {
        "content": xxhash64(to_json("row")),
        "copy": monotonically_increasing_id(),
    }
    sliced = materialize_range_slices(
        materialize(rows.withColumns(sort_keys)), "node", *sort_keys
    )
    ranked = with_prefix_sum(sliced, ["node"], list(sort_keys), lit(1))
    node = col("node").withField("part", nullifzero("before"))
    return ranked.select(node.alias("node"), "size", "row")


def _get_hash_order() -> list[Column]:
    return [lot("node"), col("node")]


def _with_hash_slice(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn(
        "slice", floor(lot("node") * 8 * get_shuffle_partitions(nodes))
    )


def _distribute_nodes(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign each ``shard`` a range of the hash-ordered nodes, sized to balance ``loads``."""
    nodes, metrics = materialize_with_metrics(nodes, size=F.sum("size"))
    cumulative_loads = accumulate(sorted(loads))
    target_load = min(
        ((metrics["size"] or 0) + total) / n
        for n, total in enumerate(cumulative_loads, start=1)
    )
    bounds = list(accumulate(max(0.0, target_load - load) for load in loads))[:-1]
    midpoint = col("before") + col("size") / 2
    shard = F.size(
        F.filter(lit(bounds).cast("array<double>"), lambda bound: bound <= midpoint)
    )
    node_offsets = with_prefix_sum(
        _with_hash_slice(nodes), [], _get_hash_order(), col("size")
    )
    return node_offsets.select("node", "size", "rows", shard.alias("shard"))


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, shards: int, capacity: float, max_passes: int
) -> tuple[DataFrame, list[int]]:
    """Move nodes to their neighbours' shards, and return the assignments and shard loads."""
    shard_sizes = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
    loads = [shard_sizes.get(shard, 0) for shard in range(shards)]
    idle_passes = 0
    previous_step = nodes
    for pass_index in range(max_passes):
        proposals, metrics = materialize_with_metrics(
            _propose_moves(nodes, edges, pass_index), open=count_if("unhappy")
        )
        if not metrics["open"]:
            break
        release_materialized(previous_step)
        previous_step = proposals
        # Safe to collect: at most one row per shard pair and priority, regardless of node count.
        grouped = proposals.filter("target IS NOT NULL").groupBy(
            "shard", "target", "priority"
        )
        move_groups = grouped.agg(F.sum("size").alias("size")).collect()
        thresholds, loads = _compute_move_thresholds(move_groups, loads, capacity)
        is_accepted = col("priority") > lit(thresholds)[col("target")]
        shard = when(is_accepted, col("target")).otherwise(col("shard"))
        nodes = proposals.select("node", "size", "rows", shard.alias("shard"))
        idle_passes = (
            0
            if any(move.priority > thresholds[move.target] for move in move_groups)
            else idle_passes + 1
        )
        if idle_passes == 2:
            break
    return nodes, loads


def _propose_moves(nodes: DataFrame, edges: DataFrame, pass_index: int) -> DataFrame:
    """Add the ``target`` shard with most neighbours, if it is an improvement, and a ``priority``.

    Nodes follow smaller ids in even passes and larger ids in odd passes, which stops two neighbours
    from just swapping shards. ``unhappy`` flags nodes that would move in either kind of pass.
    """
    is_eligible = expr("neighbour > node" if pass_index % 2 else "neighbour < node")
    candidates = (
        edges.join(nodes.selectExpr("node AS neighbour", "shard"), "neighbour")
        .groupBy("node", "shard")
        .agg(count("*").alias("votes"), bool_or(is_eligible).alias("open"))
        .groupBy("node")
        .agg(collect_list(struct("votes", "shard", "open")).alias("options"))
    )
    current = F.filter("options", lambda option: option.shard == col("shard"))
    current_votes = zeroifnull(array_max(current).votes)
    best = array_max(F.filter("options", lambda option: option.open))
    gain = best.votes - current_votes
    priority = floor(log2(gain)) * PRIORITY_BUCKETS + floor(
        lot("node", seed=pass_index + 1) * PRIORITY_BUCKETS
    )
    return nodes.join(candidates, "node", "left").select(
        *nodes.columns,
        (array_max("options").votes > current_votes).alias("unhappy"),
        when(gain > 0, best.shard).alias("target"),
        priority.alias("priority"),
    )


def _compute_move_thresholds(
    move_groups: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[int], list[int]]:
    """Return the priority that a move into each shard must exceed, and the resulting loads.

    All moves start out accepted so that full shards can swap nodes. An overloaded shard then
    rejects its lowest-priority incoming moves, which may in turn overload their source shards.
    """
    limits, loads = [max(capacity, load) for load in loads], list(loads)
    incoming: list[list[Row]] = [[] for _ in loads]
    for move in sorted(move_groups, key=lambda move: -move.priority):
        incoming[move.target].append(move)
        loads[move.target] += move.size
        loads[move.shard] -= move.size
    thresholds = [-1] * len(loads)
    while overloaded := [
        shard for shard, limit in enumerate(limits) if loads[shard] > limit
    ]:
        for shard in overloaded:
            thresholds[shard] = incoming[shard][-1].priority
            while incoming[shard] and incoming[shard][-1].priority == thresholds[shard]:
                move = incoming[shard].pop()
                loads[shard] -= move.size
                loads[move.shard] += move.size
    return thresholds, loads

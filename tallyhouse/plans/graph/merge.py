"""Incremental merge of new and corrected games into the player-pair totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when, xxhash64

from tallyhouse.operators.facts import keep_max_row_per_key
from tallyhouse.operators.pairs import mirror_pairs, build_cooccurrence_pairs
from tallyhouse.plans.games.model import APPEARANCE_GRAIN
from tallyhouse.plans.graph.model import pair_edge_type
from tallyhouse.runtime.scratch import temporary
from tallyhouse.sources.raw import GAME_DETAILS, GAMES
from tallyhouse.sources.tables import TableSpec, Warehouse, get_latest_batch_rows

# Each pair is stored once, with the smaller ID as subject; the reverse edge is derived on read.
# The *_scored columns count games with non-null points, so a correction can reset a sum to null.
PAIR_EDGES = TableSpec(
    "player_pair_edges",
    """subject_player_id bigint, object_player_id bigint, edge_type string, num_games bigint,
    added_games bigint, subject_points bigint, object_points bigint, subject_scored bigint,
    object_scored bigint""",
    key=("subject_player_id", "object_player_id", "edge_type"),
)
# The box score rows included in the totals, with a checksum of all raw rows for their game. Only
# batches listed in the PAIR_EDGES metadata are committed, so an interrupted merge has no effect.
MERGED_BOX_SCORES = TableSpec(
    "player_pair_merged_lines",
    f"{GAME_DETAILS.columns}, checksum decimal(38,0), batch bigint",
)


def pair_edges_season_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Merge games up to ``season`` (the latest by default) into the stored player-pair totals.

    Merged games are tracked, so the job is safe to rerun during a season: late-arriving games are
    picked up and games whose box scores changed are reprocessed. If the table does not exist, it is
    first backfilled from earlier seasons and games with an unknown season.
    """
    games = GAMES.read(spark, data_dir)
    box_scores = GAME_DETAILS.read(spark, data_dir)
    if season is None:
        season = games.agg(F.max("season")).first()[0] or 0
    warehouse = Warehouse(spark, output_dir)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*box_scores.columns, *map(isnull, box_scores.columns))
    checksums = box_scores.groupBy("game_id").agg(
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum")
    )
    checksums_with_season = checksums.join(
        games.select("game_id", "season"), "game_id", "left"
    )
    with temporary(checksums_with_season) as (source_games, _):
        effective_season = coalesce("season", lit(season - 1))
        if not warehouse.table(PAIR_EDGES).exists():
            _merge_changed_games(
                warehouse, box_scores, source_games.filter(effective_season < season)
            )
        _merge_changed_games(
            warehouse, box_scores, source_games.filter(effective_season <= season)
        )

    totals = warehouse.table(PAIR_EDGES).read().drop("subject_scored", "object_scored")
    id_columns = ("subject_player_id", "object_player_id")
    points_columns = ("subject_points", "object_points")
    return mirror_pairs(totals, id_columns, points_columns).select(totals.columns)


def _merge_changed_games(
    warehouse: Warehouse, box_scores: DataFrame, source_games: DataFrame
) -> None:
    """Merge new and changed games into the totals, retracting their previous contributions."""
    edges_table = warehouse.table(PAIR_EDGES)
    merge_log = warehouse.table(MERGED_BOX_SCORES)
    committed_batches = edges_table.note("batches", [])
    batch_id = merge_log.manifest().version
    merged_rows = merge_log.read().filter(col("batch").isin(committed_batches))
    unmerged_games = source_games.join(
        merged_rows.select("game_id", "checksum").distinct(),
        ["game_id", "checksum"],
        "left_anti",
    )
    with temporary(unmerged_games, low=F.min("game_id"), high=F.max("game_id")) as (
        changed_games,
        metrics,
    ):
        if edges_table.exists() and not metrics["rows"]:
            return

        def filter_to_changed_games(df: DataFrame) -> DataFrame:
            in_range = df.filter(
                col("game_id").between(metrics["low"], metrics["high"])
            )
            return in_range.join(changed_games, "game_id", "left_semi")

        old_rows = get_latest_batch_rows(
            filter_to_changed_games(merged_rows), APPEARANCE_GRAIN
        ).select(box_scores.columns)
        new_rows = keep_max_row_per_key(
            filter_to_changed_games(box_scores).unionByName(old_rows), APPEARANCE_GRAIN
        )
        new_rows = merge_log.append(
            new_rows.join(changed_games, "game_id").withColumn("batch", lit(batch_id))
        )
        existing_games = old_rows.select(
            "game_id", lit(False).alias("is_added")
        ).distinct()
        signed_rows = [
            df.selectExpr(
                *APPEARANCE_GRAIN, "team_abbreviation", "pts", f"{sign}L AS sign"
            )
            for df, sign in ((old_rows, -1), (new_rows, 1))
        ]
        changes = (
            signed_rows[0].union(signed_rows[1]).join(existing_games, "game_id", "left")
        )
        changes = changes.fillna({"is_added": edges_table.exists()})
        with temporary(changes) as (staged_changes, _):
            edges_table.replace(
                _apply_pair_deltas(edges_table.read(), staged_changes),
                {"batches": [*committed_batches, batch_id]},
            )


def _apply_pair_deltas(totals: DataFrame, changes: DataFrame) -> DataFrame:
    pair_deltas = (
        build_cooccurrence_pairs(changes, ["game_id", "sign", "is_added"], "player_id")
        .withColumn("same_group", expr("a.team_abbreviation = b.team_abbreviation"))
        .withColumn("edge_type", pair_edge_type())
        .selectExpr(
            "a.player_id AS subject_player_id",
            "b.player_id AS object_player_id",
            "edge_type",
            "sign AS num_games",
            "if(is_added, 1, 0) AS added_games",
            "sign * a.pts AS subject_points",
            "sign * b.pts AS object_points",
            "nvl2(a.pts, sign, 0) AS subject_scored",
            "nvl2(b.pts, sign, 0) AS object_scored",
        )
    )
    nullable_points = {
        f"{side}_points": when(col(f"{side}_scored") > 0, col(f"{side}_points"))
        for side in ("subject", "object")
    }
    return (
        totals.withColumn("added_games", lit(0))
        .unionByName(pair_deltas)
        .groupBy(*PAIR_EDGES.key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in totals.columns
                if name not in PAIR_EDGES.key
            )
        )
        .filter("num_games > 0")
        .withColumns(nullable_points)
    )

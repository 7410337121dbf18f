"""Versioned Parquet tables using the write-audit-publish pattern.

Every load writes plain Parquet to a new directory and is validated there. It becomes visible only
once a small versioned manifest references it::

    <table>/data/load=<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/00000001.json

Files are never overwritten, so readers never see a partial load, an interrupted load leaves the
table unchanged, and earlier versions stay readable. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from tallyhouse.operators.quality import conform_to_schema, enforce_constraints
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import new_scratch_path

Metadata = Mapping[str, Any]
# Maps each partition value to its data directories, oldest first.
PartitionFolders = Mapping[str, list[str]]

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Placeholder partition value for unpartitioned tables.
_UNPARTITIONED = ""


@dataclass(frozen=True)
class TableSpec:
    """The schema, partitioning and constraints of a published table.

    ``key`` must be non-null and unique within each partition, ``required`` columns must be
    non-null, and columns in ``domains`` must be null or one of the accepted values. ``defaults``
    supplies values for columns missing from a load. Each file is sorted by ``key``, ascending.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    partition: str | None = None
    required: Sequence[str] = ()
    domains: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition column into evenly sized shuffle partitions.

        Otherwise, in a load with many partitions, every task writes a small file to each of them.
        """
        return df.hint("rebalance", self.partition)


@dataclass(frozen=True)
class Manifest:
    """One version of a table: each partition's data directories, plus writer metadata."""

    version: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    notes: Metadata = field(default_factory=dict)

    def updated(self, folders: PartitionFolders, notes: Metadata | None) -> Manifest:
        """Return the next version with ``folders`` and ``notes`` upserted, keeping other entries."""
        merged_notes = {**self.notes, **(notes or {})}
        return Manifest(self.version + 1, {**self.folders, **folders}, merged_notes)


@dataclass(frozen=True)
class StagedLoad:
    """Data that has been written but is not yet visible to readers."""

    rows: DataFrame
    folders: PartitionFolders


@dataclass(frozen=True)
class Draft:
    """An unpublished version that passed its table's constraint checks, with its new ``rows``."""

    rows: DataFrame
    manifest: Manifest


class Table:
    """A published table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._data = Folder(spark, f"{root}/{spec.name}/data")
        self._versions = Folder(spark, f"{root}/{spec.name}/versions")
        self._known_version = 0

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the given or latest manifest. Version 0 is the table before its first load."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Manifest()
        return Manifest(**json.loads(self._versions.read_text(_manifest_name(version))))

    def note(self, name: str, default: Any = None) -> Any:
        return self.manifest().notes.get(name, default)

    def exists(self) -> bool:
        return self.manifest().version > 0

    def partitions(self) -> list[str]:
        """Return the published partition values as strings, including empty partitions."""
        return sorted(self.manifest().folders)

    def has_partition(self, value: Any) -> bool:
        return _format_partition_value(value) in self.manifest().folders

    def published_at(self) -> int:
        """Return the publish time of the latest version in epoch milliseconds."""
        return self._versions.modified(_manifest_name(self._latest_version()))

    def read(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the published rows. If ``partitions`` is given, prune the rest before file listing."""
        return self.scan(self.manifest(version).folders, partitions)

    def replace(
        self,
        df: DataFrame,
        notes: Metadata | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the whole table with ``df`` and return the written rows.

        ``check`` is called on the staged rows first and may raise to prevent publishing.
        """
        draft = self.draft(df, notes=notes, afresh=True)
        if check:
            check(draft.rows)
        return self.publish(draft)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable = (), notes: Metadata | None = None
    ) -> DataFrame:
        """Replace the partitions present in ``df`` and return the written rows.

        Those listed in ``partitions`` are replaced even if that empties them. Others are unchanged.
        """
        return self.publish(self.draft(df, partitions, notes))

    def append(
        self,
        df: DataFrame,
        notes: Metadata | None = None,
        instead_of: PartitionFolders | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the written rows. The key is validated only within ``df``.

        The directories in ``instead_of`` are removed from the manifest in the same commit.
        """
        manifest = self.manifest()
        staged = self._audited(df)
        removed_folders = {
            name for names in (instead_of or {}).values() for name in names
        }
        updated_folders = {
            partition: [
                name
                for name in manifest.folders.get(partition, [])
                if name not in removed_folders
            ]
            + staged.folders.get(partition, [])
            for partition in {*staged.folders, *(instead_of or {})}
        }
        return self.publish(
            Draft(staged.rows, manifest.updated(updated_folders, notes))
        )

    def draft(
        self,
        df: DataFrame,
        partitions: Iterable = (),
        notes: Metadata | None = None,
        afresh: bool = False,
    ) -> Draft:
        """Stage and validate ``df`` as ``replace_partitions`` does, without publishing it.

        With ``afresh``, the new version drops all existing partitions and metadata.
        """
        manifest = self.manifest()
        staged = self._audited(df)
        base_manifest = Manifest(manifest.version) if afresh else manifest
        empty_partitions = {_format_partition_value(value): [] for value in partitions}
        return Draft(
            staged.rows,
            base_manifest.updated({**empty_partitions, **staged.folders}, notes),
        )

    def publish(self, draft: Draft) -> DataFrame:
        manifest = draft.manifest
        self._versions.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        return draft.rows

    def stage(self, df: DataFrame) -> StagedLoad:
        """Conform ``df`` to the table schema by column name and write it without publishing."""
        load_dir = self._data.claim("load=id")
        partition_col = self.spec.partition
        output_df = conform_to_schema(df, self.spec.schema, self.spec.defaults)
        if self.spec.key:
            output_df = output_df.sortWithinPartitions(
                *filter(None, [partition_col, *self.spec.key])
            )
        output_df.write.parquet(
            f"{self._data.path}/{load_dir}",
            partitionBy=partition_col,
            compression="zstd",
        )
        if partition_col:
            names = self._data.names(load_dir)
            folders = {
                unquote(name.partition("=")[2]): [f"{load_dir}/{name}"]
                for name in names
            }
        else:
            folders = {_UNPARTITIONED: [load_dir]}
        return StagedLoad(self.scan(folders), folders)

    def unused_loads(self, keep_versions: int = 1) -> list[str]:
        """List load directories not referenced by the latest ``keep_versions`` versions.

        Intended for retention jobs. Call it while no job is writing, or the in-progress load is
        listed too.
        """
        referenced = self._used_loads(keep_versions)
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced
        ]

    def expire_own_loads(self, keep_versions: int) -> None:
        """Delete this writer's loads not referenced by the latest ``keep_versions`` versions."""
        for name in self._data.claimed - self._used_loads(keep_versions):
            self._data.remove_claimed(name)

    def size(self, folder: str) -> int:
        """Return the size in bytes of a directory listed in a manifest."""
        return self._data.size(folder)

    def scan(
        self, folders: PartitionFolders, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read a manifest's ``folders``, optionally limited to the given ``partitions``."""
        schema = self.spec.schema
        partition_values = (
            folders
            if partitions is None
            else set(map(_format_partition_value, partitions))
        )
        paths = [
            f"{self._data.path}/{name}"
            for value in partition_values
            for name in folders.get(value, [])
        ]
        if not paths:
            empty_df = self.spark.range(0).drop("id").filter("false")
            return conform_to_schema(
                empty_df, schema, defaults=dict.fromkeys(schema.names)
            )
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*sorted(paths)).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def _used_loads(self, keep_versions: int) -> set[str]:
        latest = self.manifest().version
        return {
            folder.partition("/")[0]
            for version in range(max(latest - keep_versions, 0) + 1, latest + 1)
            for folders in self.manifest(version).folders.values()
            for folder in folders
        }

    def _latest_version(self) -> int:
        """Return the latest version number.

        Versions are consecutive, so after one directory listing it is enough to probe for the next.
        """
        if not self._known_version and (names := self._versions.names()):
            self._known_version = int(names[-1].removesuffix(".json"))
        while self._versions.exists(_manifest_name(self._known_version + 1)):
            self._known_version += 1
        return self._known_version

    def _audited(self, df: DataFrame) -> StagedLoad:
        spec, staged = self.spec, self.stage(df)
        partition_cols = [spec.partition] if spec.partition else []
        enforce_constraints(
            staged.rows,
            spec.name,
            spec.key,
            spec.required,
            spec.domains,
            partition_cols,
        )
        return staged


class Warehouse:
    """A directory of published tables. ``root`` defaults to a new path in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def streamed(self, spec: TableSpec) -> Table:
        """Return the streaming variant of a table, which has an extra ``batch`` column."""
        streaming_spec = replace(spec, columns=f"{spec.columns}, batch bigint")
        return Table(self.spark, f"{self.root}/live", streaming_spec)

    def newest(self, spec: TableSpec, *partitions: Any) -> Table | None:
        """Return the last published variant, batch or streaming, that has all ``partitions``."""
        candidates = [
            table
            for table in (self.table(spec), self.streamed(spec))
            if table.exists() and all(map(table.has_partition, partitions))
        ]
        return max(candidates, key=Table.published_at, default=None)

    def published(self, spec: TableSpec, *partitions: Any) -> DataFrame:
        """Read a table or selected partitions for reporting. Raise ``LookupError`` if unpublished."""
        table = self.newest(spec, *partitions)
        if table is None:
            requested = " ".join([spec.name, *map(str, partitions)])
            raise LookupError(f"{self.root} has no published {requested}")
        return get_latest_batch_rows(
            table.read(partitions or None), table.note("entity")
        ).drop("batch")


def get_latest_batch_rows(
    df: DataFrame, entity_cols: Sequence[str] | None
) -> DataFrame:
    """Return the rows from each entity's latest batch, or all rows without ``entity_cols``."""
    if not entity_cols:
        return df
    window = Window.partitionBy(*entity_cols).orderBy(desc("batch"))
    return df.withColumn("_age", rank().over(window)).filter("_age = 1").drop("_age")


def _format_partition_value(value: Any) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"

"""Versioned table store that publishes a job's tables atomically.

A run writes its rows to new folders under `<location>/data`, then commits a numbered manifest to
`<location>/versions` that lists each table's folders. Readers use the latest manifest. As a result, an interrupted
run leaves the previous version readable, a rerun supersedes it, and no file is ever overwritten.

A table can be partitioned by day or by a hash of its key, so that a change writes only the affected partitions.
It can also be sorted by an ID, so that a lookup reads only the pages containing the requested IDs. Reads use
ordinary filters, which Spark applies through partition pruning and Parquet data skipping.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastevote.filesystem import FileSystem
from tastevote.operators.frames import broadcast_if_small, upsert_rows
from tastevote.operators.ordering import get_latest_per_key
from tastevote.reporting import log
from tastevote.sources.skipping import (
    PAGE_ROWS,
    collect_lookup_keys,
    build_in_predicate,
    writer_options,
)
from tastevote.workspace import map_concurrently, resolve_output_folder

_MANIFEST_NAME = re.compile(r"[0-9]{10}\.json")
_VERSION_COLUMN = "_version"
_PARTITION_COLUMN = "_partition"
_COMPACT_AFTER = 16
_ROWS_PER_BUCKET = 1 << 26
_MAX_BUCKETS = 1 << 12


@dataclass(frozen=True)
class Append:
    """Append `rows` to a table.

    The first write sets the table's layout: `partition` is an integer SQL expression, `sorted_by` is an integer sort
    column for lookups, and `page_rows` is the maximum number of rows per Parquet page.
    """

    rows: DataFrame
    partition: str | None = None
    sorted_by: str | None = None
    page_rows: int = PAGE_ROWS


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows` by `keys`, which must determine the table's layout. Only these rows are written (merge-on-read)."""

    rows: DataFrame
    keys: Sequence[str]
    partition: str | None = None
    sorted_by: str | None = None
    page_rows: int = PAGE_ROWS


@dataclass(frozen=True)
class Rewrite:
    """Rewrite the partitions that the rows of `touched_by` map to by applying `revise` to their contents.

    Files in other partitions are left unchanged. An unpartitioned table is rewritten in full.
    """

    touched_by: DataFrame
    revise: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Export:
    """Export files in a custom format. `write` is called with the path of a new output folder."""

    write: Callable[[str], None]


# A plain DataFrame replaces the table.
Change = DataFrame | Append | Upsert | Rewrite | Export


@dataclass(frozen=True)
class Snapshot:
    """The tables and properties of one published version. Version 0 means that nothing has been published.

    `own_folders` holds the folders written by the chain of commits that produced this instance.
    """

    spark: SparkSession
    location: str
    version: int = 0
    tables: Mapping[str, dict] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)
    own_folders: frozenset[str] = frozenset()
    _scans: dict[tuple, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def used_folders(self) -> set[str]:
        """The folders referenced by any table, relative to `location`."""
        return {folder for entry in self.tables.values() for folder in entry["folders"]}

    def folders(self, name: str) -> list[str]:
        """Return the full paths of a table's data folders."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"No table '{name}' has been published at {self.location}."
            )
        return [f"{self.location}/{folder}" for folder in self.tables[name]["folders"]]

    def table(self, name: str, touched_by: DataFrame | None = None) -> DataFrame:
        """Read a table at this version, optionally pruned to the partitions that the rows of `touched_by` map to."""
        if touched_by is None or not self.tables.get(name, {}).get("partition"):
            return self._current_rows(name, lambda rows: rows)
        partition_filter = build_in_predicate(
            _PARTITION_COLUMN, self._partitions_of(name, touched_by)
        )
        return self._current_rows(name, lambda rows: rows.filter(partition_filter))

    def lookup(self, name: str, key: str, lookup_df: DataFrame) -> DataFrame:
        """Return the rows of a table whose integer column `key` has a match in `lookup_df`.

        If the table is partitioned, `key` must determine the partition. Up to `spark.tastevote.maxLookupKeys` keys
        are pushed down to the scan. Larger key sets are semi-joined with the full table, which is shuffled only if
        the keys are too many to broadcast.
        """
        keys, partition = lookup_df.select(key).dropna(), self.tables.get(name, {}).get(
            "partition"
        )
        if (
            key_rows := collect_lookup_keys(
                keys.selectExpr(key, f"{partition or 0} AS {_PARTITION_COLUMN}")
            )
        ) is None:
            keys = broadcast_if_small(keys.distinct(), keys.distinct().count())
            return self._current_rows(
                name, lambda rows: rows.join(keys, key, "left_semi")[rows.columns]
            )
        conditions = [
            build_in_predicate(column, (row[column] for row in key_rows))
            for column in (key, _PARTITION_COLUMN)
        ]
        return self._current_rows(
            name,
            lambda rows: rows.filter(" AND ".join(conditions[: 2 if partition else 1])),
        )

    def table_or_empty(
        self, name: str, like: DataFrame, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Like `table`, but return an empty DataFrame with the schema of `like` if the table does not exist."""
        return self.table(name, touched_by) if name in self.tables else like.limit(0)

    def lookup_or_empty(self, name: str, key: str, lookup_df: DataFrame) -> DataFrame:
        """Like `lookup`, but return an empty DataFrame with the schema of `lookup_df` if the table does not exist."""
        return (
            self.lookup(name, key, lookup_df)
            if name in self.tables
            else lookup_df.limit(0)
        )

    def commit(
        self, changes: Mapping[str, Change], properties: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Apply `changes` and publish the next version. All other tables and properties carry over unchanged."""
        version = self.version + 1
        run = uuid.uuid4().hex[:12]
        entries = map_concurrently(
            self.spark, lambda name: self._apply(name, changes[name], run), changes
        )
        manifest = {
            "tables": {**self.tables, **dict(zip(changes, entries))},
            "properties": {**self.properties, **(properties or {})},
        }
        fs = FileSystem(self.spark, self.location)
        staging_path = f"{self.location}/versions/draft-{run}"
        fs.create_text(staging_path, json.dumps(manifest))
        fs.rename(staging_path, f"{self.location}/versions/{version:010d}.json")
        log.info(
            "Published %s as version %d of %s",
            ", ".join(changes),
            version,
            self.location,
        )
        new_folders = {
            folder for entry in entries for folder in entry["folders"]
        } - self.used_folders
        return Snapshot(
            self.spark,
            self.location,
            version,
            **manifest,
            own_folders=self.own_folders | new_folders,
        )

    def _current_rows(
        self, name: str, apply_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        folders = self.folders(name)
        entry = self.tables[name]
        if "schema" not in entry:
            raise ValueError(f"'{name}' is not a table. Its files are in {folders[0]}.")
        if not (keys := entry["keys"]):
            return apply_filter(self._read(name, folders)).drop(_PARTITION_COLUMN)
        base_folders = set(
            {
                _parse_partition_value(folder): folder for folder in reversed(folders)
            }.values()
        )
        rows = apply_filter(self._read(name, sorted(base_folders)))
        if delta_folders := [
            folder for folder in folders if folder not in base_folders
        ]:
            rows = upsert_rows(
                rows,
                get_latest_per_key(
                    apply_filter(self._read(name, delta_folders)),
                    keys,
                    [_VERSION_COLUMN],
                ),
                keys,
            )
        return rows.drop(_VERSION_COLUMN, _PARTITION_COLUMN)

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read `paths`, memoizing the scan so that a long-lived snapshot does not repeat the file listing."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        reader = self.spark.read
        if self.tables[name].get("partition"):
            schema.add(_PARTITION_COLUMN, "long")
            reader = reader.options(
                basePath=self.location, ignoreInvalidPartitionPaths=True
            )
        if not paths:
            return self.spark.range(0).select(
                *(
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        if tuple(paths) not in self._scans:
            self._scans[tuple(paths)] = reader.schema(schema).parquet(*paths)
        return self._scans[tuple(paths)]

    def _partitions_of(self, name: str, rows: DataFrame) -> set[int | None]:
        if not (partition := self.tables[name].get("partition")):
            return {None}
        return {value for (value,) in rows.selectExpr(partition).distinct().collect()}

    def _apply(self, name: str, change: Change, run: str) -> dict:
        entry, folder = self.tables.get(name), self._new_folder(name, 0, run)
        if isinstance(change, Export):
            change.write(f"{self.location}/{folder}")
            return {"folders": [folder]}
        if isinstance(change, DataFrame):
            entry, change = None, Append(change)
        if isinstance(change, Rewrite):
            affected_partitions = self._partitions_of(name, change.touched_by)
            retained_folders = [
                folder
                for folder in entry["folders"]
                if _parse_partition_value(folder) not in affected_partitions
            ]
            partition_filter = (
                "true"
                if None in affected_partitions
                else build_in_predicate(_PARTITION_COLUMN, affected_partitions)
            )
            rows = change.revise(
                self._current_rows(
                    name, lambda existing_rows: existing_rows.filter(partition_filter)
                )
            )
        else:
            rows = change.rows
            retained_folders = self._compacted(name, run) if entry else []
            partition = change.partition and f"coalesce({change.partition}, -1)"
            layout = {
                "partition": partition,
                "sorted_by": change.sorted_by,
                "page_rows": change.page_rows,
            }
            entry = entry or {"keys": [], **layout}
        keys = list(change.keys) if isinstance(change, Upsert) else entry["keys"]
        rows = (
            rows.withColumn(_VERSION_COLUMN, F.lit(self.version + 1)) if keys else rows
        )
        folders = retained_folders + self._write(rows, folder, entry)
        return {
            **entry,
            "folders": folders,
            "schema": rows.schema.jsonValue(),
            "keys": keys,
        }

    def _write(self, rows: DataFrame, folder: str, entry: Mapping) -> list[str]:
        path = f"{self.location}/{folder}"
        partition = entry.get("partition")
        sort_key = entry.get("sorted_by")
        options = (
            writer_options(sort_key, entry.get("page_rows", PAGE_ROWS))
            if sort_key
            else {}
        )
        if not partition:
            (rows.orderBy(sort_key) if sort_key else rows).write.options(
                **options
            ).parquet(path)
            return [folder]
        rebalanced = rows.withColumn(_PARTITION_COLUMN, F.expr(partition)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced = (
            rebalanced.sortWithinPartitions(_PARTITION_COLUMN, sort_key)
            if sort_key
            else rebalanced
        )
        rebalanced.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(path)
        return [
            f"{folder}/{name}"
            for name in FileSystem(self.spark, path).list_names(path)
            if _PARTITION_COLUMN in name
        ]

    def _compacted(self, name: str, run: str) -> list[str]:
        """Run tiered compaction on a table and return its resulting folders.

        Once a partition has `_COMPACT_AFTER` folders at one level, they are merged into one folder at the next level.
        This keeps both the folder count and write amplification logarithmic in the number of writes.
        """
        folders, keys = self.tables[name]["folders"], self.tables[name]["keys"]
        for level in count():
            level_folders = [
                folder for folder in folders if f"/level-{level}/" in folder
            ]
            folder_counts = Counter(map(_parse_partition_value, level_folders))
            if not (
                to_compact := {
                    folder
                    for folder in level_folders
                    if folder_counts[_parse_partition_value(folder)] >= _COMPACT_AFTER
                }
            ):
                return folders
            rows = self._read(
                name, [f"{self.location}/{folder}" for folder in sorted(to_compact)]
            )
            merged = get_latest_per_key(rows, keys, [_VERSION_COLUMN]) if keys else rows
            folders = [folder for folder in folders if folder not in to_compact]
            folders += self._write(
                merged, self._new_folder(name, level + 1, run), self.tables[name]
            )

    def _new_folder(self, name: str, level: int, run: str) -> str:
        return f"data/{name}/level-{level}/{self.version + 1}-{run}"


def hash_partition_expr(id_column: str, n_buckets: float) -> str | None:
    """Return a `partition` expression that hashes an ID into at most 4,096 buckets, or None for a single bucket."""
    n_buckets = min(math.ceil(n_buckets), _MAX_BUCKETS)
    return (
        f"pmod(xxhash64(bigint({id_column})), {n_buckets})" if n_buckets > 1 else None
    )


def sized_partition_expr(
    spark: SparkSession, id_column: str, n_rows: int
) -> str | None:
    """A `partition` with `spark.tastevote.rowsPerBucket` rows each, so that a lookup opens few of many files."""
    rows_per_bucket = int(
        spark.conf.get("spark.tastevote.rowsPerBucket", str(_ROWS_PER_BUCKET))
    )
    return hash_partition_expr(id_column, n_rows / rows_per_bucket)


def open_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Open the latest snapshot published at `location`."""
    fs = FileSystem(spark, location)
    latest_manifest_name = max(
        filter(_MANIFEST_NAME.fullmatch, fs.list_names(f"{location}/versions")),
        default=None,
    )
    if latest_manifest_name is None:
        return Snapshot(spark, location)
    manifest = json.loads(fs.read_text(f"{location}/versions/{latest_manifest_name}"))
    return Snapshot(
        spark, location, int(latest_manifest_name.removesuffix(".json")), **manifest
    )


def publish(
    spark: SparkSession,
    location: str | None,
    tables: Mapping[str, Change],
    properties: Mapping[str, Any] | None = None,
) -> Snapshot:
    """Publish a version that replaces all tables at `location`. If `location` is None, use a new shared folder."""
    location = resolve_output_folder(spark, location)
    return Snapshot(spark, location, open_snapshot(spark, location).version).commit(
        tables, properties
    )


def republish(
    source_snapshot: Snapshot, location: str, reports: Mapping[str, Change]
) -> Snapshot:
    """Promote a snapshot from a subfolder of `location` to replace the version there, without copying data."""
    prefix = source_snapshot.location.removeprefix(f"{location}/")
    tables = {
        name: {
            **entry,
            "folders": [f"{prefix}/{folder}" for folder in entry["folders"]],
        }
        for name, entry in source_snapshot.tables.items()
    }
    version = open_snapshot(source_snapshot.spark, location).version
    return Snapshot(
        source_snapshot.spark, location, version, tables, source_snapshot.properties
    ).commit(reports)


def _parse_partition_value(folder: str) -> int | None:
    value = folder.rpartition("/")[2].partition(f"{_PARTITION_COLUMN}=")[2]
    return int(value) if value else None

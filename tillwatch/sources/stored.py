"""Versioned Parquet tables for incremental and streaming jobs.

Each write goes to its own folder, partitioned into *buckets* by an expression on the key. It is
committed by a small index file that lists the data folders of every bucket. As a result:

* writes are atomic: a job that fails midway leaves the table unchanged;
* writes are idempotent: rewriting a committed version is a no-op, so replays are safe;
* ``before=version`` gives a replayed step the same table state as its first attempt;
* a step reads only the buckets that its rows map to, regardless of the history's length;
* each bucket is compacted independently, after ``compact_after`` writes to it.

A table supports one writer at a time, and its bucketing rule is fixed by the first write. Nothing
is ever deleted: folders from superseded and failed writes remain, and each retry uses a new folder.
"""

import itertools
import json
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from tillwatch.sources import files
from tillwatch.sources.readers import create_empty_table

HASH_BUCKETS_SETTING = "spark.tillwatch.hashBuckets"
IDS_PER_BUCKET_SETTING = "spark.tillwatch.idsPerBucket"
SINGLE_BUCKET_EXPR = "0"

# ID ranges wrap around after this many buckets, which bounds the index size even for random IDs.
_RANGE_BUCKETS = 4096
_CHANGES, _SNAPSHOT = "changes", "snapshot"
_BUCKET_COLUMN = "_bucket"

# Maps each bucket to its data folders, oldest first.
_FoldersByBucket = dict[int, list[str]]


def bucket_by_id_range(spark: SparkSession, column: str) -> str:
    """Return range-bucketing SQL for an increasing ID; a batch maps to the latest bucket or two."""
    ids_per_bucket = int(spark.conf.get(IDS_PER_BUCKET_SETTING, str(1 << 22)))
    return f"pmod({column} div {ids_per_bucket}, {_RANGE_BUCKETS})"


def bucket_by_hash(spark: SparkSession, column: str) -> str:
    """Return hash-bucketing SQL for a key with no useful ordering."""
    return (
        f"pmod(xxhash64({column}), {int(spark.conf.get(HASH_BUCKETS_SETTING, '16'))})"
    )


class _VersionedFolder(ABC):
    """Base class for versioned, bucketed tables. ``rule`` is SQL mapping a key to a bucket ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str],
        rule: str = SINGLE_BUCKET_EXPR,
        compact_after: int = 24,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(ddl)
        self.key = list(key)
        self.compact_after = compact_after
        index = self._index()
        if not index and files.glob(spark, f"{path}/*/part-*"):
            raise ValueError(
                f"{path} holds a table without buckets; rebuild it in a new folder"
            )
        self.rule = index.get("rule", rule)

    @property
    def bucket(self) -> Column:
        """The column expression for a row's bucket ID."""
        return coalesce(expr(self.rule).cast("long"), lit(0))

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct bucket IDs of the rows in ``df``."""
        return {bucket for (bucket,) in df.select(self.bucket).distinct().collect()}

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        index_paths = files.glob(self.spark, f"{self.path}/index/*.json")
        return [
            int(posixpath.basename(path).removesuffix(".json")) for path in index_paths
        ]

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return files.is_file(self.spark, self._index_path(version))

    def next_version(self) -> int:
        """Return the version number after the latest commit, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    @abstractmethod
    def _current(self, folders: _FoldersByBucket) -> DataFrame:
        """Return the current rows of the given buckets."""

    def _index_path(self, version: int) -> str:
        return f"{self.path}/index/{version:010d}.json"

    def _index(self, before: int | None = None) -> dict:
        # Fast path for streams: find the previous batch without listing every version.
        if before and self.has_version(before - 1):
            prior_versions = [before - 1]
        else:
            prior_versions = [
                v for v in self.versions() if before is None or v < before
            ]
        if not prior_versions:
            return {}
        return json.loads(
            files.read_text(self.spark, self._index_path(prior_versions[-1]))
        )

    def _folders(self, before: int | None = None) -> _FoldersByBucket:
        indexed_folders = self._index(before).get("folders", {})
        return {int(bucket): names for bucket, names in indexed_folders.items()}

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        if self.has_version(version):
            return
        folders = self._folders(before=version) if kind == _CHANGES else {}
        for bucket, names in self._write_folder(df, kind, version).items():
            folders[bucket] = folders.get(bucket, []) + names
        to_compact = {
            bucket: folders.pop(bucket)
            for bucket, names in list(folders.items())
            if sum(name.startswith(_CHANGES) for name in names) >= self.compact_after
        }
        if to_compact:
            folders |= self._write_folder(self._current(to_compact), _SNAPSHOT, version)
        index = json.dumps({"rule": self.rule, "folders": folders})
        files.create_at_once(self.spark, self._index_path(version), index)

    def _write_folder(self, df: DataFrame, kind: str, version: int) -> _FoldersByBucket:
        name = _folder_name(kind, version, self._attempts(kind, version))
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self.bucket)
        if self.rule != SINGLE_BUCKET_EXPR:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(f"{self.path}/{name}")
        partition_paths = files.glob(
            self.spark, f"{self.path}/{name}/{_BUCKET_COLUMN}=*"
        )
        return {int(path.rpartition("=")[2]): [name] for path in partition_paths}

    def _attempts(self, kind: str, version: int) -> int:
        """Count the write attempts for a version. Only the last one can have been committed."""
        paths = (
            f"{self.path}/{_folder_name(kind, version, n)}" for n in itertools.count()
        )
        return next(
            n for n, path in enumerate(paths) if not files.exists(self.spark, path)
        )

    def _scan(
        self, folders: _FoldersByBucket, schema: StructType, kind: str = ""
    ) -> DataFrame:
        paths = [
            f"{self.path}/{name}/{_BUCKET_COLUMN}={bucket}"
            for bucket, names in folders.items()
            for name in names
            if name.startswith(kind)
        ]
        if not paths:
            return create_empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


class AppendTable(_VersionedFolder):
    """An append-only table with unique, non-null keys."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read all stored rows."""
        return self._current(self._folders(before))

    def near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the buckets that the rows in ``df`` map to."""
        folders = self._folders(before)
        return self._current(
            folders and _filter_by_buckets(folders, self.buckets_of(df))
        )

    def added(self, version: int) -> DataFrame:
        """Read the rows appended by a committed version."""
        name = _folder_name(_CHANGES, version, self._attempts(_CHANGES, version) - 1)
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/{name}")
            .drop(_BUCKET_COLUMN)
        )

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append rows that are known to be new, and return the version's rows."""
        self._write(df.select(self.schema.names).to(self.schema), _CHANGES, version)
        return self.added(version)

    def unseen(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return df.join(self.near(df, before), self.key, "left_anti")

    def append_new(self, df: DataFrame, version: int) -> DataFrame:
        """Append and return the distinct rows whose key is not in any earlier version."""
        new_df = self.unseen(df.select(self.schema.names).distinct(), before=version)
        return self.append(new_df, version)

    def _current(self, folders: _FoldersByBucket) -> DataFrame:
        return self._scan(folders, self.schema)


class KeyedTable(_VersionedFolder):
    """A merge-on-read table with one current row per key; keys may be null.

    An upsert writes only the changed rows, and readers merge them with the latest snapshot of
    their bucket.
    """

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        buckets: Container[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined on the key columns in ``matching``.

        Only the given ``buckets`` are scanned, by default those that ``matching`` maps to.
        """
        folders = self._folders(before)
        if folders and buckets is None and matching is not None:
            buckets = self.buckets_of(matching)
        return self._current(
            folders if buckets is None else _filter_by_buckets(folders, buckets),
            matching,
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df.select(self.schema.names).to(self.schema), _SNAPSHOT, version)

    def upsert(self, df: DataFrame, version: int, removed: str | None = None) -> None:
        """Upsert one row per key, deleting keys where the column named by ``removed`` is true."""
        changes = df.select(
            *self.schema.names,
            lit(version).alias("_version"),
            (col(removed) if removed else lit(False)).alias("_removed"),
        )
        self._write(changes.to(self._change_schema()), _CHANGES, version)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not in the table. ``df`` must have one row per key."""
        if version := self.next_version():
            existing_keys = self.read(buckets=self.buckets_of(df)).select(self.key)
            self.upsert(_filter_by_keys(df, existing_keys, "left_anti"), version)
        else:
            self.replace(df, version)

    def _current(
        self, folders: _FoldersByBucket, matching: DataFrame | None = None
    ) -> DataFrame:
        snapshot = self._scan(folders, self.schema, _SNAPSHOT)
        changes = self._scan(folders, self._change_schema(), _CHANGES)
        if matching is not None:
            snapshot = _filter_by_keys(snapshot, matching, "left_semi")
            changes = _filter_by_keys(changes, matching, "left_semi")
        unchanged_df = _filter_by_keys(snapshot, changes.select(self.key), "left_anti")
        latest_version = F.max("_version").over(Window.partitionBy(*self.key))
        upserts = changes.withColumn("_newest", latest_version).filter(
            "_version = _newest AND NOT _removed"
        )
        return unchanged_df.unionByName(upserts.select(self.schema.names))

    def _change_schema(self) -> StructType:
        return (
            StructType([*self.schema])
            .add("_version", "long")
            .add("_removed", "boolean")
        )


def _folder_name(kind: str, version: int, retry: int) -> str:
    return f"{kind}-{version:010d}" + (f"-retry{retry}" if retry > 0 else "")


def _filter_by_buckets(
    folders: _FoldersByBucket, buckets: Container[int]
) -> _FoldersByBucket:
    return {bucket: names for bucket, names in folders.items() if bucket in buckets}


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    conditions = [
        col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in keys.columns
    ]
    return df.alias("rows").join(keys.alias("keys"), conditions, how)

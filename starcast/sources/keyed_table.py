"""Upserts and deletes on plain Parquet folders, for clusters without a table format."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from starcast.sources import filesystem
from starcast.sources.tables import create_local_dataframe
from starcast.sources.versions import VersionedFolder

_NUM_BUCKETS = 4096
# Folders written before version 0.2 lack this marker and the bucket columns, so need a full scan.
_BUCKETS_MARKER = "_BUCKETS"
# Above this many buckets, pruning skips too little data to justify a long IN predicate.
_MAX_PRUNED_BUCKETS = 512


class KeyedTable:
    """A merge-on-read table with one row per key, updated through numbered commits.

    A commit stores only changed rows, so its cost does not grow with the table. Reusing a commit
    number overwrites that commit, so a job that derives commit ``n`` from ``read(before=n)`` can
    be retried after any failure. Every ``compact_every`` commits the table is compacted into a
    snapshot to bound read amplification. Concurrent writers are not supported.

    Each key column has a hash bucket column. Snapshots are partitioned by the first and sorted by
    the last, so Parquet statistics let a ``lookup`` on either key skip most of the table.

    With ``insert_only``, reads skip deduplication; the writer must only insert new keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: list[str],
        compact_every: int = 16,
        *,
        insert_only: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = key
        self.compact_every = compact_every
        self.insert_only = insert_only
        self._commits = VersionedFolder(spark, folder, "commit")
        # Snapshot n holds the table state before commit n.
        self._snapshots = VersionedFolder(spark, folder, "snapshot")

    def next_commit(self) -> int:
        """Return the number after the latest complete commit, or 0 if there is none."""
        return self._commits.next_number()

    def is_initialized(self) -> bool:
        """Return whether ``initialize`` has completed in this or an earlier run."""
        return self._snapshots.latest() is not None

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, preceding commit 0, unless already initialized."""
        if not self.is_initialized():
            self._write_snapshot(0, df)

    def write(
        self, commit: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Commit upserts and deletes. Each key must appear at most once per commit."""
        if commit > 0 and commit % self.compact_every == 0:
            self._compact(commit)
        changes = upserts.select(*self.columns, lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._store(self._with_buckets(changes), self._commits.path(commit))
        self._commits.mark_complete(commit)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state before the given commit."""
        return self._read(before, lit(True))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match the staged ``keys`` on their shared key columns."""
        join_keys = [name for name in self.key if name in keys.columns]
        buckets = keys.agg(
            *(collect_set(_hash_bucket(name)) for name in join_keys)
        ).first()
        bucket_filters = [
            f"_{name}_bucket IN ({', '.join(map(str, bucket_ids or [-1]))})"
            for name, bucket_ids in zip(join_keys, buckets, strict=True)
            if len(bucket_ids) <= _MAX_PRUNED_BUCKETS
        ]
        df = self._read(before, expr(" AND ".join(["true", *bucket_filters])))
        return df.join(keys, join_keys, "left_semi").select(self.columns)

    def changes(self, commit: int) -> DataFrame:
        """Return the changes in one commit. ``_deleted`` marks tombstones."""
        return self._scan(self._commits.path(commit), lit(True))

    def _read(self, before: int | None, bucket_filter: Column) -> DataFrame:
        before = self.next_commit() if before is None else before
        snapshot_version = self._snapshots.latest(up_to=before)
        if snapshot_version is None:
            snapshot_df = create_local_dataframe(self.spark, [], self.schema)
        else:
            snapshot_df = self._scan(
                self._snapshots.path(snapshot_version), bucket_filter
            ).select(self.columns)
        commits = list(
            filter(self._commits.is_complete, range(snapshot_version or 0, before))
        )
        if not commits:
            return snapshot_df
        if self.insert_only:
            commit_dfs = (
                self._scan(self._commits.path(commit), bucket_filter)
                for commit in commits
            )
            return reduce(
                DataFrame.union,
                (df.select(self.columns) for df in commit_dfs),
                snapshot_df,
            )
        changes = self._latest_changes(commits, bucket_filter)
        unchanged_df = snapshot_df.join(changes, self.key, "left_anti").select(
            self.columns
        )
        return unchanged_df.union(changes.filter("NOT _deleted").select(self.columns))

    def _scan(self, path: str, bucket_filter: Column) -> DataFrame:
        bucket_schema = ", ".join(f"_{name}_bucket int" for name in self.key)
        df = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, {bucket_schema}"
        ).parquet(path)
        if filesystem.exists(self.spark, f"{path}/{_BUCKETS_MARKER}"):
            df = df.filter(bucket_filter)
        return df.select(*self.columns, "_deleted")

    def _latest_changes(self, commits: list[int], bucket_filter: Column) -> DataFrame:
        commit_dfs = [
            self._scan(self._commits.path(commit), bucket_filter).withColumn(
                "_commit", lit(commit)
            )
            for commit in commits
        ]
        if len(commit_dfs) == 1:
            return commit_dfs[0]
        recency_window = Window.partitionBy(*self.key).orderBy(desc("_commit"))
        return (
            reduce(DataFrame.union, commit_dfs)
            .withColumn("_age", row_number().over(recency_window))
            .filter("_age = 1")
        )

    def _compact(self, commit: int) -> None:
        if not self._snapshots.is_complete(commit):
            self._write_snapshot(commit, self.read(before=commit))

    def _write_snapshot(self, commit: int, df: DataFrame) -> None:
        bucketed_df = self._with_buckets(df.select(self.columns))
        first_key = self.key[0]
        self._store(
            bucketed_df.hint("rebalance", f"_{first_key}_bucket"),
            self._snapshots.path(commit),
        )
        self._snapshots.mark_complete(commit)

    def _with_buckets(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"_{name}_bucket": _hash_bucket(name) for name in self.key}
        )

    def _store(self, df: DataFrame, path: str) -> None:
        df.sortWithinPartitions(f"_{self.key[-1]}_bucket").write.mode(
            "overwrite"
        ).parquet(path)
        filesystem.write_text(self.spark, f"{path}/{_BUCKETS_MARKER}", "")


def _hash_bucket(column_name: str) -> Column:
    return pmod(xxhash64(column_name), lit(_NUM_BUCKETS)).cast("int")

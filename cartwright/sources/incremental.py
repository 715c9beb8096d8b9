"""Incremental Parquet tables with numbered, exactly-once commits.

Each commit is a new folder containing only the changes from one delivery or micro-batch. It becomes
visible once Spark marks it complete, so an interrupted job leaves the last committed state
readable. Commits are idempotent, so a job that loads one table from another can safely retry a
batch: every step reads the state from before that batch, and completed steps are skipped.

The full state is periodically saved as a snapshot to limit the number of folders a read scans.
This module does no cleanup; anything older than the second most recent snapshot can be expired.
Concurrent writers to the same table are not supported.

Every folder is written in key order, so a batch scans only the key ranges it needs.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.operators.cleaning import dedup_order
from cartwright.operators.joins import semi_join
from cartwright.operators.ranking import first_per_key
from cartwright.operators.skipping import cluster_by_keys, prune_by_key_ranges
from cartwright.sources.feeds import Feed
from cartwright.sources.files import list_completed_folders

logger = logging.getLogger(__name__)

COMMITS_PER_SNAPSHOT = 32
SIGN = "_sign"
_COMMIT = "_commit"

type Combine = Callable[[DataFrame, DataFrame], DataFrame]


class _CommittedTable:
    """Base table stored as commit folders. Rows have a commit id and `SIGN` (1 insert, -1 delete)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.keys = list(keys or self.schema.names)
        self._file_schema = (
            StructType(list(self.schema)).add(SIGN, "long").add(_COMMIT, "long")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table state, or the state before the given commit."""
        folders = self._live_folders(before)
        history_df = self._scan(folders)
        return (self._resolve(history_df) if len(folders) > 1 else history_df).select(
            self.schema.names
        )

    def changes(self, commit_id: int) -> DataFrame:
        """Return the rows inserted or deleted by a commit, with their `SIGN`."""
        return self._scan([f"commit_{commit_id}"]).drop(_COMMIT)

    def has_commit(self, commit_id: int) -> bool:
        """Return whether the commit is complete. Commits must be written in increasing order."""
        _, commit_ids = self._numbers()
        if commit_id in commit_ids:
            return True
        if commit_ids and commit_id < commit_ids[-1]:
            raise ValueError(
                f"{self.folder} is at commit {commit_ids[-1]} and cannot take {commit_id}"
            )
        return False

    def last_commit(self) -> int | None:
        """Return the id of the latest completed commit, or None if there are no commits."""
        return max(self._numbers()[1], default=None)

    def _resolve(self, history_df: DataFrame) -> DataFrame:
        return history_df

    def _numbers(self, before: int | None = None) -> tuple[list[int], list[int]]:
        ids_by_kind = {"snapshot": [], "commit": []}
        for name in list_completed_folders(self.spark, self.folder):
            kind, _, commit_id = name.partition("_")
            if before is None or int(commit_id) < before:
                ids_by_kind[kind].append(int(commit_id))
        return sorted(ids_by_kind["snapshot"]), sorted(ids_by_kind["commit"])

    def _live_folders(self, before: int | None = None) -> list[str]:
        snapshot_ids, commit_ids = self._numbers(before)
        ids_since_snapshot = [
            commit_id
            for commit_id in commit_ids
            if not snapshot_ids or commit_id > snapshot_ids[-1]
        ]
        return [f"snapshot_{n}" for n in snapshot_ids[-1:]] + [
            f"commit_{n}" for n in ids_since_snapshot
        ]

    def _scan(self, names: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self._file_schema).parquet(
            *(f"{self.folder}/{name}" for name in names)
        )
        return df if names else df.limit(0)

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.to(self.schema).withColumn(SIGN, F.lit(sign).cast("long"))

    def _commit(self, commit_id: int, signed_df: DataFrame) -> None:
        self._write(signed_df, "commit", commit_id)
        if len(self._live_folders()) > COMMITS_PER_SNAPSHOT:
            self._write(self._signed(self.read(), 1), "snapshot", commit_id)

    def _write(self, signed_df: DataFrame, kind: str, commit_id: int) -> None:
        versioned_df = signed_df.withColumn(_COMMIT, F.lit(commit_id).cast("long"))
        writer = cluster_by_keys(versioned_df, self.keys).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.folder}/{kind}_{commit_id}", mode="overwrite")
        logger.info("Wrote %s %d of %s", kind, commit_id, self.folder)


class AppendTable(_CommittedTable):
    """An append-only table sorted by `keys`, which defaults to all columns."""

    def near(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the table, pruned to the ranges of its first key that may match `lookup_df`."""
        return prune_by_key_ranges(self.read(before), lookup_df, self.keys[0])

    def append(self, commit_id: int, df: DataFrame) -> DataFrame:
        """Append `df` as the given commit and return that commit's rows."""
        if not self.has_commit(commit_id):
            self._commit(commit_id, self._signed(df, 1))
        return self.changes(commit_id).drop(SIGN)

    def add_unseen(self, commit_id: int, df: DataFrame) -> DataFrame:
        """Append the distinct rows not already in the table. Rows must not contain nulls."""
        distinct_df = df.select(self.schema.names).distinct()
        existing_df = semi_join(
            self.near(df, before=commit_id), df.select(self.schema.names)
        )
        return self.append(
            commit_id, distinct_df.join(existing_df, self.schema.names, "left_anti")
        )


class KeyedTable(_CommittedTable):
    """A table with one row per key that supports inserts, updates and deletes.

    Key columns must not be null unless `null_keys` is set, which can add a shuffle to each merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        null_keys: bool = False,
    ):
        super().__init__(spark, folder, schema, keys)
        self.null_keys = null_keys

    def merge(
        self,
        commit_id: int,
        incoming_df: DataFrame,
        combine: Combine,
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Merge `incoming_df` into the table and return the commit's `changes`.

        Rows are matched on the full key, or on the key prefix `on`. `combine` takes the matching
        stored rows and `incoming_df`, and returns their replacements. Only net changes are written.
        """
        if not self.has_commit(commit_id):
            existing_df = self._resolve(self._touched_history(incoming_df, on)).select(
                self.schema.names
            )
            changes_df = self._signed(combine(existing_df, incoming_df), 1)
            if self._live_folders():
                signed_df = changes_df.unionByName(self._signed(existing_df, -1))
                net_df = signed_df.groupBy(self.schema.names).agg(
                    F.sum(SIGN).alias(SIGN)
                )
                changes_df = net_df.filter(F.col(SIGN) != 0)
            self._commit(commit_id, changes_df)
        return self.changes(commit_id)

    def merge_versions(
        self,
        commit_id: int,
        feed: Feed,
        raw_df: DataFrame,
        insert_only: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert raw rows using the feed's deduplication order and return the commit's `changes`.

        The top incoming row for each key is ranked against that key's stored versions. If it ranks
        first, it is inserted and the second-ranked version is deleted. `insert_only` columns keep
        their stored value unless it is null.
        """
        if not self.has_commit(commit_id):
            incoming_df = feed.clean(raw_df.select(self.schema.names))
            existing_df = self._touched_history(raw_df).filter(F.col(SIGN) > 0)
            sort_order = dedup_order(
                incoming_df.drop(*insert_only), feed.key, feed.precedence
            )
            window = Window.partitionBy(*self.keys).orderBy(*sort_order, SIGN)
            is_change = (F.first(SIGN).over(window) > 0) & (
                F.row_number().over(window) <= 2
            )
            preserved_cols = {
                name: F.coalesce(F.lead(name).over(window), name)
                for name in insert_only
            }
            versions_df = self._signed(existing_df, -1).unionByName(
                self._signed(incoming_df, 1)
            )
            ranked_df = versions_df.withColumns(
                {**preserved_cols, "_is_change": is_change}
            )
            self._commit(commit_id, ranked_df.filter("_is_change").drop("_is_change"))
        return self.changes(commit_id)

    def accumulate(
        self, commit_id: int, df: DataFrame, *aggregates: Column
    ) -> DataFrame:
        """Upsert by aggregating new and stored rows per key. `df` must have the table's columns."""

        def aggregate_by_key(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return (
                existing_df.unionByName(incoming_df).groupBy(self.keys).agg(*aggregates)
            )

        return self.merge(commit_id, df.select(self.schema.names), aggregate_by_key)

    def _touched_history(
        self, incoming_df: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        history_df = prune_by_key_ranges(
            self._scan(self._live_folders()), incoming_df, self.keys[0]
        )
        return semi_join(
            history_df, incoming_df.select(*(on or self.keys)), self.null_keys
        )

    def _resolve(self, history_df: DataFrame) -> DataFrame:
        latest_df = first_per_key(
            history_df, self.keys, [F.desc(_COMMIT), F.desc(SIGN)]
        )
        return latest_df.filter(F.col(SIGN) > 0)

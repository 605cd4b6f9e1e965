"""Parquet tables with atomic commits.

Spark writes each change to a new directory, a *segment*, and a small commit file then lists the
segments that make up the table. A job that fails midway leaves no commit, so readers still see the
previous snapshot, and a rerun simply writes again. Nothing is overwritten or deleted, so a DataFrame
that was read before a change keeps returning its original snapshot. Each table supports one writer
at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwood.files import SharedPath, materialize
from reelwood.operators.joins import semi_join_keys

# Temporary column that holds each row's segment index (oldest first) during a merge.
SEGMENT = "_segment"
MAX_SEGMENTS = 12
CLUSTER_FOLDERS = 16
MAX_FOLDER_NAME = 60


class CommitLog:
    """A log of sequentially numbered JSON commit files; the latest defines the current state."""

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder

    def _file(self, commit_number: int) -> SharedPath:
        return self._folder / f"{commit_number:010d}.json"

    def _last_number(self) -> int:
        """Return the latest commit number. Numbers are contiguous, so binary search avoids a directory listing."""
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return low

    def latest(self) -> dict[str, Any]:
        """Return the latest commit, or an empty dict if there is none."""
        commit_number = self._last_number()
        return (
            json.loads(self._file(commit_number).read_text()) if commit_number else {}
        )

    def add(self, previous: dict[str, Any], **changes: Any) -> dict[str, Any]:
        """Commit ``changes`` on top of ``previous``; fails if ``previous`` is no longer the latest commit."""
        commit = {**previous, **changes, "number": previous.get("number", 0) + 1}
        self._file(commit["number"]).create_text(json.dumps(commit))
        return commit


class Table:
    """A table that supports full overwrites and appends."""

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder
        self._log = CommitLog(folder / "_commits")

    def exists(self) -> bool:
        return bool(self._log.latest())

    def read(self) -> DataFrame:
        commit = self._committed()
        return self._read(commit, commit["segments"])

    def read_group(self, value: Any) -> DataFrame:
        """Return the rows whose partition or cluster column equals ``value``, using partition pruning."""
        commit = self._committed()
        group_column = commit["grouped_by"]
        schema = StructType.fromJson(commit["schema"])
        group_value = F.lit(value).cast(schema[group_column].dataType)
        rows = self._scan(schema.add("part", "string"), commit["segments"][0])
        partition_filter = F.col("part") == _folder_name(
            group_value, commit["clustered"]
        )
        return rows.where(partition_filter & (F.col(group_column) == group_value)).drop(
            "part"
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage.

        ``partition_by`` is for low-cardinality columns and writes one directory per value.
        ``cluster_by`` is for high-cardinality columns: the first is hashed into a fixed number of
        buckets, and files are sorted so that Parquet statistics allow data skipping. Neither
        triggers a shuffle, so the rows of a skewed value stay distributed across tasks.
        """
        layout = {
            "grouped_by": cluster_by[0] if cluster_by else partition_by,
            "clustered": bool(cluster_by),
        }
        if layout["grouped_by"]:
            partitioned_df = rows.withColumn(
                "part", _folder_name(F.col(layout["grouped_by"]), layout["clustered"])
            )
            segment = self._write(
                partitioned_df.sortWithinPartitions("part", *cluster_by), "part"
            )
        else:
            segment = self._write(rows)
        commit = self._log.add(
            self._log.latest(),
            schema=rows.schema.jsonValue(),
            segments=[segment],
            **layout,
        )
        return self._read(commit, [segment])

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from storage.

        Streams pass ``batch_id`` to make the write idempotent: a batch replayed after a restart is skipped.
        """
        commit = self._log.latest()
        if batch_id is not None and commit.get("batch", -1) >= batch_id:
            return rows
        if commit:
            rows = rows.to(StructType.fromJson(commit["schema"]).toNullable())
        segment = self._write(rows)
        changes = {"schema": rows.schema.jsonValue()} | (
            {} if batch_id is None else {"batch": batch_id}
        )
        segments = self._compacted(changes, [*commit.get("segments", []), segment])
        return self._read(
            self._log.add(commit, segments=segments, **changes), [segment]
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple segments, indexed by ``SEGMENT``. The base class keeps every row."""
        return rows

    def _committed(self) -> dict[str, Any]:
        commit = self._log.latest()
        if not commit:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        return commit

    def _write(self, rows: DataFrame, *partition_columns: str) -> dict[str, Any]:
        folder = self.folder.new_child("segment")
        rows.write.parquet(str(folder), partitionBy=list(partition_columns) or None)
        return {"name": folder.name, "bytes": folder.size()}

    def _scan(self, schema: StructType, segment: dict[str, Any]) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(
            str(self.folder / segment["name"])
        )

    def _stacked(
        self, commit: dict[str, Any], segments: list[dict[str, Any]]
    ) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        segment_dfs = [
            self._scan(schema, segment).select(
                *schema.names, F.lit(index).alias(SEGMENT)
            )
            for index, segment in enumerate(segments)
        ]
        return reduce(DataFrame.union, segment_dfs)

    def _read(
        self, commit: dict[str, Any], segments: list[dict[str, Any]]
    ) -> DataFrame:
        return self._resolved(self._stacked(commit, segments), len(segments))

    def _resolved(self, union_df: DataFrame, num_segments: int) -> DataFrame:
        merged_df = self._merge(union_df) if num_segments > 1 else union_df
        return merged_df.select(union_df.columns[:-1])

    def _compacted(
        self, commit: dict[str, Any], segments: list[dict[str, Any]]
    ) -> list[dict[str, Any]]:
        """Compact the newest segments into one when the count exceeds ``MAX_SEGMENTS``.

        An older segment is included only once the newer ones together reach its size, so small
        batches do not trigger a rewrite of a large table.
        """
        if len(segments) <= MAX_SEGMENTS:
            return segments
        retained = segments[:-2]
        to_compact = segments[-2:]
        while retained and retained[-1]["bytes"] <= sum(
            segment["bytes"] for segment in to_compact
        ):
            to_compact.insert(0, retained.pop())
        return [
            *retained,
            self._write(self._read(commit, to_compact).hint("rebalance")),
        ]


class KeyedTable(Table):
    """A merge-on-read table with one row per key; upserts write only the changed rows.

    For each key, reads return the row with the highest ``order`` values, breaking ties by the latest
    upsert. The ``totals`` columns are instead summed across all versions of the key.
    """

    def __init__(
        self,
        folder: SharedPath,
        keys: Sequence[str],
        *,
        order: Sequence[str] = (),
        totals: Sequence[str] = (),
    ) -> None:
        super().__init__(folder)
        self._keys = list(keys)
        self._order = list(order)
        self._totals = list(totals)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them as read back from storage."""
        return self.append(rows, batch_id)

    def upsert_into_groups(
        self, rows: DataFrame, group_keys: Sequence[str], batch_id: int | None = None
    ) -> DataFrame:
        """Upsert ``rows`` and return all rows of the affected groups; ``group_keys`` is a subset of the keys."""
        is_new_table = not self.exists()
        upserted_df = self.upsert(rows, batch_id)
        return (
            upserted_df
            if is_new_table
            else self.read_matching(upserted_df.select(*group_keys).distinct())
        )

    def read_matching(
        self, keys_df: DataFrame, can_broadcast: bool | None = None
    ) -> DataFrame:
        """Return the rows that match ``keys_df``, whose columns are a subset of the key columns.

        The semi join runs before segments are merged, so the rest of the table is scanned but never shuffled.
        ``can_broadcast`` says whether ``keys_df`` is small enough to broadcast, if that is already known.
        """
        commit = self._committed()
        matched_df = semi_join_keys(
            self._stacked(commit, commit["segments"]), keys_df, can_broadcast
        )
        return self._resolved(matched_df, len(commit["segments"]))

    def read_where(self, condition: Column) -> DataFrame:
        """Return the rows that satisfy ``condition``, merging only keys with at least one matching version."""
        commit = self._committed()
        if len(commit["segments"]) == 1:
            return self.read().where(condition)
        keys_df = (
            self._stacked(commit, commit["segments"])
            .where(condition)
            .select(self._keys)
            .distinct()
        )
        return self.read_matching(materialize(keys_df)).where(condition)

    def _merge(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in self._keys + self._totals
        ]
        latest_values = F.max_by(
            F.struct(*value_columns), F.struct(*self._order, SEGMENT)
        ).alias("_winner")
        merged_df = rows.groupBy(self._keys).agg(
            latest_values, *[F.sum(name).alias(name) for name in self._totals]
        )
        return merged_df.select(*self._keys, *self._totals, "_winner.*")


def _folder_name(value: Column, hashed: bool) -> Column:
    if hashed:
        return F.pmod(F.hash(value), F.lit(CLUSTER_FOLDERS)).cast("string")
    # The original column is stored in the files, so the name only needs to be valid on any file system.
    name = F.left(F.url_encode(value.cast("string")), F.lit(MAX_FOLDER_NAME))
    return F.coalesce(F.nullif(name, F.lit("")), F.lit("-"))


def list_unreferenced_segments(folder: SharedPath) -> list[str]:
    """List the superseded or incomplete segments that the table's latest commit does not reference.

    Cleanup is left to the storage retention policy, which accounts for how long readers may run.
    """
    referenced = {
        segment["name"]
        for segment in CommitLog(folder / "_commits").latest().get("segments", [])
    }
    segments = [
        child for child in folder.children() if child.name.startswith("segment-")
    ]
    return sorted(
        str(segment) for segment in segments if segment.name not in referenced
    )

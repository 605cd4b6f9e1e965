"""Deterministically shuffle a corpus into shards, so that any row's position can be computed directly."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.functions.columns import SEED
from reelwood.llm.corpus import document_key
from reelwood.llm.ordering import range_partition_and_sort, with_row_numbers
from reelwood.llm.texts import mix64

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes integers of an even bit width. Results of ``size`` or more are permuted
    again until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = SEED

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} have a place")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            # Swap the halves so that running the same rounds with reversed keys inverts the permutation.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Map original indices to their shuffled positions."""
        return self._walk(indices, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their original indices."""
        return self._walk(positions, self._keys()[::-1])

    def position_of(self, index_col: Column | str) -> Column:
        def permute(indices: pa.Array) -> pa.Array:
            return pa.array(self.positions(indices.to_numpy()))

        return F.arrow_udf(permute, "bigint")(index_col)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    order: Sequence[Column | str] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's ``row_number`` in ``order``, and its ``shard`` and ``slot`` in a global shuffle.

    Shuffled rows are assigned round-robin, so shard row counts differ by at most one and slots are
    contiguous from 0. ``FeistelPermutation(count, seed).numbers`` maps a position
    ``slot * num_shards + shard`` back to the row number.

    The default order is by doc_id, nulls last, and then by text. The result depends on the rows and
    the seed, not on partitioning, except that rows with equal sort keys may swap positions.
    Duplicate documents and rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered = with_row_numbers(df, order or [document_key()], "row_number")
    shuffled = numbered.withColumn(
        "slot", FeistelPermutation(numbered.count(), seed).position_of("row_number")
    )
    return shuffled.withColumns(
        {
            "shard": (F.col("slot") % num_shards).cast("int"),
            "slot": F.expr(f"slot div {num_shards}"),
        }
    )


def write_shards(df: DataFrame, folder: str) -> None:
    """Write rows to a new Parquet folder partitioned by shard, with file names sorting in slot order.

    The number of tasks that write a shard scales with its size.
    """
    range_partition_and_sort(df, ["shard", "slot"]).write.partitionBy("shard").parquet(
        folder
    )

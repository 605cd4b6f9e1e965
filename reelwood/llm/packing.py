"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.llm.corpus import unique_column_name, utf8
from reelwood.llm.ordering import add_partition_offsets, with_row_numbers
from reelwood.llm.texts import Texts, lengths_to_offsets, concat_ranges, text_blocks
from reelwood.llm.tokens import ENCODING_BYTES, ID_TYPE, Encoder
from reelwood.runtime import create_local_df

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Slots(NamedTuple):
    """Slot allocation for pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences starting at ``first_sequence`` each hold ``per_sequence`` pieces, beginning
    at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Identically filled sequences share one entry, so runtime and plan size depend on the capacity
    rather than the counts. The result is equivalent to placing pieces one at a time, longest first,
    into the fullest sequence that has room.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan, num_sequences = [], 0
    # Runs of consecutive sequences as (free tokens, first sequence, count), sorted by free tokens.
    open_runs: list[tuple[int, int, int]] = []
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while (remaining := num_pieces - rank) > 0:
            best_fit = bisect_left(open_runs, (length,))
            if best_fit < len(open_runs):
                free, first, count = open_runs.pop(best_fit)
            else:
                free = capacity
                first = num_sequences
                count = -(-remaining // (capacity // length))
                num_sequences += count
            per_sequence = min(free // length, remaining)
            used = min(count, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + used * per_sequence,
                    first,
                    per_sequence,
                    capacity - free,
                )
            )
            rank += used * per_sequence
            for run in (
                (free - per_sequence * length, first, used),
                (free, first + used, count - used),
            ):
                if run[0] and run[2]:
                    insort(open_runs, run)
    return plan


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns doc_id, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and its
    ``ids`` as little-endian uint32. Null or empty text yields one piece containing only the end token.
    Every row is tokenized regardless of its doc_id; other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.encode(Texts.of(batch["text"]))
        n_tokens = np.diff(offsets)
        counts = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        ends = n_tokens[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        ids = (
            Texts(
                ids.view(np.uint8), lengths_to_offsets(ends - starts) * ID_TYPE.itemsize
            )
            .to_arrow()
            .cast(pa.binary())
        )
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx.astype(np.int32),
            starts,
            ends - starts,
            ids,
        ]
        return pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "ids"]
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), utf8().alias("text"))
    return texts.mapInArrow(
        lambda batches: map(split_batch, text_blocks(batches, ENCODING_BYTES)),
        _PIECES_SCHEMA,
    )


def _compute_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Compute the sequence_id and offset for each materialized (length, tie, row) record."""
    histogram = dict(
        pieces.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    slots = [slot._asdict() for slot in plan_slots(histogram, capacity)]
    plan = create_local_df(
        pieces.sparkSession,
        slots,
        ", ".join(f"{name} bigint" for name in Slots._fields),
    )

    # A window partitioned by length would sort all pieces of a common length in one task. To avoid
    # that skew, number the pieces globally by length and subtract the count of shorter pieces.
    numbered = with_row_numbers(pieces, ["length", "tie", "row"], "rank").withColumn(
        "group", F.col("length")
    )
    ranked = add_partition_offsets(numbered, "group", {"rank": F.lit(-1)})
    placed = ranked.join(F.broadcast(plan), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return placed.selectExpr(
        "row",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and an ``offset`` within the sequence.

    Only the length histogram (at most ``capacity`` rows) is collected to the driver for planning.
    Pieces are ranked by ``order`` within each length and assigned to the planned slots; ties get
    consecutive ranks. A null or out-of-range length raises ``ValueError``.
    """
    row_col = unique_column_name(pieces, "row")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_col, F.monotonically_increasing_id()
        )
    )
    keys = pieces.select(
        F.col("length").cast("bigint"),
        F.struct(*order).alias("tie"),
        F.col(row_col).alias("row"),
    )
    return pieces.join(
        _compute_placements(keys, capacity)
        .withColumnRenamed("row", row_col)
        .hint("merge"),
        row_col,
    ).drop(row_col)


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with :func:`tokenize_and_split` and assign them to sequences with :func:`place_pieces`."""
    return place_pieces(tokenize_and_split(docs, encoder, capacity), capacity)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` for each sequence_id, and list their ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        placed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )

"""Text batches backed by numpy arrays, for vectorised word splitting and hashing in Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwood.llm.corpus import utf8

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in blocks.
BLOCK_BYTES = 1 << 20


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the one-based index of the first regex class that matches it, or 0 if none does."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous items to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items of total length at most ``limit``; an oversized item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The values must already be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)), values
    )


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer, where string i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | list[bytes]) -> Texts:
        """Create a view over strings or byte strings, which must not be null."""
        column = (
            pa.array(column, pa.large_binary())
            if isinstance(column, list)
            else column.cast(pa.large_binary())
        )
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        offsets = self.offsets.tolist()
        return (data[start:end] for start, end in zip(offsets, offsets[1:]))

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def blocks(self, max_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
        """Yield the texts in order, in blocks of at most ``max_bytes``; an oversized text gets its own."""
        for block_slice in bounded_slices(self.offsets, max_bytes):
            offsets = self.offsets[block_slice.start : block_slice.stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.translated(bytes(range(256)).lower()), self.offsets)

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))

    def words(self, class_table: bytes) -> Words:
        """Split into maximal runs of one byte class, with class 0 as delimiter; see :func:`build_byte_class_table`."""
        classes = self.translated(class_table)
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
        encoded = (
            Texts(self.data, boundaries).to_arrow().take(word_runs).dictionary_encode()
        )
        starts = boundaries[word_runs]
        offsets = np.searchsorted(starts, self.offsets)
        return Words(
            Texts.of(encoded.dictionary),
            encoded.indices.to_numpy(),
            offsets,
            starts,
            boundaries[word_runs + 1],
        )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch: ``codes`` index into a ``vocabulary`` of distinct words.

    Text i contains the words in ``[offsets[i], offsets[i + 1])``. ``starts`` and ``ends`` are the
    words' byte offsets in the batch's data buffer.
    """

    vocabulary: Texts
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def release_memory() -> None:
    """Return memory freed by Arrow, numpy and the tokenizers to the operating system.

    Spark reuses Python workers, so memory retained by one allocator would raise the peak usage of
    every later operator that uses a different allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in order, in blocks of at most ``max_bytes`` of ``text``; an oversized row gets its own."""
    for batch in batches:
        release_memory()
        yield from (
            batch[row_slice]
            for row_slice in bounded_slices(Texts.of(batch["text"]).offsets, max_bytes)
        )
    release_memory()


def apply_text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, text_col: Column | str = "text"
) -> Column:
    """Apply ``func`` to blocks of whole texts as an Arrow UDF. Only the text column is sent to Python.

    Spark broadcasts the function with its entire closure, so callers must keep the closure's size bounded.
    """

    def apply(column: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays([func(block) for block in Texts.of(column).blocks()])

    # Mark the UDF nondeterministic, or Spark evaluates it once for a filter and again for the output.
    return F.arrow_udf(apply, result_type).asNondeterministic()(utf8(text_col))

"""Word embeddings via random indexing (Kanerva et al., 2000), and pooled document embeddings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.functions.columns import SEED
from reelwood.llm.corpus import utf8
from reelwood.llm.texts import Texts, build_byte_class_table, mix64, text_blocks

MAX_TABLE_CELLS = 1 << 26

# Preserve case and treat punctuation runs as words, since both help distinguish junk from prose.
_WORD_BYTES = build_byte_class_table(
    rb"[A-Za-z\x80-\xff]", rb"[0-9]", rb"[^\x20\x09-\x0d]"
)
_WORDS_PER_BATCH = 4096
_ROWS_PER_SLICE = 1024
_SLICE_SCHEMA = "first_row bigint, cell_bytes bigint, cells binary"


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = Texts.of(block["text"]).words(_WORD_BYTES)
        yield pa.record_batch(
            {
                "word": words.vocabulary.hashes().view(np.int64),
                "count": np.bincount(words.codes),
            }
        )


def _pack_slice(first_row: int, sums: np.ndarray) -> pa.RecordBatch:
    """Serialize a table slice as one record, using the smallest integer type that fits its sums."""
    cells = sums.astype(np.min_scalar_type(-1 - int(np.abs(sums).max())))
    return pa.record_batch(
        {
            "first_row": [first_row],
            "cell_bytes": [cells.itemsize],
            "cells": [cells.tobytes()],
        }
    )


def _unpack_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for first_row, cell_bytes, cells in zip(*batch.columns):
            yield first_row.as_py(), np.frombuffer(
                cells.as_py(), f"i{cell_bytes.as_py()}"
            ).astype(np.int64)


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for first_row, cells in _unpack_slices(batches):
        totals[first_row] = totals.get(first_row, 0) + cells
    yield from (_pack_slice(first_row, cells) for first_row, cells in totals.items())


@dataclass(frozen=True)
class RandomIndexing:
    """Configuration and vocabulary for building word vectors with random indexing.

    Each word has a sparse index vector of size ``dimensions`` with ``marks`` entries of +1 or -1 at hashed
    positions. A word's vector sums the index vectors of its context words across the corpus, using a window
    of ``reach`` words on each side. The ``own_rows`` most frequent words get dedicated rows in the embedding
    table; :meth:`fitted` stores their hashes in ``common_words``. All other words are hashed into ``rows``
    additional shared rows, so no word is dropped and the table size is bounded for any corpus.
    """

    rows: int = 1 << 16
    dimensions: int = 64
    marks: int = 4
    reach: int = 2
    seed: int = SEED
    own_rows: int = 1 << 16
    common_words: pa.Array = field(
        default_factory=lambda: pa.array([], pa.int64()), repr=False, hash=False
    )

    def __post_init__(self) -> None:
        num_cells = (self.own_rows + self.rows) * self.dimensions
        if (
            min(self.rows, self.own_rows, self.dimensions, self.marks, self.reach) < 1
            or num_cells > MAX_TABLE_CELLS
        ):
            raise ValueError(
                f"all sizes must be positive, and the table may have {MAX_TABLE_CELLS} cells"
            )

    @property
    def table_rows(self) -> int:
        return len(self.common_words) + self.rows

    def fitted(self, docs: DataFrame) -> RandomIndexing:
        """Return a copy with dedicated rows for the most frequent words across all ``docs``, breaking ties by hash."""
        counts = docs.select(utf8().alias("text")).mapInArrow(
            _count_words, "word bigint, count bigint"
        )
        totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
        top_words = (
            totals.orderBy(F.desc("count"), "word").limit(self.own_rows).toArrow()
        )
        return replace(self, common_words=top_words["word"].combine_chunks())

    def words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding table row and text index of each word occurrence, in order."""
        words = texts.words(_WORD_BYTES)
        hashes = words.vocabulary.hashes()
        dedicated_rows = (
            pc.index_in(hashes.view(np.int64), self.common_words)
            .fill_null(-1)
            .to_numpy()
        )
        shared_rows = len(self.common_words) + (hashes % self.rows).astype(np.int64)
        return (
            np.where(dedicated_rows < 0, shared_rows, dedicated_rows)[words.codes],
            words.owners(),
        )

    def index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dimensions and signs of the nonzero entries, each with shape (marks, table_rows)."""
        hashes = mix64(
            mix64(np.arange(self.marks * self.table_rows, dtype=np.uint64))
            + np.uint64(self.seed % (1 << 64))
        )
        hashes = (hashes >> 1).astype(np.int64).reshape(self.marks, self.table_rows)
        return (hashes >> 1) % self.dimensions, (hashes & 1) * 2 - 1

    def _sum_contexts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums, (dimensions, signs) = (
            np.zeros((self.table_rows, self.dimensions), np.int64),
            self.index_vectors(),
        )
        for block in text_blocks(batches):
            rows, text_indices = self.words(Texts.of(block["text"]))
            for distance in range(1, self.reach + 1):
                same_text = text_indices[distance:] == text_indices[:-distance]
                left = rows[:-distance][same_text]
                right = rows[distance:][same_text]
                for row_offsets, neighbours in (
                    (left * self.dimensions, right),
                    (right * self.dimensions, left),
                ):
                    for dimension, sign in zip(dimensions, signs):
                        np.add.at(
                            sums.reshape(-1),
                            row_offsets + dimension[neighbours],
                            sign[neighbours],
                        )
        for first_row in range(0, len(sums), _ROWS_PER_SLICE):
            if (table_slice := sums[first_row : first_row + _ROWS_PER_SLICE]).any():
                yield _pack_slice(first_row, table_slice)

    def context_sums(self, docs: DataFrame) -> np.ndarray:
        """Return the table of context index vectors summed over all documents.

        Each task pre-aggregates into a local table, so frequent words are shuffled no more often
        than rare ones. The sums are integers, so the result is independent of partitioning.
        """
        partial_sums = docs.select(utf8().alias("text")).mapInArrow(
            self._sum_contexts, _SLICE_SCHEMA
        )
        totals = (
            partial_sums.repartition("first_row")
            .mapInArrow(_sum_slices, _SLICE_SCHEMA)
            .toArrow()
        )
        sums = np.zeros((self.table_rows, self.dimensions), np.float32)
        for first_row, cells in _unpack_slices(totals.to_batches()):
            sums[first_row : first_row + _ROWS_PER_SLICE] = cells.reshape(
                -1, self.dimensions
            )
        return sums


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=-1, keepdims=True), 1e-6)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with a unit vector for each row seen in the corpus and zeros for unused rows."""

    indexing: RandomIndexing
    table: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, indexing: RandomIndexing = RandomIndexing()
    ) -> WordVectors:
        """Train on the full corpus in two scans: one to count words and one to sum their contexts."""
        indexing = indexing.fitted(docs)
        sums = indexing.context_sums(docs)
        # Frequent words occur in every word's context, so project out their direction to keep what distinguishes words.
        mean_direction = _normalize_rows(sums.sum(axis=0))
        sums -= np.outer(sums @ mean_direction, mean_direction)
        return cls(indexing, _normalize_rows(sums))

    @property
    def pooled_width(self) -> int:
        return self.indexing.dimensions + 4

    def pool(self, texts: Texts) -> np.ndarray:
        """Return one row per text: its mean word vector followed by four summary statistics.

        These are the norm of the mean, the mean cosine similarity of adjacent vectors, the fraction of distinct
        vectors, and the log word count. Mean pooling alone would not capture repetition within a text.
        """
        rows, text_indices = self.indexing.words(texts)
        sums = np.zeros((len(texts), self.indexing.dimensions))
        cosines = np.zeros(len(texts))
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        for i, (text_start, text_end) in enumerate(zip(offsets, offsets[1:])):
            for start in range(text_start, text_end, _WORDS_PER_BATCH):
                vectors = self.table.take(
                    rows[start : min(start + _WORDS_PER_BATCH + 1, text_end)], axis=0
                )
                sums[i] += vectors[:_WORDS_PER_BATCH].sum(axis=0)
                cosines[i] += np.einsum("ij,ij->", vectors[1:], vectors[:-1])
        pairs = np.sort(text_indices * self.indexing.table_rows + rows)
        distinct_counts = np.bincount(
            text_indices[np.diff(pairs, prepend=-1) > 0], minlength=len(texts)
        )
        counts = np.maximum(np.diff(offsets), 1)
        means = sums / counts[:, None]
        stats = [
            np.linalg.norm(means, axis=1),
            cosines / counts,
            distinct_counts / counts,
            np.log(counts),
        ]
        return np.column_stack([means, *stats]).astype(np.float32)

"""Deduplicate multi-line passages across a corpus, such as footers, licences and reposts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwood.files import materialize, materialize_with_cleanup
from reelwood.llm.corpus import join_on_document_key, document_key, utf8
from reelwood.llm.texts import Texts, text_blocks
from reelwood.operators.joins import lookup_join
from reelwood.schemas import extend_schema

_HASH_SPACE_SIZE = 1 << 64
_SPAN_COLUMNS = ["document", "start", "end"]


@dataclass(frozen=True)
class Chunking:
    """Content-defined chunking of texts at line boundaries.

    A chunk ends after a line where the rolling hash of the last ``window_lines`` lines falls in the
    lowest ``cut_share`` of the hash space. Boundaries therefore depend only on nearby lines: after its
    first few lines, a passage is split the same way wherever it occurs. A chunk has at least ``min_lines``
    lines, and a shorter remainder at the end of a text is merged into the previous chunk. Lines end at
    a line feed; blank lines are neither hashed nor counted.

    Short passages, and the edges of long ones, share their chunks with the surrounding lines. They are
    detected with sliding windows of ``min_lines`` lines, one starting at every line. ``hash_bits`` is
    the width of the hash used to find candidate duplicates among chunks and windows.
    """

    min_lines: int = 2
    window_lines: int = 2
    cut_share: float = 0.5
    hash_bits: int = 64

    def __post_init__(self) -> None:
        if (
            self.min_lines < 1
            or not 0 < self.cut_share <= 1
            or not 1 <= self.hash_bits <= 64
        ):
            raise ValueError(
                "min_lines must be positive, cut_share a share, and hash_bits from 1 to 64"
            )
        if not 1 <= self.window_lines <= 8:
            raise ValueError("the rolling hash covers from 1 to 8 lines")

    def spans(self, text: bytes) -> list[tuple[int, int]]:
        """Return the (start, end) byte offsets of each chunk, excluding its trailing line feed."""
        shift = -(-64 // self.window_lines)
        boundary_threshold = int(self.cut_share * _HASH_SPACE_SIZE)
        spans = []
        rolling_hash = 0
        num_lines = 0
        start = 0
        end = 0
        position = 0
        for line in text.split(b"\n"):
            if line and not line.isspace():
                start = start if num_lines else position
                end = position + len(line)
                num_lines = num_lines + 1
                # Each line shifts earlier line hashes left until they drop out of the 64-bit value.
                rolling_hash = (
                    (rolling_hash << shift) + xxhash.xxh3_64_intdigest(line)
                ) % _HASH_SPACE_SIZE
                if num_lines >= self.min_lines and rolling_hash < boundary_threshold:
                    spans.append((start, end))
                    num_lines = 0
            position += len(line) + 1
        if num_lines >= self.min_lines:
            spans.append((start, end))
        elif num_lines and spans:
            spans[-1] = (spans[-1][0], end)
        return spans

    def windows(self, text: bytes) -> list[tuple[int, int]]:
        """Return the (start, end) byte offsets of each window of ``min_lines`` lines, ignoring chunk boundaries."""
        starts, ends, position = [], [], 0
        for line in text.split(b"\n"):
            if line and not line.isspace():
                starts.append(position)
                ends.append(position + len(line))
            position += len(line) + 1
        return list(zip(starts, ends[self.min_lines - 1 :]))


def _extract_chunk_spans(docs: DataFrame, chunking: Chunking) -> DataFrame:
    """Return one (document, start, end, hash) row per chunk or window."""

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = list(Texts.of(batch["text"]))
        spans_by_text = (
            sorted({*chunking.spans(text), *chunking.windows(text)}) for text in texts
        )
        flat_spans = [
            (i, *span)
            for i, text_spans in enumerate(spans_by_text)
            for span in text_spans
        ]
        text_indices, starts, ends = np.array(flat_spans, np.int64).reshape(-1, 3).T
        hashes = np.fromiter(
            (
                xxhash.xxh3_64_intdigest(texts[i][start:end])
                for i, start, end in flat_spans
            ),
            np.uint64,
        )
        hashes = (hashes >> (64 - chunking.hash_bits)).view(np.int64)
        return pa.record_batch(
            [batch["document"].take(text_indices), starts, ends, hashes],
            names=[*_SPAN_COLUMNS, "hash"],
        )

    texts = docs.select(document_key().alias("document"), utf8().alias("text"))
    schema = extend_schema(
        texts.select("document").schema, "start bigint, end bigint, hash bigint"
    )
    return texts.mapInArrow(
        lambda batches: map(chunk_batch, text_blocks(batches)), schema
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def _extract_span_bytes(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the document, start, end and content bytes of each span.

    Span offsets are joined to the texts because windows overlap: their content would be several times the corpus size.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = list(Texts.of(batch["text"]))
        spans_by_text = batch["spans"].to_pylist()
        flat_spans = [
            (i, span["start"], span["end"])
            for i, text_spans in enumerate(spans_by_text)
            for span in text_spans
        ]
        text_indices, starts, ends = np.array(flat_spans, np.int64).reshape(-1, 3).T
        contents = pa.array(
            [texts[i][start:end] for i, start, end in flat_spans], pa.binary()
        )
        return pa.record_batch(
            [batch["document"].take(text_indices), starts, ends, contents],
            names=[*_SPAN_COLUMNS, "content"],
        )

    docs_with_spans = join_on_document_key(
        docs.select("doc_id", "text"),
        materialize(_group_spans_by_document(spans)),
        "inner",
    )
    texts = docs_with_spans.select(
        document_key().alias("document"), utf8().alias("text"), "spans"
    )
    schema = extend_schema(
        texts.select("document").schema, "start bigint, end bigint, content binary"
    )
    return texts.mapInArrow(
        lambda batches: map(extract_batch, text_blocks(batches)), schema
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each document."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    numbered = flagged.withColumn("run", F.count_if("opens").over(window_spec))
    return numbered.groupBy("document", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _find_duplicate_spans(docs: DataFrame, chunking: Chunking) -> DataFrame:
    """Return each affected document's ``removed_spans``: merged chunks and windows that also occur earlier."""
    spans = materialize(_extract_chunk_spans(docs, chunking))
    duplicate_hashes = materialize(
        spans.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    candidates = materialize(
        _extract_span_bytes(
            docs, lookup_join(spans, duplicate_hashes, ["hash"], "left_semi")
        )
    )

    # Grouping by content compares exact bytes, and partial aggregation reduces a frequent passage to one row per task.
    first_occurrences = (
        candidates.groupBy("content")
        .agg(F.min(F.struct(*_SPAN_COLUMNS)).alias("first"))
        .select("first.*")
    )
    duplicates = candidates.select(*_SPAN_COLUMNS).join(
        first_occurrences, _SPAN_COLUMNS, "left_anti"
    )
    return _group_spans_by_document(
        _merge_overlapping_spans(duplicates)
    ).withColumnRenamed("spans", "removed_spans")


def _remove_line_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *[span["end"] + 1 for span in spans]]
    ends = [*[span["start"] for span in spans], None]
    terminated_text = text + b"\n"
    return b"".join(terminated_text[start:end] for start, end in zip(starts, ends))[:-1]


def _deduplicated_text(spans: Column) -> Column:
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _remove_line_spans(text, text_spans) if text_spans else None
                for text, text_spans in pairs
            ],
            pa.binary(),
        )

    # Unchanged texts are not sent to Python. Without asNondeterministic(), a filter on the new text would
    # evaluate the UDF a second time, and every task would hold two Python workers.
    deduplicated = F.arrow_udf(remove_spans, "binary").asNondeterministic()(
        F.when(spans.isNotNull(), utf8()), spans
    )
    return F.coalesce(deduplicated.cast("string"), "text")


def remove_repeated_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove from each ``text`` every passage of ``min_lines`` or more lines that is byte-identical to an earlier one.

    Occurrences are ordered by doc_id, nulls last, and then by position in the text, so every line of the
    corpus is retained at least once. ``removed_spans`` lists the start and end of each removed span as byte
    offsets into the original text. A duplicate document becomes empty. Texts with nothing to remove,
    including nulls, are unchanged, and by default a single line never counts as a passage. Rows with the
    same doc_id and text count as one document and are not deduplicated against each other.

    The first scan hashes the chunks and windows, the second extracts and compares the bytes of those with
    duplicate hashes, and the third rewrites the texts.
    """
    docs_with_spans = join_on_document_key(
        docs,
        materialize_with_cleanup(
            docs.sparkSession, lambda: _find_duplicate_spans(docs, chunking)
        ),
    )
    spans = F.col("removed_spans")
    return docs_with_spans.withColumns(
        {
            "text": _deduplicated_text(spans),
            "removed_spans": F.coalesce(spans, F.array()),
        }
    )

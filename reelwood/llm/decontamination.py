"""Benchmark decontamination: detect benchmark passages in a corpus to keep test data out of training."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.llm.corpus import (
    join_on_document_key,
    document_key,
    unique_column_name,
    utf8,
)
from reelwood.llm.texts import (
    Texts,
    Words,
    build_byte_class_table,
    group_into_lists,
    apply_text_udf,
    concat_ranges,
)
from reelwood.llm.wu_manber import WuManber
from reelwood.operators.sizes import measure_size_bytes

WINDOW_WORDS = 10
# The search tables are about twelve times the size of the items they are built from.
BENCHMARK_BYTES_PER_PASS = 16 << 20

# Words consist of digits, letters and any non-ASCII bytes.
_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xff]")
_MATCHES_SCHEMA = (
    "n_words bigint, starts array<bigint>, ends array<bigint>, item_ids array<string>"
)
_MATCH_ARRAY_FIELDS = ("starts", "ends", "item_ids")


class _NgramIndex:
    """Index from distinct n-grams of one length to the benchmark items that contain them."""

    def __init__(self, words: Words, items: np.ndarray, length: int) -> None:
        counts = words.counts()[items] - length + 1
        ngrams = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
            concat_ranges(words.offsets[items], counts)
        ]
        order = np.lexsort(ngrams.T)
        ngrams = ngrams[order]
        items = np.repeat(items, counts)[order]
        is_new_ngram = np.append(True, (ngrams[1:] != ngrams[:-1]).any(axis=1))
        is_new_pair = is_new_ngram | np.append(True, items[1:] != items[:-1])
        self.search = WuManber(ngrams[is_new_ngram])
        self._items = items[is_new_pair].astype(np.int32)
        self._item_offsets = np.flatnonzero(np.append(is_new_ngram[is_new_pair], True))

    def find(
        self, symbols: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (start, end) spans and (text, item) pairs of matches that do not cross a text boundary."""
        starts, ngram_ids = self.search.find(symbols)
        within_text = (
            text_indices[starts] == text_indices[starts + self.search.length - 1]
        )
        starts = starts[within_text]
        matched_texts, ngram_ids = np.unique(
            np.stack([text_indices[starts], ngram_ids[within_text]]), axis=1
        )
        counts = self._item_offsets[ngram_ids + 1] - self._item_offsets[ngram_ids]
        matched_items = self._items[
            concat_ranges(self._item_offsets[ngram_ids], counts)
        ]
        return np.stack([starts, starts + self.search.length]), np.stack(
            [np.repeat(matched_texts, counts), matched_items]
        )


class _BenchmarkMatcher:
    """Match texts against a set of benchmark items.

    Short items get separate tables, since a table's shortest pattern limits its maximum shift.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Texts.of(items["text"].combine_chunks()).lowered().words(_WORD_BYTES)
        lengths = np.minimum(words.counts(), window)
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._windows = [
            _NgramIndex(words, np.flatnonzero(lengths == n), n)
            for n in set(lengths.tolist()) - {0}
        ]

    def __call__(self, texts: Texts) -> pa.StructArray:
        words = texts.lowered().words(_WORD_BYTES)
        vocab_indices = pc.index_in(
            words.vocabulary.to_arrow(), self._vocabulary.to_arrow()
        )
        symbols = vocab_indices.fill_null(len(self._vocabulary)).to_numpy()[words.codes]
        text_indices = words.owners()
        empty_result = (np.empty((2, 0), np.int64),) * 2
        spans, pairs = zip(
            empty_result,
            *[index.find(symbols, text_indices) for index in self._windows],
        )

        # Merge spans: with starts and ends sorted independently, a new span begins where a start exceeds the previous end.
        starts, ends = np.sort(np.concatenate(spans, axis=1))
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (
            text_indices[starts[1:]] != text_indices[starts[:-1]]
        )
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        span_text_indices = text_indices[starts]
        matched_texts, matched_items = np.unique(np.concatenate(pairs, axis=1), axis=1)
        match_arrays = [
            group_into_lists(
                starts - words.offsets[span_text_indices], span_text_indices, len(texts)
            ),
            group_into_lists(
                ends - words.offsets[span_text_indices], span_text_indices, len(texts)
            ),
            group_into_lists(
                self._item_ids.take(matched_items), matched_texts, len(texts)
            ),
        ]
        return pa.StructArray.from_arrays(
            [words.counts(), *match_arrays], ["n_words", *_MATCH_ARRAY_FIELDS]
        )


def _split_by_size(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively bisect distinct items by hash until each split fits in ``max_bytes`` or has a single item."""
    if measure_size_bytes(items) <= max_bytes or items.count() == 1:
        yield items
        return
    bucket = F.pmod(F.xxhash64(F.lit(depth), *items.columns), F.lit(2))
    for bucket_id in (0, 1):
        yield from _split_by_size(
            items.where(bucket == bucket_id), max_bytes, depth + 1
        )


def _match_benchmark_items(items: DataFrame, window: int) -> Column:
    return apply_text_udf(_BenchmarkMatcher(items.toArrow(), window), _MATCHES_SCHEMA)


def _find_matches(
    docs: DataFrame, splits: list[DataFrame], window: int, output_col: str
) -> DataFrame:
    """Scan once per benchmark split and return each matching document's match arrays in the struct ``output_col``."""

    def match_split(items: DataFrame) -> DataFrame:
        matches = docs.select(
            document_key().alias("document"),
            _match_benchmark_items(items, window).alias("found"),
        )
        return materialize(matches.where(F.size("found.starts") > 0).distinct())

    match_arrays = [
        F.flatten(F.collect_list(f"found.{field}")).alias(field)
        for field in _MATCH_ARRAY_FIELDS
    ]
    return materialize(
        reduce(DataFrame.union, map(match_split, splits))
        .groupBy("document")
        .agg(F.struct(*match_arrays).alias(output_col))
    )


def _merge_matches(docs: DataFrame, target_col: str, source_col: str) -> DataFrame:
    """Merge the nullable match struct ``source_col`` into ``target_col``, combining overlapping or adjacent spans."""
    combined = [
        F.concat(
            F.col(target_col)[field], F.coalesce(F.col(source_col)[field], F.array())
        )
        for field in _MATCH_ARRAY_FIELDS
    ]
    docs = docs.withColumn(
        source_col,
        F.struct(
            *[
                F.sort_array(values).alias(field)
                for field, values in zip(_MATCH_ARRAY_FIELDS, combined)
            ]
        ),
    )
    starts, ends, item_ids = (F.col(source_col)[field] for field in _MATCH_ARRAY_FIELDS)
    merged = F.struct(
        F.col(target_col)["n_words"].alias("n_words"),
        F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        ).alias("starts"),
        F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        ).alias("ends"),
        item_ids.alias("item_ids"),
    )
    return docs.withColumn(target_col, merged).drop(source_col)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Annotate each document with the spans that match ``window`` consecutive words of a benchmark item.

    Matching is ASCII case-insensitive, and ASCII punctuation only separates words. An item
    (item_id, text) shorter than the window must match in full, and one without words never matches.
    Adds ``n_words``; ``hit_spans``, the matched spans as zero-based [start, end) word offsets;
    ``n_hit``, their total length; and ``item_ids``, as distinct, sorted strings. An item with a null
    id contributes to the spans but is omitted from ``item_ids``.

    A benchmark of up to ``bytes_per_pass`` is matched in one scan, without shuffling the corpus. A
    larger one is divided into splits within that size, which take one scan each and give the same result.
    """
    if window < 1 or bytes_per_pass < 1:
        raise ValueError("window and bytes_per_pass must be positive")
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("string"), utf8().alias("text")
        ).distinct()
    )
    *earlier_splits, last_split = _split_by_size(items, bytes_per_pass)
    matches_col = unique_column_name(docs, "found")
    earlier_col = unique_column_name(docs, "earlier")
    annotated = docs.withColumn(matches_col, _match_benchmark_items(last_split, window))
    if earlier_splits:
        annotated = _merge_matches(
            join_on_document_key(
                annotated, _find_matches(docs, earlier_splits, window, earlier_col)
            ),
            matches_col,
            earlier_col,
        )

    starts, ends, item_ids = (
        F.col(matches_col)[field] for field in _MATCH_ARRAY_FIELDS
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    columns = {
        "n_words": F.col(matches_col)["n_words"],
        "n_hit": F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "hit_spans": spans,
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(item_ids))),
    }
    return annotated.withColumns(columns).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Drop documents in which :func:`find_benchmark_passages` finds a match, preserving the input columns."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = find_benchmark_passages(
        packed, benchmark, window=window, bytes_per_pass=bytes_per_pass
    )
    return annotated.where(F.col("n_hit") == 0).select("row.*")

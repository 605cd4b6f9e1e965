"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from reelwood.llm.decontamination import drop_contaminated, find_benchmark_passages
from reelwood.llm.wu_manber import WuManber
from tests.building import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    items_by_ngram = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram.setdefault(words[i : i + window], set()).add(item_id)
    results = []
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        ngram_spans = [
            (i, i + n)
            for n in set(map(len, items_by_ngram))
            for i in range(len(words) - n + 1)
        ]
        ngram_spans = [
            (start, end)
            for start, end in ngram_spans
            if words[start:end] in items_by_ngram
        ]
        hits = {i for start, end in ngram_spans for i in range(start, end)}
        merged_spans = zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
        matched_ids = {
            item
            for start, end in ngram_spans
            for item in items_by_ngram[words[start:end]]
        } - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                list(merged_spans),
                sorted(map(str, matched_ids)),
            )
        )
    return sorted(results, key=repr)


def collect_contamination_results(result: DataFrame) -> list[tuple]:
    rows = result.drop("text").collect()
    return sorted(
        (
            (r.doc_id, r.n_words, r.n_hit, list(map(tuple, r.hit_spans)), r.item_ids)
            for r in rows
        ),
        key=repr,
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(1, 7), st.integers(2, 5), st.integers(0, 700), st.integers(0, 1000))
def test_wu_manber_finds_all_matches(
    pattern_length: int, alphabet_size: int, text_length: int, seed: int
) -> None:
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(20, pattern_length)), axis=0)
    text = rng.integers(alphabet_size, size=text_length)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    expected = [
        (i, pattern_ids[key])
        for i in range(text_length)
        if (key := tuple(text[i : i + pattern_length])) in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(text))) == expected


def test_shift_table_skips_most_positions_in_unrelated_text() -> None:
    rng = np.random.default_rng(1)
    matcher = WuManber(rng.integers(5000, size=(300, 10)))
    assert len(matcher.possible_starts(rng.integers(5000, size=100_000))) < 1000


def test_matching_handles_case_punctuation_and_overlaps(spark: SparkSession) -> None:
    items = frame(
        spark,
        [(10, "one two three four"), (9, "Three, four: FIVE"), (2, "Élan")],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, "zero ONE-two_three four five six"),
        (2, "élan one two"),
        (3, "three Élan"),
    ]
    assert collect_contamination_results(
        find_benchmark_passages(
            make_documents_df(spark, rows).coalesce(1), items, window=3
        )
    ) == [
        (1, 7, 5, [(1, 6)], ["10", "9"]),
        (2, 3, 0, [], []),
        (3, 2, 1, [(1, 2)], ["2"]),
    ]


@pytest.mark.parametrize(
    "session, bytes_per_pass", [("spark", 1 << 20), ("cramped_spark", 700)]
)
def test_single_and_multi_pass_match_brute_force(
    request: pytest.FixtureRequest, session: str, bytes_per_pass: int
) -> None:
    spark = request.getfixturevalue(session)
    rng = random.Random(7)
    items = [
        (i % 9, " ".join(rng.choices("abcd", k=rng.randint(2, 12)))) for i in range(12)
    ]
    items += [
        (None, "d d d"),
        (20, None),
        (21, "?!"),
        (22, VERY_LONG_TEXT[-90:]),
        (22, VERY_LONG_TEXT[-90:]),
        (23, "X"),
    ]
    rows = [
        (i, " ".join(rng.choices("abcde", k=rng.randint(0, 60))))
        for i in range(100, 200)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = find_benchmark_passages(
        docs, frame(spark, items, ITEMS_SCHEMA), window=5, bytes_per_pass=bytes_per_pass
    )
    assert collect_contamination_results(result) == brute_force_contamination(
        rows, items, 5
    )
    assert_conflicting_columns_preserved(result)


def test_drop_contaminated_preserves_clean_rows_and_input_columns(
    spark: SparkSession,
) -> None:
    docs = frame(
        spark,
        [(1, "a leak", "own"), (2, "clean", "own")],
        "doc_id bigint, text string, n_hit string",
    )
    assert drop_contaminated(
        docs, frame(spark, [(1, "Leak")], ITEMS_SCHEMA)
    ).collect() == [(2, "clean", "own")]


def test_empty_tables(spark: SparkSession) -> None:
    empty_benchmark_result = find_benchmark_passages(
        make_documents_df(spark, [(1, "a b")]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert collect_contamination_results(empty_benchmark_result) == [(1, 2, 0, [], [])]
    assert (
        collect_contamination_results(
            find_benchmark_passages(
                make_documents_df(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
            )
        )
        == []
    )

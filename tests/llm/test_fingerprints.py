"""Tests for fingerprint digests and distances, checked against byte-by-byte reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import SparkSession

from reelwood.llm.fingerprints import (
    MAX_DISTANCE,
    bucket_counts,
    digest_distance,
    fingerprint,
    digest_similarity,
    with_fingerprints,
)
from reelwood.llm.texts import Texts, mix64
from tests.building import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

PAIRS_SCHEMA = "one string, other string"


def reference_bucket_counts(text: bytes) -> list[int]:
    counts, padded = Counter(), bytes(4) + text
    for offsets in ((*pair, 4) for pair in combinations(range(4), 2)):
        multiplier = (
            int(
                mix64(
                    np.array([sum(0xFF << 8 * offset for offset in offsets)], np.uint64)
                )[0]
            )
            | 1
        )
        for i in range(len(text)):
            counts[
                sum(padded[i + offset] << 8 * offset for offset in offsets)
                * multiplier
                % 2**64
                >> 56
            ] += 1
    return [counts[bucket] for bucket in range(256)]


def levels(digest: bytes) -> np.ndarray:
    high_bits, low_bits = (
        np.unpackbits(np.frombuffer(digest[5:], np.uint8)).astype(int).reshape(2, -1)
    )
    return 2 * high_bits + low_bits


def reference_distance(left: bytes, right: bytes) -> int:
    length_diff, *ratio_diffs = (abs(left[i] - right[i]) for i in (2, 3, 4))
    body_distance = sum(
        6 if diff == 3 else diff for diff in abs(levels(left) - levels(right))
    )
    return min(
        (left[:2] != right[:2])
        + min(4 * length_diff, 64)
        + sum(ratio_diffs)
        + body_distance,
        MAX_DISTANCE,
    )


def test_bucket_counts_do_not_depend_on_neighbouring_texts() -> None:
    texts = [
        b"",
        b"a",
        b"bc",
        b"",
        generate_text(1).encode(),
        generate_text(2, 400).encode()[:32_390],
        b"def",
        b"ghijk" * 9,
        b"",
    ]
    assert bucket_counts(Texts.of(texts)).tolist() == [
        reference_bucket_counts(text) for text in texts
    ]


def test_digest_encodes_bucket_quartiles_and_text_length(spark: SparkSession) -> None:
    text = generate_text(1, 20).encode()
    digest = bytes.fromhex(
        with_fingerprints(make_documents_df(spark, [(1, text.decode())]))
        .first()
        .fingerprint
    )
    quartiles = sorted(reference_bucket_counts(text))[63:192:64]
    assert list(levels(digest)) == [
        sum(count > quartile for quartile in quartiles)
        for count in reference_bucket_counts(text)
    ]
    assert digest[2] == int(4 * np.log2(len(text) + 1))


def test_distance_is_bounded_and_matches_reference(spark: SparkSession) -> None:
    digests = [
        row.fingerprint
        for row in with_fingerprints(make_documents_df(spark, EDGE_CASE_ROWS))
        .drop("text")
        .collect()
    ]
    pairs = frame(
        spark,
        [(left, right) for left in [*digests, "f" * 138] for right in [*digests, None]],
        PAIRS_SCHEMA,
    )
    for left, right, distance in pairs.select(
        "*", digest_distance("one", "other")
    ).collect():
        assert distance == (
            right and reference_distance(bytes.fromhex(left), bytes.fromhex(right))
        )
        assert (distance == 0) == (left == right)


def test_similarity_decreases_as_more_text_is_replaced(spark: SparkSession) -> None:
    text = generate_text(1, 12)
    replacement = generate_text(2, 12)
    pairs = frame(
        spark,
        [
            (text, replacement[:offset] + text[offset:])
            for offset in (0, 20, 350, len(text))
        ],
        PAIRS_SCHEMA,
    )
    digests = pairs.withColumns({name: fingerprint(name) for name in pairs.columns})
    scores = [
        row[0] for row in digests.select(digest_similarity("one", "other")).collect()
    ]
    assert scores[0] == 1 and scores[1] > 0.85 and all(np.diff(scores) < 0)


def test_fingerprints_distinguish_edge_cases_and_last_byte_changes(
    spark: SparkSession,
) -> None:
    rows = [*EDGE_CASE_ROWS, (7, VERY_LONG_TEXT[:-1] + "!")]
    result = with_fingerprints(with_conflicting_columns(make_documents_df(spark, rows)))
    pairs = {(row.text or "", row.fingerprint) for row in result.collect()}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
        == 10
    )
    assert_conflicting_columns_preserved(result)
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []

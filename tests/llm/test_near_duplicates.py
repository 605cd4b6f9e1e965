"""Tests for near-duplicate grouping against an all-pairs reference, including groups split across tasks."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelwood.llm import near_duplicates
from reelwood.llm.components import connected_components
from reelwood.llm.group_links import link_groups
from reelwood.llm.minhash import MinHash
from reelwood.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from reelwood.llm.texts import Texts
from tests.building import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows: list[tuple], threshold_pct: int) -> Counter:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = reference_connected_components(range(len(rows)), edges)
    result = Counter()
    for i, (doc_id, _) in enumerate(rows):
        member_ids = {rows[j][0] for j in roots if roots[j] == roots[i]} - {None}
        result[
            doc_id,
            len(shingles[i]),
            min(member_ids, default=None),
            doc_id == min(member_ids, default=None),
        ] += 1
    return result


def mutate_text(seed: int, base_words: list[str], num_edits: int) -> str:
    rng = random.Random(seed)
    edit_positions = rng.sample(range(len(base_words)), num_edits)
    return " ".join(
        f"{word}{seed}" if i in edit_positions else word
        for i, word in enumerate(base_words)
    )


def make_corpus() -> list[tuple]:
    """Build a corpus of edited copies, a transitive chain with disjoint ends, pairs at the threshold, and short texts."""
    texts = [mutate_text(i, words(1, 150), i % 5) for i in range(120)]
    texts += [" ".join(words(2, 400)[i : i + 100]) for i in range(0, 300, 6)]
    texts += [
        " ".join(words(seed, count + 4))
        for seed, count in [(3, 100), (3, 85), (4, 100), (4, 84)]
    ]
    texts += [
        "Two words",
        "two\t WORDS\n",
        "two words more",
        "words two",
        "É",
        "é",
        "two words",
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, 100),
        *EDGE_CASE_ROWS,
        (50, generate_text(1)),
        (51, f"{VERY_LONG_TEXT} more"),
        (52, VERY_LONG_TEXT[:600_000]),
    ]


def test_groups_match_brute_force(spark: SparkSession) -> None:
    result = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, make_corpus())), MinHash(0.85)
    )
    assert Counter(map(tuple, result.collect())) == brute_force_near_duplicates(
        make_corpus(), 85
    )


def test_bucket_splitting_preserves_groups(
    cramped_spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(near_duplicates, "SIGNATURES_PER_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", 3)
    result = find_near_duplicates(
        make_documents_df(cramped_spark, make_corpus()), MinHash(0.85)
    )
    assert Counter(map(tuple, result.collect())) == brute_force_near_duplicates(
        make_corpus(), 85
    )


def test_deduplication_keeps_one_row_per_group(spark: SparkSession) -> None:
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (50, generate_text(1)),
        (51, generate_text(3).upper().lower()),
        (52, f"{generate_text(4)} more"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = {*EDGE_CASE_ROWS[1:-1], (50, generate_text(1))}
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_comparison_count_is_linear_for_large_duplicate_group(
    spark: SparkSession,
) -> None:
    comparisons = spark.sparkContext.accumulator(0)

    def make_counting_matcher(payloads: list[bytes]):
        if len(payloads) > 200:
            raise MemoryError("far more than two blocks")

        def match_all(index: int, candidates: np.ndarray) -> np.ndarray:
            comparisons.add(len(candidates))
            return np.ones(len(candidates), bool)

        return match_all

    members = spark.range(10_000).select(
        F.lit(1).cast("bigint").alias("group"), F.col("id").alias("node")
    )
    edges = link_groups(
        members.withColumn("payload", F.lit(b"x")),
        make_counting_matcher,
        block_members=50,
    )
    assert connected_components(edges).groupBy("root").count().collect() == [
        (0, 10_000)
    ]
    assert comparisons.value < 3 * 10_000


def test_connected_components_handles_paths_stars_and_degenerate_edges(
    spark: SparkSession,
) -> None:
    path = random.Random(1).sample(range(-100, 100), 60)
    edges = [
        *zip(path, path[1:]),
        *[(900, i) for i in range(200, 500)],
        (7000, 7001),
        (7001, 7000),
    ]
    components = connected_components(
        frame(spark, [*edges, (8000, 8000), (None, 8001)], "one bigint, other bigint")
    )
    assert sorted(components.collect()) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_signature_match_rate_estimates_jaccard_similarity() -> None:
    minhash = MinHash(0.8)
    texts = [
        " ".join(words(seed, count + 4)).encode()
        for seed in range(300)
        for count in (100, 80)
    ]
    sketches = minhash.sketches(Texts.of(texts)).to_pylist()
    pairs = list(zip(sketches[::2], sketches[1::2]))
    match_counts = [
        sum(a == b for a, b in zip(left["signature"], right["signature"]))
        for left, right in pairs
    ]
    assert np.mean(match_counts) / minhash.hashes == pytest.approx(0.8, abs=0.01)
    assert np.std(match_counts) == pytest.approx(
        (minhash.hashes * 0.8 * 0.2) ** 0.5, rel=0.15
    )
    assert min(match_counts) >= minhash.min_agreements
    assert all(set(left["buckets"]) & set(right["buckets"]) for left, right in pairs)


def test_empty_input(spark: SparkSession) -> None:
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []

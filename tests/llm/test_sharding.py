"""Tests that the shuffle is a deterministic permutation and that shards are balanced with contiguous slots."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelwood.llm.ordering import range_partition_and_sort
from reelwood.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests import sessions
from tests.comparison import assert_same_rows, max_partition_fraction
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

ROWS = [(i * 7, "same") for i in range(10, 200)] + EDGE_CASE_ROWS


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size: int) -> None:
    permutation = FeistelPermutation(size)
    positions = permutation.positions(np.arange(size))
    assert (
        sorted(positions) == list(permutation.numbers(positions)) == list(range(size))
    )


def test_permutation_handles_huge_domain_without_lookup_table() -> None:
    permutation = FeistelPermutation(2**62 + 3)
    indices = np.array([0, 1, 2**62 + 2])
    assert list(permutation.numbers(permutation.positions(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.positions(np.array([2**62 + 3]))


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds() -> None:
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).positions(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, np.roll(positions_a, 1), positions_b])
            - np.eye(4)
        ).max()
        < 0.03
    )


def test_shard_and_slot_match_permuted_row_number(spark: SparkSession) -> None:
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, ROWS)).withColumn(
            "slot", F.lit("old")
        ),
        16,
        seed=5,
    )
    rows = sorted(sharded_df.drop("text").collect(), key=lambda row: row.row_number)
    assert [row.row_number for row in rows] == list(range(len(ROWS)))
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
        None,
    ]
    expected = FeistelPermutation(len(ROWS), 5).positions(np.arange(len(ROWS)))
    assert [(row.slot, row.shard) for row in rows] == [
        divmod(position, 16) for position in expected
    ]
    assert_conflicting_columns_preserved(sharded_df)


def test_shard_assignment_is_independent_of_input_partitioning(
    spark: SparkSession,
) -> None:
    docs = make_documents_df(spark, ROWS)
    assert_same_rows(
        assign_shards(docs.coalesce(1), 5),
        assign_shards(docs.repartition(7, "text"), 5),
    )


def test_sort_spreads_skewed_key_across_partitions(spark: SparkSession) -> None:
    df = sessions.with_settings(spark, sessions.FORCE_SHUFFLE_CONF).range(
        0, 30_000, 1, 16
    )
    assert (
        max_partition_fraction(
            range_partition_and_sort(
                df.selectExpr("if(id % 3 = 0, 7, id) AS key"), ["key"]
            )
        )
        < 0.08
    )


def test_shard_files_are_written_in_slot_order(
    spark: SparkSession, output: str
) -> None:
    write_shards(assign_shards(make_documents_df(spark, ROWS), 2), output)
    for shard in (0, 1):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(101))


def test_accepts_empty_input_and_rejects_zero_shards(spark: SparkSession) -> None:
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)

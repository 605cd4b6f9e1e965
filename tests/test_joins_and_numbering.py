"""Joins match reference results and distribute a hot key holding a third of the rows across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.operators.joins import lookup_join, salted_join, with_version_as_of
from reelwood.operators.sizes import measure_size_bytes
from reelwood.runtime import BROADCAST_BYTES
from tests import sessions
from tests.awkward_rows import timestamp_at
from tests.building import frame
from tests.comparison import assert_same_rows, max_partition_fraction, to_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    return sessions.with_settings(spark, sessions.FORCE_SHUFFLE_CONF)


def skewed_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    shuffling_spark: SparkSession, how: str
) -> None:
    df = skewed_df(shuffling_spark)
    lookup_df = shuffling_spark.range(400).selectExpr(
        "int(id) AS key", "id * 2 AS value"
    )
    salted_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))
    assert max_partition_fraction(df.join(lookup_df, "key", how)) > 0.3
    assert max_partition_fraction(salted_df) < 0.2


def test_lookup_join_broadcasts_only_below_size_threshold(spark: SparkSession) -> None:
    session = sessions.with_settings(
        spark, {**sessions.NO_BROADCAST_CONF, BROADCAST_BYTES.key: 100_000}
    )
    small_df, large_df = (
        session.range(100).select(F.col("id").alias("key"), F.lit("x" * n))
        for n in (10, 10_000)
    )
    assert measure_size_bytes(small_df) < 100_000 < measure_size_bytes(large_df)
    for lookup_df, is_broadcast in ((small_df, True), (large_df, False)):
        plan = (
            lookup_join(skewed_df(session), lookup_df, ["key"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_large_table_with_small_compressed_size_is_not_broadcast(
    spark: SparkSession,
) -> None:
    session = sessions.with_settings(spark, {BROADCAST_BYTES.key: 100_000})
    lookup_df = materialize(
        session.range(5000).select(
            F.col("id").alias("key"), F.lit("x" * 1000).alias("text")
        )
    )
    assert (
        "Broadcast"
        not in lookup_join(skewed_df(session), lookup_df, ["key"], "left")
        ._jdf.queryExecution()
        .toString()
    )


def test_as_of_join_selects_highest_version_effective_at_event_time(
    spark: SparkSession,
) -> None:
    rng = random.Random(11)
    versions = [
        (rng.choice("ab"), version, timestamp_at(rng.randrange(-300, 300)))
        for version in range(40)
    ]
    events = [
        (
            event_id,
            rng.choice(["a", "b", "c", None]),
            timestamp_at(rng.randrange(-400, 400)),
        )
        for event_id in range(2000)
    ]
    joined_df = with_version_as_of(
        frame(
            spark, [*events, (-1, "a", None)], "id bigint, key string, time timestamp"
        ),
        frame(spark, versions, "key string, version bigint, effective_at timestamp"),
        key="key",
        time="time",
        identity="id",
    )
    versions_by_event = {
        event_id: [
            v
            for version_key, v, effective_at in versions
            if version_key == key and effective_at <= time
        ]
        for event_id, key, time in events
    }
    assert to_sorted_rows(joined_df.select("id", "version")) == [
        (event_id, max(candidates))
        for event_id, candidates in versions_by_event.items()
        if candidates
    ]

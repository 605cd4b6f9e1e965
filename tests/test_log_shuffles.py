"""Only the hot keys of a change log are shuffled twice. All test data is synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelwood.operators.changes import get_latest_per_key
from reelwood.runtime import RATINGS_PER_TASK, RAW_ROWS_PER_TASK
from tests import awkward_rows, sessions
from tests.building import frame, write_tables
from tests.comparison import to_sorted_rows

RECORDS_PER_TASK = 200
SCHEMA = "key bigint, seq bigint, value string"


@pytest.fixture
def session(spark: SparkSession) -> SparkSession:
    return sessions.with_settings(
        spark,
        {
            RATINGS_PER_TASK.key: RECORDS_PER_TASK,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )


def write_high_volume_tables(
    spark: SparkSession, folder: Path, *extra_ratings: tuple
) -> str:
    num_ratings = RECORDS_PER_TASK * (spark.sparkContext.defaultParallelism + 1)
    ratings = [
        *awkward_rows.RATINGS,
        *[(1000 + i, 100 + i, 10, 1 + i % 5, None) for i in range(num_ratings)],
        *extra_ratings,
    ]
    return write_tables(folder, **{**awkward_rows.TABLES, "ratings": ratings})


@pytest.mark.parametrize("limit", [0, 1, 10, 100])
def test_latest_per_key_is_independent_of_task_row_limit(
    session: SparkSession, limit: int
) -> None:
    session.conf.set(RAW_ROWS_PER_TASK.key, limit)
    rows = [
        *[(None, seq, str(seq)) for seq in range(20)],
        (1, 20, "a"),
        (1, 21, None),
        (2, 22, ""),
        (2, 22, ""),
    ]
    latest_df = get_latest_per_key(
        frame(session, rows, SCHEMA), ["key"], "seq", ["value"], 7
    )
    assert to_sorted_rows(latest_df) == [(None, 19, "19"), (1, 21, None), (2, 22, "")]
    assert get_latest_per_key(
        frame(session, [], SCHEMA), ["key"], "seq", ["value"], 7
    ).isEmpty()

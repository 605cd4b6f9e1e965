"""A large table is neither broadcast nor shuffled for the sake of a small batch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import SharedPath, materialize
from reelwood.operators import joins
from reelwood.operators.joins import semi_join_keys
from reelwood.operators.scoring import serving
from reelwood.operators.sizes import fits_in_broadcast
from reelwood.schemas import SCHEMAS
from reelwood.stores.tables import KeyedTable
from reelwood.streaming.ratings import stream_rating_files, stream_user_features
from reelwood.streaming.registry import stream_model_registry
from reelwood.streaming.requests import stream_serve_requests
from tests import awkward_rows
from tests.building import arrow_table, frame, write_tables
from tests.comparison import to_sorted_rows
from tests.runs import Job

NOW = datetime(2020, 1, 1, tzinfo=UTC)
NUM_STORED_ROWS = 3000
# For each stream, the table that it follows and a made-up row about a key of its own.
INPUT_ROW_FACTORIES: dict[Job, tuple[str, Callable[[int], tuple]]] = {
    stream_user_features: ("ratings", lambda no: (no, no, 10, 4, NOW)),
    stream_rating_files: (
        "delivery_lines",
        lambda no: (no, "ratings", "a", f"{no}\t10\t4"),
    ),
    stream_model_registry: (
        "model_commands",
        lambda no: (no, no, f"m{no}", "linear_set", "1,2", NOW),
    ),
    stream_serve_requests: (
        "score_requests",
        lambda no: (no, "movie-10", f"user-{no}", None, NOW),
    ),
}


def test_a_table_is_measured_however_well_it_compresses(spark: SparkSession) -> None:
    zeros = materialize(
        spark.range(0, 100, 1, 1).selectExpr(
            "id", "array_repeat(0D, 100000) AS coefficients"
        )
    )
    assert SharedPath(spark, zeros.inputFiles()[0]).size() < 100_000
    assert not fits_in_broadcast(zeros) and fits_in_broadcast(zeros.select("id"))


def test_matching_is_exact_with_keys_of_another_type(
    cramped_spark: SparkSession,
) -> None:
    keys = cramped_spark.range(-5, 50_000, 7).selectExpr("int(id) AS id")
    assert to_sorted_rows(semi_join_keys(cramped_spark.range(40_000), keys)) == [
        (key,) for key in range(2, 40_000, 7)
    ]
    assert semi_join_keys(cramped_spark.range(10), keys.limit(0)).isEmpty()


@pytest.mark.parametrize("stream", INPUT_ROW_FACTORIES, ids=lambda job: job.__name__)
def test_a_small_batch_shuffles_no_store_even_without_broadcasts(
    cramped_spark: SparkSession,
    tmp_path: Path,
    output: str,
    monkeypatch: pytest.MonkeyPatch,
    stream: Job,
) -> None:
    writes = [(no, f"user-{no}", "1:5", NOW) for no in range(2 * NUM_STORED_ROWS)]
    tables, (name, row) = (
        write_tables(tmp_path, **{**awkward_rows.TABLES, "profile_writes": writes}),
        INPUT_ROW_FACTORIES[stream],
    )
    arrivals = tmp_path / "arrivals"
    shuffled = []
    join = joins.salted_join
    arrivals.mkdir()

    def deliver(numbers: range) -> DataFrame:
        pq.write_table(
            arrow_table([row(no) for no in numbers], SCHEMAS[name]),
            arrivals / f"{numbers.start}.parquet",
        )
        return stream(cramped_spark, tables, output, arrivals=str(arrivals))

    def counting_join(rows: DataFrame, table: DataFrame, *details: object) -> DataFrame:
        # The forests' nodes are joined once, when a stream starts, and not per batch.
        if "split_values" not in rows.columns:
            shuffled.append(rows.count() + table.count())
        return join(rows, table, *details)

    before = to_sorted_rows(deliver(range(NUM_STORED_ROWS)))
    monkeypatch.setattr(joins, "salted_join", counting_join)
    monkeypatch.setattr(serving, "salted_join", counting_join)
    assert (
        to_sorted_rows(deliver(range(NUM_STORED_ROWS - 2, NUM_STORED_ROWS + 2)))
        != before
    )
    assert 0 < max(shuffled) < NUM_STORED_ROWS / 20


def test_a_condition_is_met_only_by_the_version_in_force(
    spark: SparkSession, output: str
) -> None:
    table = KeyedTable(SharedPath(spark, output), ["key"])
    for rows in ([(1, 5), (2, 5), (3, 0), (4, 0)], [(1, 0), (3, 7)]):
        table.upsert(frame(spark, rows, "key int, value int"))
    assert to_sorted_rows(table.read_where(F.col("value") > 0)) == [(2, 5), (3, 7)]

"""Streams reach the state that SQL gives for all their input, whatever the batches and stops.

The commands and lines here, damaged ones included, are made up for the tests.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reelwood.files import SharedPath
from reelwood.schemas import SCHEMAS
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output
from reelwood.streaming import final_state_sql
from reelwood.streaming.profiles import stream_profile_store, stream_recommendations
from reelwood.streaming.ratings import stream_rating_files, stream_user_features
from reelwood.streaming.registry import stream_model_registry
from reelwood.streaming.requests import stream_prediction_counts, stream_serve_requests
from reelwood.streaming.runner import Pace
from tests import awkward_rows
from tests.building import arrow_table, write_text_files
from tests.comparison import assert_same_rows, to_sorted_rows, run_duckdb_query
from tests.runs import MAX_CONCURRENT_JOBS, Job

# Per stream: the table whose rows arrive, and the state to reach.
STREAMS = {
    stream_model_registry: ("model_commands", final_state_sql.CURRENT_VERSIONS),
    stream_serve_requests: ("score_requests", final_state_sql.STREAMED_REPLIES),
    stream_prediction_counts: (
        "score_requests",
        final_state_sql.DAILY_PREDICTION_COUNTS,
    ),
    stream_user_features: ("ratings", final_state_sql.USER_TASTES),
    stream_rating_files: ("delivery_lines", final_state_sql.LABEL_COUNTS),
    stream_profile_store: (
        "profile_writes",
        final_state_sql.PROFILES_WITH_WRITE_COUNTS,
    ),
    stream_recommendations: ("profile_writes", final_state_sql.RECOMMENDED_MOVIES),
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_stream_input(folder: Path, table: str, rows: list[tuple]) -> str:
    folder.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, SCHEMAS[table]),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def uncommit_last_batch(output: str) -> None:
    """Leave the checkpoint as a stop does that comes after a batch's writes, so that Spark repeats it."""
    commits = Path(output) / "checkpoint" / "commits"
    last = max(int(commit.name) for commit in commits.glob("[0-9]*"))
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(
    spark: SparkSession, awkward_tables: str, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[dict[Job, Future]]:
    """Every stream, fed its rows shuffled over four files with some copies, and stopped in between."""
    folders = {job: tmp_path_factory.mktemp(job.__name__) for job in STREAMS}

    def feed(job: Job) -> object:
        table = STREAMS[job][0]
        output = str(folders[job] / "output")
        rows = random.Random(1).sample(
            awkward_rows.TABLES[table], len(awkward_rows.TABLES[table])
        )
        for files in ([rows[0::4], rows[1::4]], [rows[2::4], rows[3::4] + rows[::5]]):
            arrivals = [
                write_stream_input(folders[job] / "arrivals", table, part)
                for part in files
            ][0]
            state = job(
                spark,
                awkward_tables,
                output,
                arrivals=arrivals,
                pace=ONE_FILE_PER_BATCH,
            )
            uncommit_last_batch(output)
        return state.toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {job: pool.submit(feed, job) for job in STREAMS}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_batches_and_stops_do_not_matter(
    interrupted: dict[Job, Future], awkward_tables: str, job: Job
) -> None:
    assert_same_rows(
        interrupted[job].result(), run_duckdb_query(awkward_tables, STREAMS[job][1])
    )


def test_a_forest_is_in_force_only_while_its_publish_is_whole(
    spark: SparkSession, tmp_path: Path, output: str
) -> None:
    def after(*commands: tuple) -> list[tuple]:
        rows = [
            (seq, txn, "m", verb, args, awkward_rows.timestamp_at(seq))
            for seq, txn, verb, args in commands
        ]
        arrivals = write_stream_input(tmp_path / "log", "model_commands", rows)
        return to_sorted_rows(
            stream_model_registry(spark, None, output, arrivals=arrivals)
        )

    tree = f"0,{awkward_rows.STUMP}"
    assert after((1, 1, "linear_set", "1,2"), (2, 2, "forest_add", tree)) == [
        ("m", "linear", 1, 0, 0)
    ]
    assert after((4, 2, "commit", None)) == [("m", "forest", 4, 1, 3)]
    assert after((3, 2, "forest_add", "1,.,cut short")) == [("m", "linear", 1, 0, 0)]


def test_a_model_store_is_switched_along_with_the_registry(
    spark: SparkSession, tmp_path: Path, output: str
) -> None:
    store = ModelStore(SharedPath(spark, str(tmp_path / "models")))

    def after(*commands: tuple) -> tuple[list[tuple], list[tuple]]:
        rows = [(*command, awkward_rows.timestamp_at(0)) for command in commands]
        arrivals = write_stream_input(tmp_path / "log", "model_commands", rows)
        stream_model_registry(
            spark, None, output, arrivals=arrivals, models=str(store.folder)
        )
        return to_sorted_rows(
            store.headers().select("model_id", "args")
        ), to_sorted_rows(store.tree_lines())

    tree = f"0,{awkward_rows.STUMP}"
    whole = [
        (1, 1, "line", "linear_set", "1,2"),
        (2, 2, "m", "forest_add", tree),
        (4, 2, "m", "commit", None),
    ]
    assert after(*whole) == ([("line", "1.0,2.0"), ("m", None)], [("m", 0, tree)])
    assert after((3, 2, "m", "forest_add", "1,.,cut short")) == (
        [("line", "1.0,2.0")],
        [],
    )


def test_the_text_file_that_arrives_later_wins(
    spark: SparkSession, awkward_tables: str, tmp_path: Path, output: str
) -> None:
    files = write_text_files(
        tmp_path / "inbox", z=["1\t10\t2", "2\t10\t2", "1\t10\t3", "oops"]
    )
    assert to_sorted_rows(
        stream_rating_files(spark, awkward_tables, output, files=files)
    ) == [(10, 2, 1), (10, 3, 1)]
    write_text_files(tmp_path / "inbox", a=["1\t10\t2", "1\t4242\t2"])
    assert to_sorted_rows(
        stream_rating_files(spark, awkward_tables, output, files=files)
    ) == [(10, 2, 2)]
    refused = (
        Output(spark, output)
        .quarantined("delivered_ratings")
        .select("file_name", "reason")
    )
    assert to_sorted_rows(refused) == [("a", "unknown_movie"), ("z", "too_few_fields")]

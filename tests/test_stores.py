"""Tables and stores commit atomically and keep the latest version of each record."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelwood.files import SharedPath, short_lived_scratch, materialize
from reelwood.operators.models.tables import Models
from reelwood.plans.inputs import Inputs
from reelwood.runtime import run_concurrently
from reelwood.stores.models import ModelStore
from reelwood.stores.tables import (
    MAX_SEGMENTS,
    CommitLog,
    KeyedTable,
    Table,
    list_unreferenced_segments,
)
from tests import sessions
from tests.building import frame
from tests.comparison import assert_same_rows, to_sorted_rows


@pytest.fixture
def folder(spark: SparkSession, output: str) -> SharedPath:
    return SharedPath(spark, output)


def test_failed_write_preserves_existing_rows(
    spark: SparkSession, folder: SharedPath
) -> None:
    table = Table(folder)
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") == 99, F.raise_error("stop")).otherwise("id")
            )
        )
    assert to_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert len(list_unreferenced_segments(folder)) == 1


def test_readers_have_snapshot_isolation(
    spark: SparkSession, folder: SharedPath
) -> None:
    snapshot_df = Table(folder).replace(spark.range(2))
    Table(folder).replace(spark.range(5))
    assert (snapshot_df.count(), Table(folder).read().count()) == (2, 5)


def test_conflicting_commit_is_rejected(folder: SharedPath) -> None:
    log = CommitLog(folder)
    base_commit = log.add({}, value=1)
    log.add(base_commit, value=2)
    with pytest.raises(FileExistsError):
        log.add(base_commit, value=3)
    assert log.latest()["value"] == 2


def test_replayed_batch_is_appended_once(
    spark: SparkSession, folder: SharedPath
) -> None:
    for batch_id in (0, 1, 1, 0, 2):
        Table(folder).append(spark.range(batch_id, batch_id + 1), batch_id)
    assert to_sorted_rows(Table(folder).read()) == [(0,), (1,), (2,)]


def test_upsert_keeps_highest_sequence_and_sums_totals(
    spark: SparkSession, folder: SharedPath
) -> None:
    table = KeyedTable(folder, ["key"], order=["seq"], totals=["hits"])
    rng = random.Random(2)
    expected = {}
    for batch_id in range(MAX_SEGMENTS + 4):
        rows = [(key, rng.randrange(5), batch_id, 1) for key in rng.sample(range(8), 3)]
        table.upsert(frame(spark, rows, "key int, seq int, batch int, hits bigint"))
        for key, seq, _, _ in rows:
            *current_version, hits = expected.get(key, (-1, -1, 0))
            expected[key] = (*max(current_version, [seq, batch_id]), hits + 1)
    assert to_sorted_rows(table.read()) == sorted(
        (key, *row) for key, row in expected.items()
    )
    assert to_sorted_rows(
        table.read_matching(frame(spark, [(3,), (99,)], "key int"))
    ) == [(3, *expected[3])]
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) <= MAX_SEGMENTS
    )


@pytest.mark.parametrize(
    "layout", [{"partition_by": "name"}, {"cluster_by": ["name"]}], ids=str
)
def test_read_group_handles_arbitrary_key_values(
    spark: SparkSession, folder: SharedPath, layout: dict
) -> None:
    names = ["", "007", "7", "a/b=%c", "café", "x" * 400]
    df = frame(
        spark,
        [(name, index) for index, name in enumerate(names)],
        "name string, no int",
    )
    assert_same_rows(Table(folder).replace(df, **layout), df)
    for index, name in enumerate(names):
        assert to_sorted_rows(Table(folder).read_group(name)) == [(name, index)]


def test_republish_replaces_entire_model(
    spark: SparkSession, folder: SharedPath, awkward_tables: str
) -> None:
    store = ModelStore(folder)
    fitted_models = Inputs(spark, awkward_tables).models()
    store.publish(fitted_models)
    assert_same_rows(
        store.models().catalog.drop("categories"),
        fitted_models.catalog.drop("categories"),
    )
    assert_same_rows(store.models().levels(), fitted_models.levels())

    tree_limits_df = frame(
        spark, [("movie-10", "movie-10", 1)], "model_id string, name string, trees int"
    )
    store.publish(fitted_models.first_trees(tree_limits_df))
    store.publish(
        Models.single(
            spark, model_id="a/b c", kind="linear", width=1, coefficients=[2.0]
        )
    )
    tree_counts = dict(store.tree_lines().groupBy("model_id").count().collect())
    assert tree_counts == {"movie-10": 1, "movie-3": 1, "movie-500": 1, "": 2}
    assert store.models().catalog.count() == fitted_models.catalog.count()


def test_materialize_writes_to_shared_checkpoint_dir(
    spark: SparkSession, tmp_path: Path
) -> None:
    session = sessions.with_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(session.range(5)).inputFiles()
    )


def test_scratch_context_deletes_only_dirs_created_inside_it(
    spark: SparkSession,
) -> None:
    before_df = materialize(spark.range(1))
    with short_lived_scratch():
        scoped_dfs = [
            materialize(before_df),
            *run_concurrently(spark, lambda: materialize(before_df)),
        ]
    after_df = materialize(before_df)
    files_exist = [
        SharedPath(spark, df.inputFiles()[0]).exists()
        for df in (before_df, *scoped_dfs, after_df)
    ]
    assert files_exist == [True, False, False, True]

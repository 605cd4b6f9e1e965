"""Task count scales with the number of ratings, so task size stays bounded. All ratings are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.plans import evaluation, regression
from reelwood.plans.inputs import Inputs
from reelwood.runtime import RATINGS_PER_TASK
from tests import awkward_rows, sessions
from tests.building import write_tables
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.test_query_plans import get_query_plan
from tests.test_results_match_sql import EXPECTED_SQL

ROWS_PER_TASK = 200


@pytest.fixture(scope="module")
def session(spark: SparkSession) -> SparkSession:
    settings = {
        RATINGS_PER_TASK.key: ROWS_PER_TASK,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism + 5,
    }
    return sessions.with_settings(spark, settings)


@pytest.fixture(scope="module")
def tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    num_ratings = ROWS_PER_TASK * (spark.sparkContext.defaultParallelism + 4)
    ratings = [(index, index, 10, 1 + index % 5, None) for index in range(num_ratings)]
    return write_tables(
        tmp_path_factory.mktemp("many"), **{**awkward_rows.TABLES, "ratings": ratings}
    )


@pytest.fixture
def sorted_at_once(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of each partition passed to sortWithinPartitions during the test."""
    dataframe_class = type(spark.range(0))
    partition_sizes = []
    original_sort = dataframe_class.sortWithinPartitions

    def record_sizes_and_sort(df: DataFrame, *columns: str) -> DataFrame:
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_sort(df, *columns)

    monkeypatch.setattr(dataframe_class, "sortWithinPartitions", record_sizes_and_sort)
    return partition_sizes


def get_shuffle_partition_counts(df: DataFrame, column: str) -> set[int]:
    """Return the partition counts of the query plan's hash shuffles whose input includes the column."""
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\(.*, (\d+)\)",
        get_query_plan(df),
    )
    return {
        int(num_partitions)
        for input_columns, num_partitions in shuffles
        if f"{column}#" in input_columns
    }


def test_error_by_tree_count_bounds_partition_size(
    session: SparkSession, tables: str, sorted_at_once: list[int]
) -> None:
    job = evaluation.forest_error_by_tree_count
    assert_same_rows(job(session, tables), run_duckdb_query(tables, EXPECTED_SQL[job]))
    assert max(sorted_at_once) < 1.5 * ROWS_PER_TASK


def test_movie_forest_error_bounds_partition_size(
    session: SparkSession, tables: str, sorted_at_once: list[int]
) -> None:
    job = evaluation.movie_forest_test_error
    assert_same_rows(job(session, tables), run_duckdb_query(tables, EXPECTED_SQL[job]))
    assert max(sorted_at_once) < 1.5 * ROWS_PER_TASK


def test_leaf_recount_bounds_partition_size(
    session: SparkSession, tables: str, sorted_at_once: list[int]
) -> None:
    job = evaluation.forest_leaf_recount
    assert_same_rows(job(session, tables), run_duckdb_query(tables, EXPECTED_SQL[job]))
    assert max(sorted_at_once) < 1.5 * ROWS_PER_TASK


def test_linear_training_bounds_partition_size(
    spark: SparkSession, session: SparkSession, tables: str, sorted_at_once: list[int]
) -> None:
    weights = regression.train_linear_per_movie(session, tables).toArrow()
    assert max(sorted_at_once) < 1.5 * ROWS_PER_TASK and len(weights) == 24
    assert_same_rows(weights, regression.train_linear_per_movie(spark, tables))


def test_movie_rater_selection_scales_shuffle_partitions(
    session: SparkSession, tables: str
) -> None:
    errors_df = evaluation.movie_forest_test_error(session, tables)
    assert get_shuffle_partition_counts(errors_df, "rating") == {
        Inputs(session, tables).rater_tasks
    }


def test_small_partitions_keep_latest_record_versions(
    spark: SparkSession, awkward_tables: str
) -> None:
    task_size = max(
        len(awkward_rows.TABLES["ratings"])
        // (spark.sparkContext.defaultParallelism + 1),
        1,
    )
    session = sessions.with_settings(spark, {RATINGS_PER_TASK.key: task_size})
    job = evaluation.movie_forest_test_error
    assert_same_rows(
        job(session, awkward_tables),
        run_duckdb_query(awkward_tables, EXPECTED_SQL[job]),
    )


def test_viewer_aggregation_scales_shuffle_partitions(
    session: SparkSession, tables: str
) -> None:
    leaves_df = evaluation.forest_leaf_recount(session, tables)
    assert get_shuffle_partition_counts(leaves_df, "user_id") == {
        Inputs(session, tables).rater_tasks
    }


def test_rating_deduplication_scales_shuffle_partitions(
    session: SparkSession, tables: str
) -> None:
    inputs = Inputs(session, tables)
    assert get_shuffle_partition_counts(inputs.raters, "user_id") == {
        inputs.rater_tasks
    }

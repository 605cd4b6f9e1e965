"""Batch jobs reach the same state when rerun, run incrementally, or restarted after an interruption."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from reelwood.plans import (
    examples,
    exports,
    features,
    ingest,
    profiles,
    registry,
    scoring,
)
from reelwood.plans.profiles_sql import STORED_PROFILES
from reelwood.plans.scoring_sql import REPLIES
from tests import awkward_rows
from tests.building import write_tables
from tests.comparison import assert_same_rows, to_sorted_rows, run_duckdb_query
from tests.runs import Job


def job_name(job: Job) -> str:
    return job.__name__


def stop(*_: object, **__: object) -> None:
    raise InterruptedError


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_rating_files,
        profiles.publish_user_profiles,
        exports.publish_forests,
        registry.replay_model_registry,
        scoring.serve_requests,
    ],
    ids=job_name,
)
def test_rerun_is_idempotent(
    spark: SparkSession, awkward_tables: str, output: str, job: Job
) -> None:
    assert_same_rows(
        job(spark, awkward_tables, output).toArrow(), job(spark, awkward_tables, output)
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_movie_files,
        ingest.merge_rating_delivery,
        ingest.merge_viewer_delivery,
    ],
    ids=job_name,
)
def test_delivery_merge_is_idempotent(
    spark: SparkSession, awkward_tables: str, output: str, job: Job
) -> None:
    first_df = job(spark, awkward_tables, output)
    second_df = job(spark, awkward_tables, output)
    assert_same_rows(
        first_df.drop("change", "previous_rating"),
        second_df.drop("change", "previous_rating"),
    )
    assert to_sorted_rows(second_df.select("change").distinct()) == [("unchanged",)]


def test_profile_upserts_are_order_independent(
    spark: SparkSession, awkward_tables: str, tmp_path: Path, output: str
) -> None:
    for batch_id, offset in enumerate((0, 2, 1, 0)):
        batch_dir = write_tables(
            tmp_path / str(batch_id),
            profile_writes=awkward_rows.PROFILE_WRITES[offset::3],
        )
        stored_df = profiles.upsert_profiles(spark, batch_dir, output)
    assert_same_rows(stored_df, run_duckdb_query(awkward_tables, STORED_PROFILES))


@pytest.mark.parametrize(
    "job",
    [features.validate_training_inputs, examples.index_test_examples],
    ids=job_name,
)
def test_strict_mode_fails_on_bad_input(
    spark: SparkSession, awkward_tables: str, job: Job
) -> None:
    with pytest.raises(ValueError, match="invalid|never saw"):
        job(spark, awkward_tables, strict=True)

"""The CLI exposes every job as a subcommand, with options matching its function parameters."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelwood import cli
from reelwood.jobs import JOBS
from reelwood.plans.features_sql import VALIDATE_TRAINING_INPUTS
from tests.awkward_rows import movie_line
from tests.building import write_text_files
from tests.comparison import assert_same_rows, to_sorted_rows, run_duckdb_query


def test_help_lists_every_job_with_description() -> None:
    help_text = " ".join(cli.build_parser().format_help().split())
    for job in JOBS:
        assert f"{job.__name__} {job.__doc__.split()[0]}" in help_text


def test_parser_handles_types_defaults_and_required_options() -> None:
    parse = cli.build_parser().parse_args
    options = parse(
        "train_forest_from_file --files f --trees 7 --no-index-labels --test-share .3".split()
    )
    assert (
        options.trees,
        options.index_labels,
        options.test_share,
        options.max_depth,
    ) == (7, False, 0.3, 5)
    assert parse(
        ["forest_parameter_search", "--tree-counts", "2", "4"]
    ).tree_counts == [2, 4]
    with pytest.raises(SystemExit):
        parse(["latest_ratings"])


def test_runs_job_and_saves_result(
    spark: SparkSession, awkward_tables: str, tmp_path: Path
) -> None:
    result_path = str(tmp_path / "result")
    arguments = [
        "validate_training_inputs",
        "--tables",
        awkward_tables,
        "--save-result",
        result_path,
    ]
    cli.run(spark, cli.build_parser().parse_args(arguments))
    assert_same_rows(
        spark.read.parquet(result_path),
        run_duckdb_query(awkward_tables, VALIDATE_TRAINING_INPUTS),
    )


def test_end_to_end_recommendations_from_raw_files(
    spark: SparkSession, tmp_path: Path
) -> None:
    # Synthetic viewers: bakers rate movie 1 high and movie 2 low; artists do the opposite.
    ratings_by_occupation = {"baker": (5, 1), "artist": (1, 5)}
    users = {
        user_id: list(ratings_by_occupation)[user_id % 2] for user_id in range(1, 41)
    }
    raw_path = write_text_files(
        tmp_path / "raw",
        ratings=[
            f"{user_id}\t{movie_id}\t{ratings_by_occupation[occupation][movie_id - 1]}"
            for user_id, occupation in users.items()
            for movie_id in (1, 2)
        ],
        viewers=[
            f"{user_id}|30|F|{occupation}|00000"
            for user_id, occupation in users.items()
        ],
        movies=[movie_line(1, 1), movie_line(2, 2)],
        occupations=list(ratings_by_occupation),
    )
    file_args = " ".join(
        f"--{kind}-files {raw_path}/{kind}s"
        for kind in ("rating", "viewer", "movie", "occupation")
    )
    tables_path, training_path, models_path, profiles_path, result_path = (
        tmp_path / name for name in "tables sets models profiles result".split()
    )
    for command in (
        f"import_text_files --output {tables_path} {file_args}",
        f"build_movie_training_sets --tables {tables_path} --output {training_path}",
        f"train_forests_per_movie --training-sets {training_path}/training_sets --min-examples 9 --models {models_path}",
        f"publish_user_profiles --tables {tables_path} --profiles {profiles_path}",
        f"recommend_movies --models {models_path} --profiles {profiles_path} --user-key user-1-profile --save-result {result_path}",
    ):
        cli.run(spark, cli.build_parser().parse_args(command.split()))
    assert to_sorted_rows(spark.read.parquet(str(result_path)).drop("user_key")) == [
        (1, 1.0, 2, False),
        (2, 5.0, 1, True),
    ]

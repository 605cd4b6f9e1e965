"""Streaming job that scores labelled examples with a saved forest model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.functions.vectors import VECTOR_COLUMNS
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.operators.training.forest import (
    THOROUGH_FOREST,
    ForestParams,
    TrainedForest,
)
from reelwood.plans.datasets import (
    QUARANTINE_COLUMNS,
    TEST_DATASET,
    TRAINING_DATASET,
    load_dataset,
)
from reelwood.plans.training_runs import with_served_label
from reelwood.runtime import run_concurrently
from reelwood.sources.examples import parse_lines, drop_skipped_lines
from reelwood.sources.tables import Tables
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output
from reelwood.stores.tables import CommitLog
from reelwood.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_current_state,
    run_stream,
)


def _load_or_train_forest(
    inputs: Tables,
    out: Output,
    store: ModelStore,
    files: str | None,
    params: ForestParams,
) -> TrainedForest | None:
    """Load the forest, training, saving and publishing it on the first run; return None without training data."""
    model_dir = out.folder / "trained"
    commit_log = CommitLog(model_dir / "_commits")
    if not commit_log.latest():
        training_set = load_dataset(inputs, out, TRAINING_DATASET, files)
        if not training_set.count:
            return None
        forest = TrainedForest.fit(training_set.examples, training_set.width, params)
        pipeline_path = model_dir.new_child("pipeline")
        run_concurrently(
            out.spark,
            lambda: forest.pipeline.save(str(pipeline_path)),
            lambda: store.publish(forest.export(out.spark, "forest")),
        )
        commit_log.add({}, pipeline=pipeline_path.name)
    return TrainedForest.load(str(model_dir / commit_log.latest()["pipeline"]))


def stream_trained_model_scores(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    arrivals: str | None = None,
    params: ForestParams = THOROUGH_FOREST,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming test examples with both the reloaded forest and its published copy.

    The first run trains and saves the forest; later runs only load it. Lines that are malformed or exceed
    the model's feature count are quarantined. Returns all examples scored so far with both predictions.
    """
    out = Output(spark, output)
    store = ModelStore(out.folder / "models")
    predictions_table = out.table("predictions")
    forest = _load_or_train_forest(Tables(spark, tables), out, store, files, params)
    if forest:
        scorer = ForestScorer(store.models())

        def score_batch(parsed_df: DataFrame, batch_id: int) -> None:
            examples_df = parsed_df.where(F.isnull("reason")).select(
                "line_id", "label", *VECTOR_COLUMNS
            )
            run_concurrently(
                spark,
                lambda: predictions_table.append(
                    with_served_label(forest.predict(examples_df), scorer), batch_id
                ),
                lambda: out.quarantine(
                    TEST_DATASET, parsed_df.select(*QUARANTINE_COLUMNS), batch_id
                ),
            )

        source = Tables(spark, tables, example_lines=arrivals)
        lines_df = source.stream_for_parsing(
            "example_lines", pace.source_options(spark)
        )
        lines_df = lines_df.where(
            (F.col("dataset") == TEST_DATASET) & (F.col("text_format") == "libsvm")
        )
        run_stream(
            drop_skipped_lines(parse_lines(lines_df, "libsvm", forest.width)),
            out,
            pace,
            score_batch,
        )
    return read_current_state(
        predictions_table,
        "line_id bigint, label double, predicted_label double, served_label double",
    )

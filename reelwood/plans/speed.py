"""Benchmark job comparing the scoring speed of published models and the original fitted models."""

from __future__ import annotations

import time
from statistics import median
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.functions.numbers import differs_beyond_tolerance
from reelwood.functions.vectors import VECTOR_COLUMNS
from reelwood.operators.scoring import kmeans, linear
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.operators.training.forest import THOROUGH_FOREST, TrainedForest
from reelwood.operators.training.kmeans import TrainedKMeans
from reelwood.operators.training.regression import TrainedLinear
from reelwood.plans.datasets import (
    DIMENSION,
    REGRESSION_DATASET,
    TRAINING_DATASET,
    load_dataset,
    load_points,
)
from reelwood.plans.inputs import Inputs
from reelwood.runtime import create_local_df, run_concurrently
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output

REPEATS = 5

_TIMINGS_SCHEMA = "kind string, rows bigint, diffs bigint, exported_ms_per_row double, trained_ms_per_row double, ratio double"

# (line_id, prediction) for the same rows, scored by the published model and by the fitted model.
BenchmarkPair = tuple[DataFrame, DataFrame]


def _build_forest_benchmark(
    inputs: Inputs, out: Output, store: ModelStore
) -> BenchmarkPair | None:
    dataset = load_dataset(inputs, out, TRAINING_DATASET, None)
    if not dataset.count:
        return None
    model = TrainedForest.fit(dataset.examples, dataset.width, THOROUGH_FOREST)
    features_df = dataset.examples.select("line_id", *VECTOR_COLUMNS)
    scorer = ForestScorer(store.publish(model.export(out.spark, "forest")))
    vectors_df = materialize(model.vectorized(features_df).select("line_id", "vector"))
    return scorer.score(features_df, ["predicted_label"], on=None), model.predict(
        vectors_df
    ).drop("vector")


def _build_linear_benchmark(
    inputs: Inputs, out: Output, store: ModelStore
) -> BenchmarkPair | None:
    dataset = load_dataset(inputs, out, REGRESSION_DATASET, None)
    if not dataset.count:
        return None
    model = TrainedLinear.fit(dataset.examples, dataset.width)
    exported_df = linear.predict_with_model(
        dataset.examples, store.publish(model.export(out.spark, "linear")), "linear"
    )
    trained_df = model.predict(
        materialize(model.vectorized(dataset.examples).select("line_id", "vector"))
    )
    return exported_df.select("line_id", "prediction"), trained_df.select(
        "line_id", "trained_prediction"
    )


def _build_kmeans_benchmark(
    inputs: Inputs, out: Output, store: ModelStore
) -> BenchmarkPair | None:
    points_df = load_points(inputs, out)
    if points_df.isEmpty():
        return None
    model = TrainedKMeans.fit(points_df)
    exported_df = kmeans.assign(
        points_df,
        store.publish(model.export(out.spark, "kmeans")),
        DIMENSION,
        tolerance=0.0,
    )
    return exported_df.select("line_id", "center_no"), model.assign(points_df).select(
        "line_id", "trained_center_no"
    )


def _measure_runtime_ms(predictions_df: DataFrame) -> float:
    """Time the computation of all predictions; the noop sink forces evaluation and discards the rows."""
    start_time = time.perf_counter()
    predictions_df.write.format("noop").mode("append").save()
    return (time.perf_counter() - start_time) * 1000


def _run_benchmark(
    kind: str, exported_df: DataFrame, trained_df: DataFrame
) -> dict[str, Any]:
    """Count prediction mismatches, then time both scorers. The comparison also serves as a warm-up."""
    joined_df = exported_df.toDF("line_id", "exported").join(
        trained_df.toDF("line_id", "trained"), "line_id"
    )
    row_count, diff_count = joined_df.agg(
        F.count("*"),
        F.count_if(differs_beyond_tolerance(F.col("exported"), F.col("trained"))),
    ).collect()[0]
    timings = [
        (_measure_runtime_ms(exported_df), _measure_runtime_ms(trained_df))
        for _ in range(REPEATS)
    ]
    exported_ms, trained_ms = map(median, zip(*timings))
    return {
        "kind": kind,
        "rows": row_count,
        "diffs": diff_count,
        "exported_ms_per_row": exported_ms / row_count,
        "trained_ms_per_row": trained_ms / row_count,
        "ratio": trained_ms / exported_ms,
    }


def scorer_speed_comparison(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Benchmark published and fitted models on the same rows; a ratio above 1 means the published model is faster.

    Trains and publishes a forest, a linear model and a k-means model. Each scorer reads materialized
    rows in its own input format. Returns, per model kind, the row count, the number of mismatched
    predictions, and each scorer's median time per row over five runs.
    """
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    store = ModelStore(out.folder / "models")
    benchmarks = run_concurrently(
        spark,
        lambda: _build_forest_benchmark(inputs, out, store),
        lambda: _build_linear_benchmark(inputs, out, store),
        lambda: _build_kmeans_benchmark(inputs, out, store),
    )
    timings = [
        _run_benchmark(kind, *benchmark)
        for kind, benchmark in zip(("forest", "linear", "kmeans"), benchmarks)
        if benchmark
    ]
    return out.write("scorer_timings", create_local_df(spark, timings, _TIMINGS_SCHEMA))

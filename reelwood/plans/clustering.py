"""Jobs that fit, publish and apply k-means models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.functions.columns import first_rejection_reason, flag_rejected_rows
from reelwood.functions.text_forms import all_finite
from reelwood.operators.scoring import kmeans
from reelwood.operators.training.kmeans import DEFAULT_K, MAX_ITERATIONS, TrainedKMeans
from reelwood.plans.datasets import DIMENSION, load_points
from reelwood.plans.inputs import Inputs
from reelwood.runtime import create_local_df, run_concurrently
from reelwood.sources.examples import read_points, get_valid_points
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output

_CLUSTER_STATS_SCHEMA = "dimension int, center_no int, center array<double>, points bigint, cost double, mismatches bigint, rounds int"


def _coordinates(vector_col: str, dimension: int) -> list[Column]:
    """Split a vector into columns x, y and z, or x1, x2, ... if it has more than three dimensions."""
    axes = (
        "xyz"[:dimension]
        if dimension <= 3
        else [f"x{axis + 1}" for axis in range(dimension)]
    )
    return [
        F.col(vector_col)[position].alias(axis) for position, axis in enumerate(axes)
    ]


def kmeans_assign(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    dimension: int = DIMENSION,
    models: str | None = None,
) -> DataFrame:
    """Assign every point to its nearest center in each stored k-means model.

    Lines that do not parse as ``dimension`` numbers are quarantined, and models of other widths are skipped.
    Returns the center and squared distance for each point and model. Ties go to the first center.
    """
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    points = load_points(inputs, out, files, dimension)
    return out.write(
        "assignments", kmeans.assign(points, inputs.flat_models(models), dimension)
    )


def kmeans_cluster_report(
    spark: SparkSession,
    tables: str | None = None,
    *,
    files: str | None = None,
    dimension: int = DIMENSION,
    models: str | None = None,
) -> DataFrame:
    """Report the size, cost and mean of every cluster of the stored k-means models.

    The mean is where one more iteration would move the center, so it shows how far the current data has
    drifted. An empty cluster reports its center as the mean.
    """
    inputs = Inputs(spark, tables)
    points = get_valid_points(read_points(inputs, dimension, files, read_once=True))
    report = kmeans.compute_cluster_stats(points, inputs.flat_models(models), dimension)
    return report.select(
        "model_id", "center_no", "points", "cost", *_coordinates("mean", dimension)
    )


def kmeans_refine_centers(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    dimension: int = DIMENSION,
    models: str | None = None,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Warm-start k-means on the current points from each stored model's centers, and publish the result.

    Center numbers are preserved, so earlier assignments stay comparable. Returns every new center with
    its point count and cost.
    """
    inputs = Inputs(spark, tables)
    points = get_valid_points(read_points(inputs, dimension, files))
    refined = materialize(
        kmeans.compute_cluster_stats(
            points, inputs.flat_models(models), dimension, iterations
        )
    )
    ModelStore(Output(spark, output).location("models", models)).publish(
        kmeans.centers_to_models(refined)
    )
    return refined.select(
        "model_id", "center_no", *_coordinates("center", dimension), "points", "cost"
    )


def _train_and_evaluate(
    points: DataFrame, store: ModelStore, name: str, k: int, iterations: int
) -> DataFrame:
    """Cluster points of equal dimension, publish the centers, and compute cluster stats for the published model."""
    if points.isEmpty():
        return create_local_df(points.sparkSession, [], _CLUSTER_STATS_SCHEMA)
    trained = TrainedKMeans.fit(points, k, iterations)
    published = store.publish(trained.export(points.sparkSession, name))
    cluster_stats = (
        kmeans.assign(
            trained.assign(points), published, trained.dimension, tolerance=0.0
        )
        .groupBy("center_no")
        .agg(
            F.count("*").alias("points"),
            F.sum("squared_distance").alias("cost"),
            F.count_if(F.col("center_no") != F.col("trained_center_no")).alias(
                "mismatches"
            ),
        )
    )
    clusters = (
        kmeans.explode_centers(published)
        .drop("model_id")
        .join(cluster_stats, "center_no", "left")
        .fillna(0)
    )
    return clusters.select(
        F.lit(trained.dimension).alias("dimension"),
        "*",
        F.lit(trained.iterations).alias("rounds"),
    )


def train_kmeans_and_publish(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    dimension: int = DIMENSION,
    models: str | None = None,
    name: str = "kmeans",
    k: int = DEFAULT_K,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster a file of points, publish the centers, and validate the published model against the fitted one.

    Returns every center with its point count, cost and mismatches: the number of points that the
    published and fitted models assign to different clusters.
    """
    out = Output(spark, output)
    points = load_points(Inputs(spark, tables), out, files, dimension)
    clusters = _train_and_evaluate(
        points, ModelStore(out.location("models", models)), name, k, iterations
    )
    columns = [
        "center_no",
        *_coordinates("center", dimension),
        "points",
        "cost",
        "mismatches",
    ]
    return out.write("clusters", clusters.select(columns))


def train_kmeans_any_dimension(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    models: str | None = None,
    name: str = "kmeans",
    k: int = DEFAULT_K,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster a file of mixed-dimension points, and publish one ``<name>-<dimension>d`` model per dimension.

    Only malformed lines are quarantined. Returns every center as train_kmeans_and_publish does, with
    its dimension and the number of iterations run.
    """
    out = Output(spark, output)
    points = load_points(Inputs(spark, tables), out, files, None)
    store = ModelStore(out.location("models", models))
    # Safe to collect: n distinct dimensions require at least n^2/2 numbers in the input, so n is small.
    dimensions = [row[0] for row in points.select(F.size("point")).distinct().collect()]
    training_tasks = [
        partial(
            _train_and_evaluate,
            points.where(F.size("point") == size),
            store,
            f"{name}-{size}d",
            k,
            iterations,
        )
        for size in dimensions
    ]
    return out.write(
        "clusters",
        reduce(
            DataFrame.union,
            run_concurrently(spark, *training_tasks),
            create_local_df(spark, [], _CLUSTER_STATS_SCHEMA),
        ),
    )


def _train_and_assign(
    points: DataFrame,
    id_col: str,
    store: ModelStore,
    name: str,
    k: int,
    iterations: int,
) -> DataFrame:
    """Cluster points, publish the centers, and assign every point using the published model."""
    if points.isEmpty():
        return points.select(id_col, F.lit(0).alias("center_no"))
    trained = TrainedKMeans.fit(points, k, iterations)
    published = store.publish(trained.export(points.sparkSession, name))
    return kmeans.assign(points, published, trained.dimension, tolerance=0.0).select(
        id_col, "center_no"
    )


def kmeans_taste_segments(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    models: str | None = None,
    name: str = "taste-segments",
    k: int = DEFAULT_K,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster all raters into segments by their genre averages, and publish the centers.

    Returns every rater with the segment assigned by the published model.
    """
    out = Output(spark, output)
    points = materialize(
        Inputs(spark, tables).tastes.select(
            "user_id", F.col("genre_averages").alias("point")
        )
    )
    segments = _train_and_assign(
        points,
        "user_id",
        ModelStore(out.location("models", models)),
        name,
        k,
        iterations,
    )
    return out.write("segments", segments.withColumnRenamed("center_no", "segment"))


def kmeans_embeddings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    models: str | None = None,
    name: str = "embedding-clusters",
    k: int = DEFAULT_K,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster the dense embedding vectors that have the most common length, and publish the centers.

    Vectors that are empty, non-finite or of a different length are quarantined. Returns each
    valid vector with its nearest published center.
    """
    out = Output(spark, output)
    point = F.col("point")
    length = F.array_size("point")
    reason = first_rejection_reason(
        empty=F.coalesce(length, F.lit(0)) == 0,
        not_finite=~all_finite(point) | F.exists(point, F.isnull),
    )
    vectors = (
        Inputs(spark, tables)
        .read("embeddings")
        .selectExpr("vec_id", "CAST(embedding AS array<double>) AS point")
    )
    validated = vectors.withColumn("reason", reason)
    dimension = (
        validated.where(F.isnull("reason"))
        .agg(F.mode(length, deterministic=True))
        .collect()[0][0]
    )
    validated = flag_rejected_rows(validated, other_length=length != dimension)
    out.quarantine("embeddings", validated)
    points = validated.where(F.isnull("reason")).drop("reason")
    return _train_and_assign(
        points,
        "vec_id",
        ModelStore(out.location("models", models)),
        name,
        k,
        iterations,
    )

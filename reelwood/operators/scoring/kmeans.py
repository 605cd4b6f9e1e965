"""Assign points to k-means clusters and update the cluster centers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.functions.vectors import TIE_TOLERANCE
from reelwood.operators.batches import as_lists, as_matrix
from reelwood.operators.models.model_set import Columns, ModelSet
from reelwood.operators.models.tables import Models
from reelwood.operators.sizes import fits_in_broadcast
from reelwood.schemas import extend_schema


def explode_centers(models: Models) -> DataFrame:
    """Explode the k-means models into one (model_id, center_no, center) row per center."""
    return models.of_kind("kmeans").catalog.select(
        "model_id", F.posexplode("centers").alias("center_no", "center")
    )


def centers_to_models(centers: DataFrame) -> Models:
    """Aggregate center rows into k-means models; the inverse of :func:`explode_centers`."""
    sorted_centers = F.sort_array(F.collect_list(F.struct("center_no", "center")))[
        "center"
    ]
    catalog = centers.groupBy("model_id").agg(
        sorted_centers.alias("centers"), F.max(F.size("center")).alias("width")
    )
    return Models.flat(catalog.withColumn("kind", F.lit("kmeans")))


class _Centers:
    """One model's cluster centers, loaded in a task."""

    def __init__(self, parts: pa.Table) -> None:
        self.model_id = parts["model_id"][0]
        self._coordinates = as_matrix(parts.sort_by("center_no")["center"])
        self.cells_per_row = sum(self._coordinates.shape)

    def nearest(
        self, points: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest center and squared distance; ties within ``tolerance`` use the lowest index."""
        axes = zip(np.ascontiguousarray(points.T), self._coordinates.T)
        distances = sum(
            (point_coords - center_coords[:, None]) ** 2
            for point_coords, center_coords in axes
        )
        center_nos = (distances <= distances.min(axis=0) + tolerance).argmax(axis=0)
        return center_nos, distances[center_nos, np.arange(len(points))]

    def totals(self, batch: pa.RecordBatch) -> Columns:
        """Return each cluster's point count, cost and coordinate sums for the batch."""
        points = as_matrix(batch["point"])
        k = len(self._coordinates)
        center_nos, distances = self.nearest(points, TIE_TOLERANCE)
        return {
            "model_id": pa.repeat(self.model_id, k),
            "center_no": np.arange(k),
            "points": np.bincount(center_nos, minlength=k),
            "cost": np.bincount(center_nos, distances, k),
            "sums": as_lists(
                np.stack(
                    [np.bincount(center_nos, coords, k) for coords in points.T], axis=1
                )
            ),
        }


def _build_center_model_set(models: Models, dimension: int) -> ModelSet:
    centers = explode_centers(models.where(F.col("width") == dimension))
    return ModelSet(centers, _Centers, known_to_fit=fits_in_broadcast(centers))


def assign(
    points: DataFrame, models: Models, dimension: int, tolerance: float = TIE_TOLERANCE
) -> DataFrame:
    """Replace each ``point`` with its nearest center_no and squared_distance for every model of that dimension."""
    passthrough_schema = points.drop("point").schema
    schema = extend_schema(
        passthrough_schema, "model_id string, center_no int, squared_distance double"
    )

    def evaluate(centers: _Centers, batch: pa.RecordBatch) -> Columns:
        center_nos, distances = centers.nearest(as_matrix(batch["point"]), tolerance)
        return {
            **{name: batch[name] for name in passthrough_schema.names},
            "model_id": pa.repeat(centers.model_id, len(batch)),
            "center_no": center_nos,
            "squared_distance": distances,
        }

    return _build_center_model_set(models, dimension).apply(
        points, evaluate, schema, on=None
    )


def _aggregate_clusters(
    points: DataFrame, centers: ModelSet, dimension: int
) -> DataFrame:
    """Compute cluster statistics for all models in one pass, shuffling only per-center partial aggregates."""
    schema = (
        "model_id string, center_no int, points bigint, cost double, sums array<double>"
    )
    partial_aggs = centers.apply(points, _Centers.totals, schema, on=None)
    mean_sql = ", ".join(
        f"try_divide(sum(sums[{axis}]), sum(points))" for axis in range(dimension)
    )
    return (
        partial_aggs.unionByName(centers.parts, allowMissingColumns=True)
        .groupBy("model_id", "center_no")
        .agg(
            F.expr("coalesce(sum(points), 0) AS points"),
            F.expr("coalesce(sum(cost), 0) AS cost"),
            F.expr("max(center) AS center"),
            F.expr(f"if(sum(points) > 0, array({mean_sql}), max(center)) AS mean"),
        )
    )


def compute_cluster_stats(
    points: DataFrame, models: Models, dimension: int, iterations: int = 0
) -> DataFrame:
    """Return each cluster's point count, cost, center and mean for the models of the given dimension.

    First runs up to ``iterations`` steps of Lloyd's algorithm, updating every center to the mean of its
    points and stopping early on convergence. An empty cluster keeps its center and reports it as its mean.
    """
    centers = _build_center_model_set(models, dimension)
    for _ in range(iterations):
        stats = _aggregate_clusters(points, centers, dimension)
        centers = centers.updated(
            stats.selectExpr(
                "model_id", "center_no", "mean AS center", "mean != center AS moved"
            )
        )
        if not centers.any("moved"):
            break
    return _aggregate_clusters(points, centers, dimension)

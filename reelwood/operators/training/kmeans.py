"""Fitting k-means with Spark ML."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.functions.columns import SEED
from reelwood.operators.models.spark_ml import export_model
from reelwood.operators.models.tables import Models

DEFAULT_K = 4
MAX_ITERATIONS = 20


@dataclass(frozen=True)
class TrainedKMeans:
    """A fitted Spark ML k-means model."""

    model: KMeansModel

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        k: int = DEFAULT_K,
        iterations: int = MAX_ITERATIONS,
        seed: int = SEED,
    ) -> TrainedKMeans:
        """Cluster the ``point`` column; with fewer than k distinct points, each gets its own center."""
        # Adding zero normalises -0.0 to 0.0; initialisation would otherwise treat them as distinct points.
        vectors = points.select(
            array_to_vector(F.transform("point", lambda value: value + 0.0)).alias(
                "features"
            )
        )
        # The block solver fails when initialisation finds fewer than k centers.
        estimator = KMeans(
            k=k,
            maxIter=iterations,
            seed=seed,
            solver="row",
            predictionCol="trained_center_no",
        )
        model = estimator.fit(vectors)
        if len(model.clusterCenters()) < k:
            # A few extreme outliers can exhaust the two default initialisation steps; k steps find k centers.
            model = estimator.setInitSteps(k + 1).fit(vectors)
        return cls(model)

    @property
    def dimension(self) -> int:
        return len(self.model.clusterCenters()[0])

    @property
    def iterations(self) -> int:
        return self.model.summary.numIter

    def export(self, spark: SparkSession, model_id: str) -> Models:
        return export_model(spark, self.model, model_id)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``trained_center_no``, the cluster predicted by the Spark ML model."""
        return self.model.transform(
            points.withColumn("features", array_to_vector("point"))
        ).drop("features")

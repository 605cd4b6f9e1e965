"""Elastic-net linear regression: one model with Spark ML, or one per movie in a single pass.

Both minimise half the mean squared error plus ``reg_param * l1_ratio * sum(|u|)`` plus
``reg_param * (1 - l1_ratio) / 2s * sum(u^2)``, where u is a weight times its feature's standard
deviation and s is the label's standard deviation. The intercept is not penalised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.functions.vectors import VECTOR_COLUMNS, explode_entries, to_ml_vector
from reelwood.operators.batches import as_lists, as_matrix, group_consecutive
from reelwood.operators.models.spark_ml import export_model
from reelwood.operators.models.tables import Models

REG_PARAM = 0.3
L1_RATIO = 0.8
MAX_ITERATIONS = 10
# Coordinate descent stops once no standardised weight changes by more than this fraction of s.
CONVERGENCE_TOLERANCE = 1e-10

_MOMENTS_SCHEMA = (
    "movie_id bigint, examples bigint, means array<double>, scatter array<double>"
)
_COEFFICIENTS_SCHEMA = "movie_id bigint, intercept double, coefficients array<double>"


def _min_feature_values(examples: DataFrame, count: int) -> dict[int, float]:
    """Collect the minimum of each feature set in all ``count`` examples; the result is no larger than one example."""
    features = (
        examples.select(explode_entries())
        .groupBy("feature_id")
        .agg(F.min("value"), F.count("*").alias("examples"))
    )
    return dict(features.where(F.col("examples") == count).drop("examples").collect())


def _with_vector(
    examples: DataFrame, width: int, offsets: dict[int, float]
) -> DataFrame:
    offset_map = F.str_to_map(
        F.lit(
            ",".join(f"{id_}:{offset!r}" for id_, offset in {0: 0.0, **offsets}.items())
        )
    )
    offset_map = offset_map.cast("map<bigint, double>")
    values = F.zip_with(
        *VECTOR_COLUMNS,
        lambda id_, value: value - F.coalesce(offset_map[id_], F.lit(0.0)),
    )
    return examples.withColumn(
        "vector", to_ml_vector(F.col("feature_ids"), values, width)
    )


@dataclass(frozen=True)
class TrainedLinear:
    """A Spark ML linear model fitted on labels and features with their offsets subtracted.

    Spark ML computes variances from sums of squares, which loses precision for large values with a small
    spread, such as timestamps. This only affects features without zeros, so only those are shifted, by
    their minimum, which preserves sparsity.
    """

    model: LinearRegressionModel
    width: int
    label_offset: float
    offsets: dict[int, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        width: int,
        reg_param: float = REG_PARAM,
        l1_ratio: float = L1_RATIO,
        iterations: int = MAX_ITERATIONS,
    ) -> TrainedLinear:
        count, label_offset = examples.agg(F.count("*"), F.min("label")).first()
        offsets = _min_feature_values(examples, count)
        shifted = _with_vector(examples, width, offsets).withColumn(
            "label", F.col("label") - label_offset
        )
        estimator = LinearRegression(
            maxIter=iterations, regParam=reg_param, elasticNetParam=l1_ratio
        )
        estimator.setParams(featuresCol="vector", predictionCol="trained_prediction")
        return cls(estimator.fit(shifted), width, label_offset, offsets)

    @property
    def intercept(self) -> float:
        """The intercept for the original, unshifted labels and features."""
        weights = self.model.coefficients
        corrections = [
            -weights[id_ - 1] * offset for id_, offset in self.offsets.items()
        ]
        return math.fsum([self.model.intercept, self.label_offset, *corrections])

    def export(self, spark: SparkSession, model_id: str) -> Models:
        catalog = export_model(spark, self.model, model_id).catalog
        return Models.flat(catalog.withColumn("intercept", F.lit(self.intercept)))

    def vectorized(self, examples: DataFrame) -> DataFrame:
        """Add the Spark ML ``vector`` that :meth:`predict` would otherwise have to build."""
        return (
            examples
            if "vector" in examples.columns
            else _with_vector(examples, self.width, self.offsets)
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``trained_prediction``, the Spark ML model's prediction with the label offset added back."""
        prediction = (F.col("trained_prediction") + self.label_offset).alias(
            "trained_prediction"
        )
        return self.model.transform(self.vectorized(examples)).select(
            *examples.columns, prediction
        )


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the row count, means and scatter matrix (centered cross products) of each movie in each batch."""
    for batch in batches:
        moments = []
        for movie_id, rows in group_consecutive(batch, "movie_id"):
            values = as_matrix(rows["variables"])
            # Subtract the first row so that a constant variable is exactly zero in every row.
            offsets = values - values[0]
            centered = offsets - offsets.mean(axis=0)
            moments.append(
                (
                    movie_id,
                    len(rows),
                    values[0] + offsets.mean(axis=0),
                    (centered.T @ centered).ravel(),
                )
            )
        if moments:
            movie_ids, counts, means, scatters = (
                np.array(column) for column in zip(*moments)
            )
            yield pa.record_batch(
                {
                    "movie_id": movie_ids,
                    "examples": counts,
                    "means": as_lists(means),
                    "scatter": as_lists(scatters),
                }
            )


def _solve_elastic_net(
    means: np.ndarray, covariance: np.ndarray, reg_param: float, l1_ratio: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by coordinate descent on the correlations; the label is the last variable."""
    stddevs = np.sqrt(np.diag(covariance))
    weights = np.zeros(len(means) - 1)
    label_stddev = stddevs[-1]
    non_constant = np.flatnonzero(stddevs[:-1] > 0) if label_stddev > 0 else []
    if len(non_constant):
        scale = stddevs[non_constant]
        correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
            scale, scale
        )
        l1_penalty = reg_param * l1_ratio
        l2_penalty = reg_param * (1 - l1_ratio) / label_stddev
        residual = covariance[non_constant, -1] / scale
        scaled_weights = np.zeros(len(non_constant))
        max_delta = np.inf
        while max_delta > CONVERGENCE_TOLERANCE * label_stddev:
            prev_weights = scaled_weights.copy()
            for i in range(len(non_constant)):
                ols_weight = residual[i] + scaled_weights[i]
                scaled_weights[i] = (
                    np.sign(ols_weight)
                    * max(abs(ols_weight) - l1_penalty, 0.0)
                    / (1 + l2_penalty)
                )
                residual -= correlation[i] * (scaled_weights[i] - prev_weights[i])
            max_delta = np.abs(scaled_weights - prev_weights).max()
        weights[non_constant] = scaled_weights / scale + 0.0
    return means[-1] - weights @ means[:-1], weights


def fit_per_movie(
    examples: DataFrame,
    min_examples: int = 1,
    reg_param: float = REG_PARAM,
    l1_ratio: float = L1_RATIO,
) -> DataFrame:
    """Fit an intercept and coefficients on label and dense ``features`` for each movie_id with enough rows.

    The objective depends on the rows only through their means and covariances. Each task pre-aggregates
    its rows to those statistics, so no examples are shuffled and popular movies do not cause skew.
    """

    def fit_movie(partials: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, means, scatter = 0, 0.0, 0.0
        for batch in partials:
            movie_id = batch["movie_id"][0].as_py()
            parts = zip(
                batch["examples"].to_pylist(),
                as_matrix(batch["means"]),
                as_matrix(batch["scatter"]),
            )
            for part_count, part_means, part_scatter in parts:
                # Merge with the numerically stable pairwise update of Chan, Golub and LeVeque (1979).
                delta = part_means - means
                fraction = part_count / (count + part_count)
                scatter = (
                    scatter
                    + part_scatter
                    + np.outer(delta, delta).ravel() * count * fraction
                )
                means = means + delta * fraction
                count = count + part_count
        if count >= min_examples:
            intercept, weights = _solve_elastic_net(
                means, scatter.reshape(len(means), -1) / count, reg_param, l1_ratio
            )
            yield pa.record_batch(
                {
                    "movie_id": [movie_id],
                    "intercept": [intercept],
                    "coefficients": [weights],
                }
            )

    variables = examples.select(
        "movie_id", F.array_append("features", F.col("label")).alias("variables")
    )
    moments = variables.sortWithinPartitions("movie_id").mapInArrow(
        _batch_moments, _MOMENTS_SCHEMA
    )
    return moments.groupBy("movie_id").applyInArrow(fit_movie, _COEFFICIENTS_SCHEMA)

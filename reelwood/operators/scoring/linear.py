"""Scoring with the coefficients of linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.functions.vectors import VECTOR_COLUMNS, sparse_dot
from reelwood.operators.joins import lookup_join
from reelwood.operators.models.tables import Models, expand_by_model_width


def _with_prediction(joined: DataFrame) -> DataFrame:
    ids = F.col("feature_ids")
    coefficients = F.col("coefficients")
    error_message = F.format_string(
        "a vector of width %d does not fit a model of width %d",
        "width",
        F.size(coefficients),
    )
    prediction = F.when(
        F.col("width") > F.size(coefficients), F.raise_error(error_message)
    ).otherwise(
        F.col("intercept") + sparse_dot(ids, F.col("feature_values"), coefficients)
    )
    return joined.withColumn("prediction", prediction).drop(
        "width", "intercept", "coefficients", *VECTOR_COLUMNS
    )


def predict(examples: DataFrame, models: Models) -> DataFrame:
    """Compute each example's ``prediction`` with every linear model at least as wide; vectors are never truncated."""
    linear_models = models.of_kind("linear").catalog.select(
        "model_id", "width", "intercept", "coefficients"
    )
    return _with_prediction(
        lookup_join(
            expand_by_model_width(examples, linear_models), linear_models, ["width"]
        )
    )


def predict_with_model(examples: DataFrame, models: Models, model_id: str) -> DataFrame:
    """Compute each example's ``prediction`` with one linear model; fails if an example is wider than the model."""
    model = models.catalog.where(F.col("model_id") == model_id).select(
        F.struct("intercept", "coefficients")
    )
    return _with_prediction(
        examples.withColumn("_model", model.scalar()).select(
            *examples.columns, "_model.*"
        )
    )


def compute_error_metrics(
    predictions: DataFrame, models: Models, total_examples: int
) -> DataFrame:
    """Return each linear model's scored example count, too_wide count (out of ``total_examples``), RMSE and MAE."""
    error = F.col("prediction") - F.col("label")
    metrics = predictions.groupBy("model_id").agg(
        F.count("*").alias("examples"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )
    all_model_metrics = (
        models.of_kind("linear")
        .catalog.select("model_id")
        .join(metrics, "model_id", "left")
    )
    return all_model_metrics.fillna(0, ["examples"]).select(
        "model_id",
        "examples",
        (total_examples - F.col("examples")).alias("too_wide"),
        "rmse",
        "mae",
    )

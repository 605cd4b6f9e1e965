"""Jobs that fit, publish and apply linear models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.functions.numbers import differs_beyond_tolerance
from reelwood.functions.vectors import to_dense_array
from reelwood.operators.features.training_examples import descriptive_examples
from reelwood.operators.features.user_features import descriptive_features
from reelwood.operators.models.tables import Models
from reelwood.operators.scoring import linear
from reelwood.operators.training.regression import (
    MAX_ITERATIONS,
    L1_RATIO,
    REG_PARAM,
    TrainedLinear,
    fit_per_movie,
)
from reelwood.plans.datasets import REGRESSION_DATASET, load_dataset
from reelwood.plans.inputs import Inputs
from reelwood.runtime import create_local_df
from reelwood.sources.examples import read_examples, get_valid_examples
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output

MIN_RATERS = 100


def linear_score(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score a labelled dataset with every stored linear model, and write the predictions and error metrics.

    Returns one prediction per example and model. Examples that exceed a model's feature dimension are
    skipped and counted in the metrics, never truncated.
    """
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    stored_models = inputs.flat_models(models)
    data = load_dataset(inputs, out, REGRESSION_DATASET, files)
    predictions = linear.predict(data.examples, stored_models).select(
        "line_id", "model_id", "label", "prediction"
    )
    predictions = out.write("linear_predictions", predictions)
    out.write(
        "linear_errors",
        linear.compute_error_metrics(predictions, stored_models, data.count),
    )
    return predictions


def linear_model_error(
    spark: SparkSession,
    tables: str | None = None,
    *,
    files: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Evaluate every stored linear model on a labelled dataset.

    Returns, per model, the number of examples scored, the number that exceed its feature dimension,
    and the RMSE and MAE.
    """
    inputs = Inputs(spark, tables)
    stored_models = inputs.flat_models(models)
    examples = get_valid_examples(read_examples(inputs, REGRESSION_DATASET, files))
    return linear.compute_error_metrics(
        linear.predict(examples, stored_models), stored_models, examples.count()
    )


def _extract_weights(published: Models, feature_ids: Column, *keys: str) -> DataFrame:
    """Return each model's coefficients for the given feature ids, with the intercept as feature 0."""
    feature_id = F.explode(F.array_prepend(feature_ids, 0).cast("array<bigint>"))
    weight = F.coalesce(
        F.get("coefficients", (F.col("feature_id") - 1).cast("int")), "intercept"
    )
    return published.catalog.withColumn("feature_id", feature_id).select(
        *keys, "feature_id", weight.alias("weight")
    )


def train_linear_and_publish(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    models: str | None = None,
    name: str = "linear",
    strength: float = REG_PARAM,
    l1_share: float = L1_RATIO,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit an elastic net to a labelled dataset, publish it, and check prediction parity with the trained model.

    Returns the published weights by feature id, on the original feature scale, with the intercept as
    feature 0.
    """
    out = Output(spark, output)
    data = load_dataset(Inputs(spark, tables), out, REGRESSION_DATASET, files)
    if not data.count:
        return create_local_df(spark, [], "feature_id bigint, weight double")
    trained = TrainedLinear.fit(
        data.examples, data.width, strength, l1_share, iterations
    )
    published = ModelStore(out.location("models", models)).publish(
        trained.export(spark, name)
    )

    predictions = linear.predict_with_model(
        trained.predict(data.examples), published, name
    )
    served = F.col("prediction")
    fitted = F.col("trained_prediction")
    # Also compare without the intercept: rounding error scales with the largest terms, which it can cancel.
    mismatches = predictions.where(
        differs_beyond_tolerance(served, fitted)
        & differs_beyond_tolerance(
            served - trained.intercept, fitted - trained.intercept
        )
    )
    out.report(
        name, examples=data.count, width=data.width, mismatches=mismatches.count()
    )
    return _extract_weights(
        published, F.slice(F.sequence(F.lit(1), F.col("width")), 1, data.width)
    )


def train_linear_per_movie(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    models: str | None = None,
    min_examples: int = MIN_RATERS,
    strength: float = REG_PARAM,
    l1_share: float = L1_RATIO,
) -> DataFrame:
    """Fit an elastic net per movie to predict ratings from its raters' attributes and genre preferences.

    Each model is published as ``linear-movie-<id>`` over the full range of user feature ids. Returns each
    movie's weights by feature id, with the intercept as feature 0.
    """
    inputs = Inputs(spark, tables)
    examples = descriptive_examples(inputs.raters, descriptive_features())
    fitted_models = fit_per_movie(examples, min_examples, strength, l1_share)
    feature_ids = inputs.layout.descriptive_ids()
    width = inputs.layout.width
    catalog = fitted_models.withColumns(
        {
            "model_id": F.concat(
                F.lit("linear-movie-"), F.col("movie_id").cast("string")
            ),
            "kind": F.lit("linear"),
            "width": F.lit(width),
            "coefficients": to_dense_array(feature_ids, F.col("coefficients"), width),
        }
    )
    published = ModelStore(Output(spark, output).location("models", models)).publish(
        Models.flat(catalog)
    )
    return _extract_weights(published, feature_ids, "movie_id")

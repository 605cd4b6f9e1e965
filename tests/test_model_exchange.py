"""Predictions are preserved when models are exported from Spark ML to tables or round-tripped through commands."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IndexToString,
    StandardScaler,
    StringIndexer,
    VectorIndexer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwood.files import SharedPath
from reelwood.functions.vectors import VECTOR_COLUMNS
from reelwood.operators.models.spark_ml import export_model
from reelwood.operators.models.tables import Models
from reelwood.operators.scoring import kmeans, linear
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.plans import exports, exports_sql
from reelwood.plans.registry import replay_model_registry
from reelwood.stores.models import ModelStore
from tests.building import frame
from tests.comparison import assert_same_rows, to_sorted_rows, run_duckdb_query


@pytest.fixture(scope="module")
def examples(spark: SparkSession) -> DataFrame:
    rng = np.random.default_rng(4)
    points = np.stack(
        [rng.normal(size=300), rng.choice([-2, 0, 3, 7], 300), rng.random(300)], axis=1
    )
    labels = (
        10 * (points[:, 0] > 0)
        + 2.5 * np.isin(points[:, 1], [-2, 7])
        + (rng.random(300) < 0.2)
    )
    df = frame(
        spark,
        list(zip(range(300), labels, points)),
        "line_id bigint, label double, point array<double>",
    )
    vector_columns = {
        "feature_ids": F.expr("array(1L, 2L, 3L)"),
        "feature_values": F.col("point"),
        "width": F.lit(3),
    }
    return df.withColumns({"features": array_to_vector("point"), **vector_columns})


def test_published_pipeline_matches_spark_ml_probabilities(
    spark: SparkSession, examples: DataFrame, tmp_path: Path
) -> None:
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(examples)
    stages = [
        label_indexer,
        VectorIndexer(inputCol="features", outputCol="coded"),
        RandomForestClassifier(
            featuresCol="coded", labelCol="class", numTrees=6, seed=1
        ),
        IndexToString(
            inputCol="prediction", outputCol="answer", labels=label_indexer.labels
        ),
    ]
    pipeline_model = Pipeline(stages=stages).fit(examples)
    model_path = str(tmp_path / "saved")
    store_path = str(tmp_path / "models")
    pipeline_model.save(model_path)
    exports.publish_saved_model(spark, saved=model_path, name="mine", models=store_path)

    published_models = ModelStore(SharedPath(spark, store_path)).models()
    vectors_df = examples.select("line_id", *VECTOR_COLUMNS)
    scored_df = ForestScorer(published_models).score(
        vectors_df, ["predicted_label", "probabilities"], on=None
    )
    expected_df = pipeline_model.transform(examples).select(
        "line_id", F.col("answer").cast("double"), vector_to_array("probability")
    )
    assert_same_rows(scored_df, expected_df.toDF(*scored_df.columns))
    assert not published_models.nodes.where("kind = 'categoric'").isEmpty()


def test_exported_linear_and_kmeans_models_match_spark_ml_predictions(
    spark: SparkSession, examples: DataFrame
) -> None:
    linear_model = LinearRegression().fit(examples)
    kmeans_model = KMeans(k=3, seed=1).fit(examples)
    predictions_df = linear.predict(
        examples, export_model(spark, linear_model, "line")
    ).select("line_id", "prediction")
    assert_same_rows(
        predictions_df, linear_model.transform(examples).select(predictions_df.columns)
    )
    assignments_df = kmeans.assign(
        examples.select("line_id", "point"),
        export_model(spark, kmeans_model, "clusters"),
        3,
    )
    expected_df = kmeans_model.transform(examples).selectExpr(
        "line_id", "prediction AS center_no"
    )
    assert_same_rows(assignments_df.select(expected_df.columns), expected_df)


def test_linear_model_rejects_vector_with_too_many_features(
    spark: SparkSession, examples: DataFrame
) -> None:
    two_feature_model = Models.single(
        spark, model_id="narrow", kind="linear", width=2, coefficients=[1.0, 2.0]
    )
    assert linear.predict(examples, two_feature_model).isEmpty()
    with pytest.raises(
        SparkRuntimeException, match="width 3 does not fit a model of width 2"
    ):
        linear.predict_with_model(examples, two_feature_model, "narrow").collect()


def test_export_rejects_pipeline_with_feature_scaling(
    spark: SparkSession, examples: DataFrame
) -> None:
    stages = [
        StandardScaler(inputCol="features", outputCol="scaled"),
        LinearRegression(featuresCol="scaled"),
    ]
    with pytest.raises(ValueError, match="cannot export StandardScalerModel"):
        export_model(spark, Pipeline(stages=stages).fit(examples), "scaled")


def test_exported_commands_replay_to_the_same_models(
    spark: SparkSession, awkward_tables: str, tmp_path: Path, output: str
) -> None:
    commands_df = exports.export_publish_commands(spark, awkward_tables).withColumns(
        {
            "command_seq": F.row_number()
            .over(Window.orderBy("model_id", "command_no"))
            .cast("bigint"),
            "txn_id": F.xxhash64("model_id"),
            "sent_at": F.current_timestamp(),
        }
    )
    verbs_df = commands_df.where("model_id = 'movie-10'").select("command_no", "verb")
    assert to_sorted_rows(verbs_df) == list(
        enumerate(["begin", "forest_add", "forest_add", "commit"])
    )
    commands_df.write.parquet(str(tmp_path / "model_commands.parquet"))
    assert (
        replay_model_registry(spark, str(tmp_path), output)
        .where("rejected > 0")
        .isEmpty()
    )

    store = ModelStore(SharedPath(spark, output) / "models")
    assert_same_rows(
        store.tree_lines(), run_duckdb_query(awkward_tables, exports_sql.TREE_LINES)
    )
    flat_models_df = (
        store.headers().where("kind != 'forest'").select("model_id", "kind", "args")
    )
    assert_same_rows(
        flat_models_df, run_duckdb_query(awkward_tables, exports_sql.FLAT_MODEL_ARGS)
    )


def test_describe_trees_renders_nested_branches(
    spark: SparkSession, awkward_tables: str
) -> None:
    descriptions = exports.describe_trees(spark, awkward_tables).collect()
    outlines = {(row.model_id, row.tree_no): row.outline for row in descriptions}
    assert outlines["movie-500", 0].startswith("Predict: ")
    assert [
        line.partition(":")[0] for line in outlines["movie-10", 0].splitlines()
    ] == [
        "If (feature 1 in {2.0,0.0,4.0,0.5})",
        " Predict",
        "Else (feature 1 not in {2.0,0.0,4.0,0.5})",
        " If (feature 1799 <= 1.0)",
        "  Predict",
        " Else (feature 1799 > 1.0)",
        "  Predict",
    ]

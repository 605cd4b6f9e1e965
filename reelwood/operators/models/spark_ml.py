"""Convert fitted Spark ML models, including externally trained ones, to model tables."""

from __future__ import annotations

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import (
    IndexToString,
    StringIndexerModel,
    VectorIndexerModel,
    VectorSlicer,
)
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import SharedPath, create_scratch_folder
from reelwood.functions.columns import constant_key
from reelwood.operators.models.tables import Models

EXPORTABLE_MODEL_TYPES = (
    PipelineModel,
    RandomForestClassificationModel,
    LinearRegressionModel,
    KMeansModel,
)

# Schema of the node data in a saved Spark ML forest.
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


def load_model(folder: SharedPath) -> Model:
    """Load a saved model using the class recorded in its metadata."""
    saved_class = (
        folder.spark.read.schema("class string")
        .json(str(folder / "metadata"))
        .first()[0]
    )
    for model_class in EXPORTABLE_MODEL_TYPES:
        if saved_class.endswith(f".{model_class.__name__}"):
            return model_class.load(str(folder))
    raise ValueError(f"{folder} holds a {saved_class}, which cannot be exported")


def export_model(
    spark: SparkSession, model: Model, model_id: str, width: int | None = None
) -> Models:
    """Convert a random forest classifier, linear regression or k-means model to model tables.

    A forest may be part of a pipeline with label indexing, feature selection and feature indexing. The
    exported forest then takes raw feature values and predicts the original labels, which must be numeric.
    ``width`` is the feature count before selection. Other stages are rejected because they would not be
    applied at scoring time.
    """
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    *transformers, model = [
        stage for stage in stages if not isinstance(stage, IndexToString)
    ]
    if isinstance(model, RandomForestClassificationModel):
        return _export_forest(spark, model, transformers, model_id, width)
    if isinstance(model, LinearRegressionModel) and not transformers:
        weights = {
            "intercept": model.intercept,
            "coefficients": model.coefficients.toArray().tolist(),
        }
        return Models.single(
            spark, model_id=model_id, kind="linear", width=model.numFeatures, **weights
        )
    if (
        isinstance(model, KMeansModel)
        and model.getDistanceMeasure() == "euclidean"
        and not transformers
    ):
        centers = [center.tolist() for center in model.clusterCenters()]
        return Models.single(
            spark,
            model_id=model_id,
            kind="kmeans",
            width=len(centers[0]),
            centers=centers,
        )
    raise ValueError(
        f"cannot export {', '.join(type(stage).__name__ for stage in stages)}"
    )


def indexed_labels(indexer: StringIndexerModel) -> list[float]:
    """Return the numeric labels in class index order."""
    return [float(label) for label in indexer.labelsArray[0]]


def _export_forest(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    stages: list[Model],
    model_id: str,
    width: int | None,
) -> Models:
    labels, categories, indexes, features_col = [], {}, [], forest.getFeaturesCol()
    for stage in reversed(stages):
        if (
            isinstance(stage, StringIndexerModel)
            and stage.getOutputCol() == forest.getLabelCol()
        ):
            labels = indexed_labels(stage)
        elif (
            isinstance(stage, VectorIndexerModel)
            and stage.getOutputCol() == forest.getFeaturesCol()
        ):
            categories, features_col = stage.categoryMaps, stage.getInputCol()
        elif (
            isinstance(stage, VectorSlicer)
            and stage.getOutputCol() == features_col
            and not (indexes or stage.getNames())
        ):
            indexes = stage.getIndices()
        else:
            raise ValueError(
                f"cannot export a forest whose pipeline includes this {type(stage).__name__}"
            )

    nodes = _extract_forest_nodes(spark, forest, model_id)
    index = F.col("feature_index")
    if indexes:
        original_indexes = F.split(F.lit(" ".join(map(str, indexes))), " ").cast(
            "array<int>"
        )
        nodes = nodes.withColumn(
            "feature_index", F.coalesce(F.get(original_indexes, index), index)
        )
        categories = {
            indexes[sliced_index]: codes for sliced_index, codes in categories.items()
        }
    levels = [
        {"feature_index": i, "levels": sorted(codes, key=codes.get)}
        for i, codes in sorted(categories.items())
    ]
    width = width or (max(indexes) + 1 if indexes else forest.numFeatures)
    return Models.single(
        spark,
        nodes,
        model_id=model_id,
        kind="forest",
        width=width,
        labels=labels,
        categories=levels,
    )


def _extract_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel, model_id: str
) -> DataFrame:
    """Save the forest and read its nodes back from Parquet, since PySpark does not expose them."""
    folder = create_scratch_folder(spark) / "forest"
    forest.save(str(folder))
    nodes = (
        spark.read.schema(_SAVED_NODES_SCHEMA)
        .parquet(str(folder / "data"))
        .select("treeID", "nodeData.*")
    )
    kind = F.when(F.col("leftChild") < 0, "leaf").when(
        F.col("split.numCategories") < 0, "numeric"
    )
    return nodes.select(
        constant_key(F.lit(model_id)).alias("model_id"),
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        kind.otherwise("categoric").alias("kind"),
        F.col("split.featureIndex").alias("feature_index"),
        F.col("split.leftCategoriesOrThreshold").alias("split_values"),
        F.col("leftChild").alias("left_no"),
        F.col("rightChild").alias("right_no"),
        "prediction",
        F.col("impurityStats").alias("stats"),
    )

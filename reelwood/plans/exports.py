"""Jobs that publish fitted models or export them for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import SharedPath
from reelwood.functions.vectors import array_sum
from reelwood.operators.models.export import (
    feature_importances,
    summarize_forests,
    labeled_nodes,
    tree_outlines,
)
from reelwood.operators.models.publish_log import build_publish_commands
from reelwood.operators.models.spark_ml import export_model, load_model
from reelwood.plans.inputs import Inputs
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output


def publish_forests(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    models: str | None = None,
) -> DataFrame:
    """Serialize the fitted forests as one line per tree and publish them atomically.

    Labels and category codes are published with the trees. Returns the tree lines read back from the
    model store.
    """
    store = ModelStore(Output(spark, output).location("models", models))
    forests = Inputs(spark, tables).models().of_kind("forest")
    store.publish(forests)
    lines = store.tree_lines().join(
        forests.catalog.select("model_id"), "model_id", "left_semi"
    )
    return lines.withColumn("tree_no", F.col("tree_no").cast("int"))


def publish_flat_models(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    models: str | None = None,
) -> DataFrame:
    """Publish the fitted linear and k-means models as flat argument lists.

    Returns the lists read back from the model store. Fitted values round-trip without loss of precision.
    """
    store = ModelStore(Output(spark, output).location("models", models))
    flat_models = (
        Inputs(spark, tables)
        .flat_models()
        .where(F.col("kind").isin("linear", "kmeans"))
    )
    store.publish(flat_models)
    published = store.headers().join(
        flat_models.catalog.select("model_id"), "model_id", "left_semi"
    )
    return published.select("model_id", "kind", "args")


def publish_saved_model(
    spark: SparkSession, *, saved: str, name: str, models: str, movie: int | None = None
) -> DataFrame:
    """Publish the Spark ML forest, pipeline, linear regression or k-means model at the ``saved`` path.

    A forest published with a ``movie`` id is used for recommendations.
    """
    exported = export_model(
        spark, load_model(SharedPath(spark, saved)), name
    ).for_movie(movie)
    return (
        ModelStore(SharedPath(spark, models))
        .publish(exported)
        .catalog.select("model_id", "kind", "width", "labels")
    )


def export_publish_commands(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    models: str | None = None,
) -> DataFrame:
    """Write the commands that load each model into a model server, using one transaction per forest.

    Each run overwrites the entire export. Use ``Table.read_group`` to read a single model's commands.
    Returns every command with its sequence number within the model.
    """
    commands = build_publish_commands(Inputs(spark, tables).models(models)).hint(
        "rebalance", "model_id"
    )
    return Output(spark, output).write(
        "publish_commands", commands, cluster_by=["model_id", "command_no"]
    )


def _load_tree_nodes(inputs: Inputs, models: str | None) -> DataFrame:
    return inputs.models(models).nodes if models else inputs.read("tree_nodes")


def forest_node_paths(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    models: str | None = None,
) -> DataFrame:
    """Write the forests as a table of nodes addressed by path, clustered by model.

    A path is '.' followed by an 'l' or 'r' per step from the root. Returns every node with its path,
    depth and pre-order position, plus the label for leaf nodes.
    """
    nodes = labeled_nodes(Inputs(spark, tables).models(models))
    nodes = nodes.select(
        "model_id",
        "tree_no",
        "node_no",
        "path",
        "depth",
        "position",
        "is_leaf",
        "label",
    )
    rebalanced = nodes.hint("rebalance", "model_id")
    return Output(spark, output).write(
        "node_paths", rebalanced, cluster_by=["model_id", "tree_no", "position"]
    )


def forest_summary(
    spark: SparkSession, tables: str | None = None, *, models: str | None = None
) -> DataFrame:
    """Summarize the size and structure of every forest.

    Returns counts of trees, nodes and features used, the maximum depth, and whether the forest is
    small enough to print in full.
    """
    return summarize_forests(_load_tree_nodes(Inputs(spark, tables), models))


def forest_leaf_rules(
    spark: SparkSession, tables: str | None = None, *, models: str | None = None
) -> DataFrame:
    """Extract the decision rule for every leaf of every tree.

    Returns one row per leaf with its root-to-leaf conditions, predicted label and number of
    training rows.
    """
    leaves = labeled_nodes(
        Inputs(spark, tables).models(models), with_conditions=True
    ).where("is_leaf")
    rule = F.array_join("conditions", " and ")
    training_rows = array_sum(F.col("stats"))
    return leaves.select(
        "model_id",
        "tree_no",
        "node_no",
        rule.alias("rule"),
        "label",
        training_rows.alias("training_rows"),
    )


def describe_trees(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    models: str | None = None,
) -> DataFrame:
    """Write every tree as an indented outline of its splits and predicted classes.

    Use ``Table.read_group`` to read a single forest. Returns each tree's full outline, regardless of size,
    with its node count and depth.
    """
    outlines = tree_outlines(_load_tree_nodes(Inputs(spark, tables), models))
    return Output(spark, output).write(
        "tree_outlines", outlines, cluster_by=["model_id", "tree_no"]
    )


def forest_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each forest's feature importances from the class counts stored with its nodes.

    Returns the split count, tree count and importance per forest and feature. A forest's
    importances sum to 1 unless none of its splits reduces impurity.
    """
    return feature_importances(Inputs(spark, tables).read("tree_nodes"))

"""Export model tables for inspection and serving: node paths, rules, serialized trees and argument lists.

Each tree is aggregated into one row and traversed there; it must fit in a row anyway to be serialized
as one line. This takes a single shuffle regardless of tree depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwood.functions.model_text import (
    format_kmeans_args,
    format_linear_args,
    node_text,
)
from reelwood.functions.numbers import double_text, format_doubles
from reelwood.functions.vectors import array_sum
from reelwood.operators.joins import lookup_join
from reelwood.operators.models.tables import Models

# Forests with fewer nodes than this are described in full; the rest are summarized.
FULL_DESCRIPTION_NODES = 30

_TREE_KEY = ("model_id", "tree_no")
_NODE_FIELDS = (
    "node_no",
    "kind",
    "feature_index",
    "split_values",
    "left_no",
    "right_no",
    "prediction",
    "stats",
)


def _traverse_preorder(nodes: Column, node_numbers: Column) -> Column:
    """Return a tree's nodes in pre-order, each as its path and the ``trail`` of nodes from the root to it.

    ``nodes`` and ``node_numbers`` are sorted by node_no, and ``trail`` holds indexes into them. The
    traversal is breadth-first; since 'l' sorts before 'r', sorting by path gives pre-order.
    """

    def make_entry(path: Column, path_indexes: Column) -> Column:
        return F.struct(path.alias("path"), path_indexes.alias("trail"))

    def make_child(parent: Column, direction: str, node_no: Column) -> Column:
        fallback_index = F.array_position(node_numbers, node_no).cast("int") - 1
        index = F.when(F.get(node_numbers, node_no) == node_no, node_no).otherwise(
            fallback_index
        )
        return make_entry(
            F.concat(parent["path"], F.lit(direction)),
            F.array_append(parent["trail"], index),
        )

    def get_children(parent: Column) -> Column:
        node = nodes[F.element_at(parent["trail"], -1)]
        children = F.array(
            make_child(parent, "l", node["left_no"]),
            make_child(parent, "r", node["right_no"]),
        )
        return F.when(node["kind"] == "leaf", F.array()).otherwise(children)

    def append_next_level(levels: Column, _: Column) -> Column:
        frontier = F.element_at(levels, -1)
        extended_levels = F.array_append(
            levels, F.flatten(F.transform(frontier, get_children))
        )
        return F.when(F.size(frontier) == 0, levels).otherwise(extended_levels)

    root = make_entry(F.lit("."), F.array(F.lit(0)))
    # A tree has no more levels than nodes, so one iteration per node is enough.
    return F.sort_array(
        F.flatten(F.aggregate(node_numbers, F.array(F.array(root)), append_next_level))
    )


def _split_condition(split: Column, direction: Column) -> Column:
    """Format the condition for taking the left ('l') or right ('r') branch of a split."""
    numeric_template = F.when(direction == "l", "feature %d <= %s").otherwise(
        "feature %d > %s"
    )
    categorical_template = F.when(direction == "l", "feature %d in {%s}").otherwise(
        "feature %d not in {%s}"
    )
    template = F.when(split["kind"] == "numeric", numeric_template).otherwise(
        categorical_template
    )
    return F.printf(
        template, split["feature_index"], format_doubles(split["split_values"], ",")
    )


def _assemble_trees(nodes: DataFrame, with_conditions: bool = False) -> DataFrame:
    """Collect the ``nodes`` of each model_id and tree_no in pre-order, with paths and optional ``conditions``."""
    tree = F.col("nodes")

    def annotate_node(entry: Column) -> Column:
        path, path_indexes = entry["path"], entry["trail"]
        node = tree[F.element_at(path_indexes, -1)].withField("path", path)
        if not with_conditions:
            return node
        ancestors = F.slice(path_indexes, 1, F.size(path_indexes) - 1)
        conditions = F.transform(
            ancestors,
            lambda index, depth: _split_condition(
                tree[index], F.substring(path, depth + 2, 1)
            ),
        )
        return node.withField("conditions", conditions)

    # Repartition first to shuffle raw rows instead of partially aggregated lists.
    trees = (
        nodes.repartition(*_TREE_KEY)
        .groupBy(*_TREE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_NODE_FIELDS))).alias("nodes"),
            F.sort_array(F.collect_list("node_no")).alias("numbers"),
        )
    )
    return trees.select(
        *_TREE_KEY,
        F.transform(_traverse_preorder(tree, F.col("numbers")), annotate_node).alias(
            "nodes"
        ),
    )


def with_node_paths(nodes: DataFrame, with_conditions: bool = False) -> DataFrame:
    """Add each node's path, depth and pre-order position, and optionally the split conditions that lead to it."""
    exploded = _assemble_trees(nodes, with_conditions).select(
        *_TREE_KEY, F.posexplode_outer("nodes").alias("position", "node")
    )
    return exploded.select(
        *_TREE_KEY, "position", "node.*", (F.length("node.path") - 1).alias("depth")
    )


def labeled_nodes(models: Models, with_conditions: bool = False) -> DataFrame:
    """Return the output of :func:`with_node_paths` with is_leaf and each leaf's predicted ``label``."""
    is_leaf = F.col("kind") == "leaf"
    prediction = F.col("prediction")
    label = F.when(
        is_leaf, F.coalesce(F.get("labels", prediction.cast("int")), prediction)
    )
    nodes = with_node_paths(models.nodes, with_conditions)
    nodes = lookup_join(
        nodes, models.catalog.select("model_id", "labels"), ["model_id"]
    )
    return nodes.withColumns({"is_leaf": is_leaf, "label": label}).drop("labels")


def summarize_forests(nodes: DataFrame) -> DataFrame:
    """Compute size and structure statistics for each forest."""
    is_leaf = F.col("kind") == "leaf"
    forest_stats = (
        with_node_paths(nodes)
        .groupBy("model_id")
        .agg(
            F.count_if(F.col("depth") == 0).cast("int").alias("trees"),
            F.count("*").alias("nodes"),
            F.count_if(is_leaf).alias("leaves"),
            F.count_if(F.col("kind") == "categoric").alias("categoric_splits"),
            F.max("depth").alias("max_depth"),
            F.count_distinct(F.when(~is_leaf, F.col("feature_index")))
            .cast("int")
            .alias("features_used"),
        )
    )
    print_mode = F.when(F.col("nodes") < FULL_DESCRIPTION_NODES, "full").otherwise(
        "summary"
    )
    return forest_stats.withColumn("print_mode", print_mode)


def tree_outlines(nodes: DataFrame) -> DataFrame:
    """Return each tree's node count, depth and an ``outline`` with one line per branch and per prediction."""
    depth, indent = F.col("depth"), F.lit(" ")
    prefix = F.when(F.col("path").endswith("l"), "If (").otherwise("Else (")
    branch = F.concat(
        F.repeat(indent, depth - 1),
        prefix,
        F.try_element_at("conditions", F.lit(-1)),
        F.lit(")"),
    )
    prediction = F.concat(
        F.repeat(indent, depth), F.lit("Predict: "), double_text(F.col("prediction"))
    )
    text = F.nullif(
        F.concat_ws("\n", branch, F.when(F.col("kind") == "leaf", prediction)),
        F.lit(""),
    ).alias("text")
    outline = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", text)))["text"], "\n"
    )
    trees = with_node_paths(nodes, with_conditions=True).groupBy(*_TREE_KEY)
    return trees.agg(
        F.count("*").cast("int").alias("nodes"),
        F.max(depth).alias("depth"),
        outline.alias("outline"),
    )


def feature_importances(nodes: DataFrame) -> DataFrame:
    """Compute the split count, tree count and ``importance`` of each feature_id that a model splits on.

    Importance is the feature's share of a tree's decrease in Gini impurity, averaged over trees with nonzero gain.
    """
    splits = nodes.where(F.col("kind") != "leaf").select(
        *_TREE_KEY, "feature_index", "left_no", "right_no"
    )
    for side in ("left", "right"):
        children = nodes.select(
            *_TREE_KEY, F.col("node_no").alias(f"{side}_no"), F.col("stats").alias(side)
        )
        splits = splits.join(
            children.withColumn(f"{side}_rows", array_sum(F.col(side))),
            [*_TREE_KEY, f"{side}_no"],
        )
    n_left = F.col("left_rows")
    n_right = F.col("right_rows")
    gain = (
        n_left
        * n_right
        / (n_left + n_right)
        * array_sum(
            F.zip_with("left", "right", lambda a, b: (a / n_left - b / n_right) ** 2)
        )
    )

    tree_gains = splits.groupBy(*_TREE_KEY, "feature_index").agg(
        F.count("*").alias("splits"), F.sum(gain).alias("gain")
    )
    tree_gains = tree_gains.withColumn(
        "share",
        F.try_divide("gain", F.sum("gain").over(Window.partitionBy(*_TREE_KEY))),
    )
    features = tree_gains.groupBy(
        "model_id", (F.col("feature_index").cast("bigint") + 1).alias("feature_id")
    ).agg(
        F.sum("splits").alias("splits"),
        F.count("*").cast("int").alias("trees"),
        F.sum("share").alias("shares"),
    )
    # Shares sum to 1 for each tree with nonzero gain, so a forest's total is the number of such trees.
    importance = F.try_divide(
        "shares", F.round(F.sum("shares").over(Window.partitionBy("model_id")))
    )
    return features.withColumn("importance", F.coalesce(importance, F.lit(0.0))).drop(
        "shares"
    )


def tree_lines(nodes: DataFrame) -> DataFrame:
    """Serialize each tree as one ``line`` per model_id and tree_no. Skips traversal if nodes already have a ``path``."""
    if "path" in nodes.columns:
        # A serialized node starts with its path, so sorting the strings gives pre-order.
        serialized_nodes = nodes.select(
            *_TREE_KEY, node_text(F.struct("*")).alias("text")
        )
        trees = serialized_nodes.groupBy(*_TREE_KEY).agg(
            F.sort_array(F.collect_list("text")).alias("texts")
        )
    else:
        trees = _assemble_trees(nodes).withColumn(
            "texts", F.transform("nodes", node_text)
        )
    return trees.select(
        *_TREE_KEY,
        F.concat_ws(",", F.col("tree_no").cast("string"), "texts").alias("line"),
    )


def format_flat_args() -> Column:
    """Format the argument list for a 'linear' or 'kmeans' model catalogue row; null for a forest."""
    linear_args = format_linear_args(F.col("intercept"), F.col("coefficients"))
    kmeans_args = format_kmeans_args(F.col("width"), F.col("centers"))
    return F.when(F.col("kind") == "linear", linear_args).when(
        F.col("kind") == "kmeans", kmeans_args
    )

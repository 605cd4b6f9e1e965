"""Parse exported model text into model tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.functions.columns import evaluate_once
from reelwood.functions.model_text import node_texts


def parse_tree_lines(lines: DataFrame) -> DataFrame:
    """Explode each well-formed tree ``line`` into one row per node, preserving the other columns.

    Nodes are numbered in serialized order, and fields that do not apply are null. Children are
    resolved within each line, so no shuffle is needed.
    """

    def to_node_ref(text: Column, node_no: Column) -> Column:
        return F.struct(
            F.substring_index(text, ",", 1).alias("path"), node_no.alias("no")
        )

    # Sorting by path gives pre-order, so sorting a tree's right children by parent path aligns
    # them with its splits in serialized order.
    right_by_parent = F.transform(
        F.filter(
            F.transform("texts", to_node_ref), lambda node: node["path"].endswith("r")
        ),
        lambda node: node.withField(
            "path", F.left(node["path"], F.length(node["path"]) - 1)
        ),
    )
    passthrough_cols = [name for name in lines.columns if name != "line"]
    nodes = (
        lines.select(
            *passthrough_cols, evaluate_once(node_texts(F.col("line"))).alias("texts")
        )
        .withColumn(
            "right_children", evaluate_once(F.sort_array(right_by_parent)["no"])
        )
        .select(
            *passthrough_cols,
            "right_children",
            F.posexplode("texts").alias("node_no", "text"),
        )
        .withColumn("fields", evaluate_once(F.split("text", ",")))
    )
    path, kind, first_arg, last_arg = (
        F.element_at("fields", position) for position in (1, 2, 3, -1)
    )
    is_leaf = kind == "leaf"
    values = F.split(last_arg, ":").cast("array<double>")
    # Among the nodes preceding this one, splits - leaves = the number of left branches in its path.
    left_branches = F.length(F.replace(path, F.lit("r"))) - 1
    preceding_splits = F.shiftright(F.col("node_no") + left_branches, 1)
    return nodes.select(
        *passthrough_cols,
        "node_no",
        path.alias("path"),
        kind.alias("kind"),
        F.when(~is_leaf, first_arg.cast("bigint")).alias("feature_index"),
        F.when(~is_leaf, values).alias("split_values"),
        F.when(~is_leaf, F.col("node_no") + 1).alias("left_no"),
        F.when(~is_leaf, F.get("right_children", preceding_splits)).alias("right_no"),
        F.when(is_leaf, first_arg.cast("double")).alias("prediction"),
        F.when(is_leaf, values).alias("stats"),
    )


def parse_flat_args(models: DataFrame) -> DataFrame:
    """Replace each model's well-formed ``args`` with parsed width, intercept, coefficients and centers.

    Fields that do not apply to the model's ``kind`` are null; a forest keeps its existing width.
    """
    is_linear = F.col("kind") == "linear"
    is_kmeans = F.col("kind") == "kmeans"
    values = F.col("numbers")
    k = F.get(values, 0).cast("int")
    dimension = F.get(values, 1).cast("int")
    centers = F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda i: F.slice(values, i * dimension + 3, dimension),
    )
    existing_width = F.col("width") if "width" in models.columns else F.lit(None)
    fields = {
        "width": F.when(is_linear, F.size(values) - 1)
        .when(is_kmeans, dimension)
        .otherwise(existing_width),
        "intercept": F.when(is_linear, F.get(values, 0)),
        "coefficients": F.when(is_linear, F.slice(values, 2, F.size(values))),
        "centers": F.when(is_kmeans, centers),
    }
    parsed = F.when(
        is_linear | is_kmeans, F.split("args", ",").try_cast("array<double>")
    )
    return (
        models.withColumn("numbers", evaluate_once(parsed))
        .withColumns(fields)
        .drop("args", "numbers")
    )

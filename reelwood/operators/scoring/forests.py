"""Score sparse vectors directly from forest node tables, without the original model objects."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.functions.vectors import VECTOR_COLUMNS
from reelwood.operators.joins import lookup_join
from reelwood.operators.models.model_set import Columns, ModelSet
from reelwood.operators.models.tables import Models
from reelwood.operators.scoring.forest_walk import Forest, ForestTraversal
from reelwood.operators.sizes import fits_in_broadcast
from reelwood.schemas import extend_schema

# Available output columns and their types. Soft voting sums the leaves' class probabilities, as
# Spark ML's forests do; majority voting counts the leaves' predictions.
OUTPUT_TYPES = {
    "model_id": "string",
    "movie_id": "bigint",
    "trees": "int",
    "leaves": "array<struct<tree_no: bigint, node_no: int>>",
    "class_index": "int",  # soft voting
    "predicted_label": "double",
    "probabilities": "array<double>",
    "expected_label": "double",  # probability-weighted mean of the labels
    "labels_by_tree_count": "array<double>",  # predicted label using the first 1, 2, ... trees
    "majority_class": "int",
    "majority_label": "double",
    "majority_votes": "int",
    "own_rating": "double",  # the row's rating of the forest's target movie, null if missing
}


def _decode_node_categories(models: Models, broadcast: bool) -> DataFrame:
    """Decode the nodes' category codes to raw values so that input rows need no encoding."""
    is_leaf = F.col("kind") == "leaf"
    codes = F.col("split_values")
    raw_values = F.filter(
        "levels", lambda _, code: F.array_contains(codes, code.cast("double"))
    )
    forests = models.catalog.select("model_id", "movie_id", "width", "labels")
    nodes = models.nodes
    for table, on, how in (
        (forests, ["model_id"], "inner"),
        (models.levels(), ["model_id", "feature_index"], "left"),
    ):
        nodes = (
            nodes.join(F.broadcast(table), on, how)
            if broadcast
            else lookup_join(nodes, table, on, how)
        )
    return nodes.select(
        *(
            "model_id",
            "movie_id",
            "width",
            "tree_no",
            "node_no",
            "kind",
            "left_no",
            "right_no",
            "prediction",
        ),
        (F.col("feature_index").cast("bigint") + 1).alias("feature_id"),
        F.coalesce(F.when(F.col("kind") == "categoric", raw_values), codes).alias(
            "split_values"
        ),
        F.when(is_leaf, F.col("stats")).alias("stats"),
        F.when(F.col("node_no") == 0, F.col("labels")).alias("labels"),
    )


class ForestScorer:
    """Prepares forests once and then scores any number of DataFrames or streaming micro-batches."""

    def __init__(self, models: Models) -> None:
        can_broadcast = fits_in_broadcast(models.catalog, models.nodes)
        self.forests = ModelSet(
            _decode_node_categories(models, can_broadcast),
            Forest,
            known_to_fit=can_broadcast,
        )

    def score(
        self,
        df: DataFrame,
        output_cols: Sequence[str],
        on: str | None = "model_id",
        *,
        outer: bool = False,
        keep_features: bool = False,
    ) -> DataFrame:
        """Replace each row's raw feature_ids and feature_values with the requested ``OUTPUT_TYPES`` columns.

        Each row is scored by the forests that match its join key ``on`` (model_id, movie_id or width),
        or by all forests if ``on`` is None. With ``outer``, unmatched rows are kept with null
        outputs.
        """
        passthrough_schema = (df if keep_features else df.drop(*VECTOR_COLUMNS)).schema
        schema = extend_schema(
            passthrough_schema,
            ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in output_cols),
        )

        def evaluate(forest: Forest | None, batch: pa.RecordBatch) -> Columns:
            columns = {name: batch[name] for name in passthrough_schema.names}
            if forest is None:
                return columns | {name: pa.nulls(len(batch)) for name in output_cols}
            traversal = ForestTraversal(forest, batch)
            return columns | {name: getattr(traversal, name)() for name in output_cols}

        return self.forests.apply(df, evaluate, schema, on, outer)

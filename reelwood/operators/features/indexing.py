"""Lookup tables that map labels to class indexes and categorical values to category codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.functions.columns import evaluate_once
from reelwood.functions.numbers import double_text
from reelwood.functions.vectors import to_dense_array, explode_entries
from reelwood.operators.joins import lookup_join
from reelwood.operators.numbering import top_rows

# A feature is categorical if it has at most this many distinct values, including the implicit 0 when absent.
MAX_CATEGORIES = 20
FEATURES_PER_CHUNK = 1 << 16


def build_label_index(examples: DataFrame, group_col: str) -> DataFrame:
    """Count examples per group and label, and assign label_index by descending frequency, then label text."""
    frequency_window = Window.partitionBy(group_col).orderBy(
        F.desc("examples"), double_text(F.col("label"))
    )
    counts = examples.groupBy(group_col, "label").agg(F.count("*").alias("examples"))
    return counts.withColumn("label_index", F.row_number().over(frequency_window) - 1)


def nonzero_entries(examples: DataFrame, group_col: str) -> DataFrame:
    """Explode the examples' sparse vectors into rows of group, zero-based feature_index and value."""
    return examples.select(group_col, explode_entries()).select(
        group_col, (F.col("feature_id") - 1).alias("feature_index"), "value"
    )


def group_sizes(examples: DataFrame, group_col: str) -> DataFrame:
    """Return the example count (``total``) and maximum ``width`` of each group."""
    return examples.groupBy(group_col).agg(
        F.count("*").alias("total"), F.max("width").alias("width")
    )


def _expand_feature_indices(sizes: DataFrame, group_col: str) -> DataFrame:
    """Emit each group's total for every feature_index below its width, spread across partitions in chunks."""
    chunk_start = F.explode(
        F.sequence(F.lit(0), F.col("width") - 1, F.lit(FEATURES_PER_CHUNK))
    ).alias("first")
    chunks = sizes.where(F.col("width") > 0).select("*", chunk_start)
    indexes = F.sequence(
        "first", F.least(F.col("first") + FEATURES_PER_CHUNK, "width") - 1
    )
    chunks = chunks.repartition(
        sizes.sparkSession.sparkContext.defaultParallelism, group_col, "first"
    )
    return chunks.select(group_col, "total", F.explode(indexes).alias("feature_index"))


def compute_feature_levels(
    examples: DataFrame, group_col: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Return the ``levels`` in code order and their ``counts`` per group and categorical feature_index.

    Zero gets code 0 if it occurs, which keeps encoded vectors sparse; the other values follow in
    ascending order. A first pass uses an approximate distinct count to exclude high-cardinality features,
    so their values are never shuffled. At low cardinality the sketch counts occupied registers, and
    n values occupy at most n, so a categorical feature's estimate cannot reach twice the limit.
    """
    feature_key = [group_col, "feature_index"]
    entries = nonzero_entries(examples, group_col)
    cardinalities = entries.groupBy(feature_key).agg(
        F.approx_count_distinct("value").alias("estimate")
    )
    continuous = materialize(
        cardinalities.where(F.col("estimate") > 2 * max_categories).select(feature_key)
    )
    features = _expand_feature_indices(group_sizes(examples, group_col), group_col)
    entries = lookup_join(entries, continuous, feature_key, "left_anti")
    return _aggregate_levels(
        entries,
        features.join(continuous, feature_key, "left_anti"),
        feature_key,
        max_categories,
    )


def _aggregate_levels(
    entries: DataFrame, features: DataFrame, feature_key: list[str], max_categories: int
) -> DataFrame:
    counts = entries.groupBy(*feature_key, "value").agg(F.count("*").alias("examples"))
    # One value over the limit is enough to identify a continuous feature, so collect no more than that.
    lowest_values = top_rows(counts, feature_key, ["value"], max_categories + 1)
    observed = lowest_values.groupBy(feature_key).agg(
        F.sort_array(F.collect_list(F.struct("value", "examples"))).alias("seen"),
        F.sum("examples").alias("nonzero"),
    )
    zero_count = F.col("total") - F.coalesce("nonzero", F.lit(0))
    nonzero_levels = F.coalesce("seen", F.array())
    zero_level = F.struct(F.lit(0.0).alias("value"), zero_count.alias("examples"))
    levels = F.when(
        zero_count > 0, F.array_prepend(nonzero_levels, zero_level)
    ).otherwise(nonzero_levels)
    return (
        features.join(observed, feature_key, "left")
        .select(
            *feature_key,
            levels["value"].alias("levels"),
            levels["examples"].alias("counts"),
        )
        .where(F.size("levels") <= max_categories)
    )


def build_category_index(levels: DataFrame, group_col: str) -> DataFrame:
    """Explode the output of :func:`compute_feature_levels` into one row per value, with its code and example count."""
    exploded = levels.select("*", F.posexplode("levels").alias("code", "value"))
    return exploded.select(
        group_col,
        "feature_index",
        "value",
        "code",
        F.get("counts", "code").alias("examples"),
    )


def code_of(value: Column, levels: Column) -> Column:
    """Return the value's index in ``levels``, the level count if unseen, or the value itself if ``levels`` is null."""
    position = F.array_position(levels, value)
    return (
        F.when(levels.isNull(), value)
        .when(position > 0, position - 1)
        .otherwise(F.size(levels))
    )


def index_examples(
    examples: DataFrame, labels: DataFrame, levels: DataFrame, width: int
) -> DataFrame:
    """Apply one dataset's lookup tables to produce label_index, dense encoded features and unseen_values.

    The levels are attached as a single array of ``width`` short lists, only a few times the size of one row.
    """
    feature_levels = (
        examples.sparkSession.range(width)
        .toDF("feature_index")
        .join(levels, "feature_index", "left")
    )
    levels_by_index = feature_levels.agg(
        F.sort_array(F.collect_list(F.struct("feature_index", "levels")))["levels"]
    ).scalar()
    labeled = lookup_join(
        examples, labels.select("label", "label_index"), ["label"], "left"
    )
    labeled = labeled.withColumn(
        "raw",
        evaluate_once(
            to_dense_array(F.col("feature_ids"), F.col("feature_values"), width)
        ),
    )
    is_known = F.zip_with(
        "levels",
        "raw",
        lambda levels, value: F.coalesce(F.array_contains(levels, value), F.lit(True)),
    )
    return labeled.withColumn("levels", levels_by_index).select(
        "line_id",
        "label_index",
        F.zip_with("raw", "levels", code_of).alias("features"),
        F.size(F.array_remove(is_known, True)).alias("unseen_values"),
    )

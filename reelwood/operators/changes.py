"""Last-write-wins deduplication and change detection between incoming and stored records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.runtime import RAW_ROWS_PER_TASK


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``order_col`` and ``value_cols`` from the row with the highest ``order_col`` for each key.

    Rows that tie on ``order_col`` must be exact duplicates. Map-side aggregation reduces each
    partition before the shuffle, so frequently updated keys do not cause skew.

    If set, ``num_partitions`` applies to every stage, and the result is partitioned by the first key.
    Hot keys are first deduplicated per input partition, so their rows stay distributed across tasks.
    """
    if num_partitions:
        df = _deduplicate_hot_keys(
            df.select(*keys, order_col, *value_cols),
            keys,
            order_col,
            value_cols,
            num_partitions,
        )
        df = df.repartition(num_partitions, keys[0])
    latest_values = [F.max_by(name, order_col).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(F.max(order_col).alias(order_col), *latest_values)


def _deduplicate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Drop older row versions that would cause skew when repartitioning by the first key.

    This needs an extra shuffle. If ``RAW_ROWS_PER_TASK`` is set, a count identifies the partitions that would
    exceed it, and only their rows go through that shuffle. Otherwise every key is treated as potentially hot.
    """

    def deduplicate_per_partition(hot_df: DataFrame) -> DataFrame:
        salted_keys = [*keys, "_source"]
        salted_df = hot_df.withColumn("_source", F.spark_partition_id())
        return get_latest_per_key(
            salted_df.repartition(num_partitions, *salted_keys),
            salted_keys,
            order_col,
            value_cols,
        ).drop("_source")

    if not (max_rows := RAW_ROWS_PER_TASK.of(df.sparkSession)):
        return deduplicate_per_partition(df)
    # The partition that ``repartition`` assigns to each row, including rows with a null key.
    partition_id = F.pmod(F.hash(keys[0]), F.lit(num_partitions))
    partition_counts = df.groupBy(partition_id.alias("task")).count()
    if not (
        skewed_ids := [
            row.task
            for row in partition_counts.where(F.col("count") > max_rows).collect()
        ]
    ):
        return df
    return df.where(~partition_id.isin(skewed_ids)).unionByName(
        deduplicate_per_partition(df.where(partition_id.isin(skewed_ids)))
    )


def merge_changes(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``source_df`` upserted, adding each row's ``previous`` values and ``change`` type."""
    value_struct = F.struct(*[name for name in target_df.columns if name not in keys])
    joined_df = target_df.select(*keys, value_struct.alias("previous")).join(
        source_df.select(*keys, value_struct.alias("delivered")), list(keys), "full"
    )
    change_type = (
        F.when(F.isnull("previous"), "inserted")
        .when(F.col("delivered") != F.col("previous"), "updated")
        .otherwise("unchanged")
    )
    merged_df = joined_df.select(
        *keys,
        F.coalesce("delivered", "previous").alias("row"),
        "previous",
        change_type.alias("change"),
    )
    return merged_df.select(*keys, "row.*", "previous", "change")

"""Global sorting and row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.llm.corpus import unique_column_name
from reelwood.runtime import create_local_df

# Spark's monotonically_increasing_id stores the row offset within a partition in this many low bits.
ROW_OFFSET_BITS = 33


def range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``sort_cols`` and sort within each partition.

    The source partition id breaks ties, so a hot key can spread across many partitions. A retried
    task has the same rows and partition id, so it routes them to the same output partitions.
    """
    source_partition_col = unique_column_name(df, "source_partition")
    partitioned = df.withColumn(
        source_partition_col, F.spark_partition_id()
    ).repartitionByRange(*sort_cols, source_partition_col)
    return partitioned.sortWithinPartitions(*sort_cols).drop(source_partition_col)


def add_partition_offsets(
    df: DataFrame, partition_col: str, increments: Mapping[str, Column]
) -> DataFrame:
    """Convert a materialized DataFrame's per-partition counters to global ones, and drop ``partition_col``.

    ``increments`` maps each counter column to its per-row increment. Collects one row per partition to the driver.
    """
    partition_totals = df.groupBy(partition_col).agg(
        *[F.sum(increment).alias(name) for name, increment in increments.items()]
    )
    offsets_col, running_totals, offset_rows = (
        unique_column_name(df, "before"),
        dict.fromkeys(increments, 0),
        [],
    )
    for row in sorted(partition_totals.collect()):
        offset_rows.append(
            {partition_col: row[partition_col], offsets_col: running_totals}
        )
        running_totals = {
            name: total + row[name] for name, total in running_totals.items()
        }
    fields = ", ".join(f"{name}: bigint" for name in increments)
    offsets = create_local_df(
        df.sparkSession,
        offset_rows,
        f"{partition_col} bigint, {offsets_col} struct<{fields}>",
    )
    counters = {name: F.col(name) + F.col(offsets_col)[name] for name in increments}
    return (
        df.join(F.broadcast(offsets), partition_col)
        .withColumns(counters)
        .drop(partition_col, offsets_col)
    )


def with_row_numbers(
    df: DataFrame, sort_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive, zero-based row numbers ordered by ``sort_cols``. Tied rows get adjacent numbers.

    The sorted rows are materialized, so the numbers stay the same when executors are lost.
    """
    partition_col = unique_column_name(df, "sorted_partition")
    numbered = materialize(
        range_partition_and_sort(df, sort_cols).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    numbered = numbered.withColumns(
        {
            partition_col: F.shiftright(output_col, ROW_OFFSET_BITS),
            output_col: F.col(output_col) % (1 << ROW_OFFSET_BITS),
        }
    )
    return add_partition_offsets(numbered, partition_col, {output_col: F.lit(1)})

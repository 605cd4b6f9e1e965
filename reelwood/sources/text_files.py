"""Read text files as numbered lines.

Line order matters: deduplication keeps the last line per key, and dictionary files use line numbers
as codes. Files are still split into blocks and read in parallel, regardless of size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import SharedPath, materialize
from reelwood.operators.joins import lookup_join
from reelwood.runtime import default_settings, create_local_df
from reelwood.sources.tables import repartition_if_small

_BLOCK_KEY_COLUMNS = ["file_path", "block_start"]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def with_scan_order(lines: DataFrame) -> DataFrame:
    """Add ``scan_id``, which increases by one per line within each file block."""
    return lines.withColumn("scan_id", F.monotonically_increasing_id())


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from files or folders, adding file_path, block_start and scan_id.

    The only line separator is a line feed; carriage returns are preserved in the text.
    """
    # Cap file listing parallelism; by default, Spark would launch one task per folder.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with default_settings(spark, listing_settings):
        return with_scan_order(
            _with_file_metadata(
                spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
            )
        )


def stream_lines(
    spark: SparkSession, folder: str, options: Mapping[str, int]
) -> DataFrame:
    """Stream lines from files arriving in a folder; callers must apply :func:`with_scan_order` to each micro-batch."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(folder, lineSep="\n")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add file_name, line_no (within each file) and line_id (across files in path order), both 1-based.

    ``lines`` must be the complete, unfiltered scan. It is materialized first because Spark may split
    the files differently on a second scan. Cumulative counts are computed on the driver from one row
    per block, which is no larger than the block list that Spark already holds to plan the scan.
    """
    lines = materialize(lines)
    block_stats = lines.groupBy(_BLOCK_KEY_COLUMNS).agg(
        F.count("*").alias("lines"), F.min("scan_id").alias("first_id")
    )
    block_stats = block_stats.toArrow().to_pandas().sort_values(_BLOCK_KEY_COLUMNS)
    base_offset = 1 - block_stats["lines"] - block_stats["first_id"]
    offsets = block_stats[_BLOCK_KEY_COLUMNS].assign(
        to_line_no=block_stats.groupby("file_path")["lines"].cumsum() + base_offset,
        to_line_id=block_stats["lines"].cumsum() + base_offset,
    )
    schema = (
        "file_path string, block_start bigint, to_line_no bigint, to_line_id bigint"
    )
    joined_df = lookup_join(
        lines,
        create_local_df(lines.sparkSession, offsets.to_dict("records"), schema),
        _BLOCK_KEY_COLUMNS,
    )
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return joined_df.withColumns(
        {
            "file_name": F.url_decode(encoded_name),
            "line_no": F.col("scan_id") + F.col("to_line_no"),
            "line_id": F.col("scan_id") + F.col("to_line_id"),
        }
    ).drop(*_BLOCK_KEY_COLUMNS, "scan_id", "to_line_no", "to_line_id")


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read and materialize a text file or folder, returning line_id, file_name and line.

    ``parse`` may add columns before materialization, but must not drop any rows.
    """
    lines = repartition_if_small(scan_lines(spark, [path]), SharedPath(spark, path))
    numbered_df = number_lines(parse(lines) if parse else lines)
    return numbered_df.select(
        "line_id",
        "file_name",
        *numbered_df.drop("line_id", "file_name", "line_no").columns,
    )

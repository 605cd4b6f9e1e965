"""Import job that converts raw text files into the input tables for downstream jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwood.files import SharedPath
from reelwood.functions.columns import flag_rejected_rows
from reelwood.operators.changes import get_latest_per_key
from reelwood.operators.features.user_features import FeatureLayout
from reelwood.operators.numbering import number_rows
from reelwood.runtime import create_local_df, run_concurrently
from reelwood.schemas import SCHEMAS
from reelwood.sources import deliveries
from reelwood.sources.deliveries import LINE_COLUMNS, delivered_lines
from reelwood.sources.tables import IMPORT_LOG, Tables
from reelwood.stores.output import Output
from reelwood.stores.tables import CommitLog

MAX_RATING = 2**31 - 1
MOVIE_DETAIL_COLUMNS = ("title", "release_date", "video_date", "url")

_IMPORT_COUNTS_SCHEMA = "table_name string, lines bigint, refused bigint, stored bigint"

Parser = Callable[[DataFrame], DataFrame]


def _parse_ratings(lines: DataFrame) -> DataFrame:
    epoch_seconds = F.regexp_extract(
        "line", r"\A(?:[^\t]*+\t){3}([0-9]{1,11})(?:\t|\z)", 1
    ).try_cast("bigint")
    parsed_df = flag_rejected_rows(
        deliveries.parse_rating_lines(lines),
        rating_too_large=F.col("rating") > MAX_RATING,
    )
    return parsed_df.withColumns(
        {"rating_seq": F.col("line_id"), "rated_at": F.timestamp_seconds(epoch_seconds)}
    )


def _parse_viewers(lines: DataFrame) -> DataFrame:
    return deliveries.viewer_fields(lines).withColumn("viewer_seq", F.col("line_id"))


def _parse_movies(lines: DataFrame) -> DataFrame:
    def extract_field(position: int) -> Column:
        # Legacy catalogs may contain invalid UTF-8, which Parquet strings do not allow.
        return F.make_valid_utf8(F.split_part("line", F.lit("|"), F.lit(position)))

    detail_columns = {
        name: extract_field(position)
        for position, name in enumerate(MOVIE_DETAIL_COLUMNS, start=2)
    }
    return deliveries.parse_movie_lines(lines).withColumns(detail_columns)


def _parse_occupations(lines: DataFrame) -> DataFrame:
    """Parse occupations, rejecting all but the last file because each is a full dictionary snapshot."""
    last_file = lines.agg(F.max_by("file_name", "line_id")).scalar()
    numbered_df = number_rows(lines, ["file_name"], "line_id")
    reason = F.when(F.col("file_name") != last_file, "earlier_dictionary")
    return numbered_df.withColumns(
        {"line_no": F.col("position"), "occupation": F.col("line"), "reason": reason}
    )


def _write_table(
    parent: SharedPath, name: str, parsed_df: DataFrame, dedup_key: str | None
) -> DataFrame:
    """Write the valid rows as an input table, keeping only the latest per ``dedup_key`` if one is given."""
    schema = StructType.fromDDL(SCHEMAS[name])
    folder = str(parent / f"{name}.parquet")
    valid_df = parsed_df.where(F.isnull("reason"))
    if dedup_key:
        valid_df = get_latest_per_key(
            valid_df,
            [dedup_key],
            "line_id",
            [column for column in schema.names if column != dedup_key],
        )
    valid_df.to(schema).write.parquet(folder)
    return parent.spark.read.schema(schema).parquet(folder)


def import_text_files(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    rating_files: str | None = None,
    viewer_files: str | None = None,
    movie_files: str | None = None,
    occupation_files: str | None = None,
) -> DataFrame:
    """Import rating, viewer, movie and occupation text files into a folder of input tables.

    ``output`` can then be passed to other jobs as their ``tables``. Line order is preserved as sequence
    numbers, and movies are deduplicated by keeping the last line per movie. Viewer attributes remain
    strings and are validated by downstream jobs.

    The four tables atomically replace those of the previous import, so an interrupted import is safe
    to rerun. A feature layout that covers all imported movies is stored with them; if it differs from
    the previous layout, profiles must be rebuilt and forests retrained.

    Returns the number of lines read, rejected and stored for each table.
    """
    inputs = Tables(spark, tables)
    out = Output(spark, output)
    folder = out.folder.new_child("import")
    import_log = CommitLog(out.folder / IMPORT_LOG)

    def import_table(
        name: str, parse: Parser, files: str | None, dedup_key: str | None = None
    ) -> dict[str, Any]:
        lines = delivered_lines(inputs, name, files)
        parsed_df = parse(lines)
        stored_df = _write_table(folder, name, parsed_df, dedup_key)
        rejected_df = out.quarantine(name, parsed_df.select(*LINE_COLUMNS, "reason"))
        return {
            "table_name": name,
            "lines": lines.count(),
            "refused": rejected_df.count(),
            "stored": stored_df.count(),
        }

    counts = run_concurrently(
        spark,
        lambda: import_table("ratings", _parse_ratings, rating_files),
        lambda: import_table("viewers", _parse_viewers, viewer_files),
        lambda: import_table(
            "movies", _parse_movies, movie_files, dedup_key="movie_id"
        ),
        lambda: import_table("occupations", _parse_occupations, occupation_files),
    )
    layout = FeatureLayout.above(Tables(spark, str(folder)).read("movies"))
    import_log.add(import_log.latest(), folder=folder.name, layout_base=layout.base)
    return create_local_df(spark, counts, _IMPORT_COUNTS_SCHEMA)

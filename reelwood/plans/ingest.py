"""Jobs that ingest delivered text files and merge them into stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import SharedPath
from reelwood.operators.changes import merge_changes
from reelwood.operators.features.ratings import RATING_KEY, reject_unknown_movies
from reelwood.operators.features.viewers import ATTRIBUTES
from reelwood.plans.inputs import Inputs
from reelwood.runtime import run_concurrently
from reelwood.sources import deliveries
from reelwood.sources.deliveries import LINE_COLUMNS, delivered_lines, last_delivered
from reelwood.stores.output import Output
from reelwood.stores.tables import KeyedTable


def _ingest(
    out: Output, table_name: str, parsed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Write valid lines to a typed table, quarantine the rest, and return all lines with their status."""
    valid, rejected = run_concurrently(
        out.spark,
        lambda: out.write(
            table_name, parsed.where(F.isnull("reason")).select("line_id", *columns)
        ),
        lambda: out.quarantine(table_name, parsed.select(*LINE_COLUMNS, "reason")),
    )
    return valid.select("line_id", F.lit("ok").alias("status"), *columns).unionByName(
        rejected.select("line_id", F.col("reason").alias("status")),
        allowMissingColumns=True,
    )


def ingest_rating_files(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load tab-separated rating files into a typed table and quarantine invalid lines.

    A valid line starts with three integers: user id, movie id and rating. Referential integrity is not
    checked here. Returns every line with its status: 'ok' or the rejection reason.
    """
    parsed = deliveries.parse_rating_lines(
        delivered_lines(Inputs(spark, tables), "ratings", files)
    )
    return _ingest(
        Output(spark, output), "delivered_ratings", parsed, [*RATING_KEY, "rating"]
    )


def ingest_viewer_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load pipe-delimited viewer files as encoded attributes, drop zip codes and quarantine invalid lines.

    A valid line has a numeric id and age, gender M or F, and an occupation in the lookup table. Returns
    every line with its status: 'ok' or the first validation error.
    """
    inputs = Inputs(spark, tables)
    parsed = deliveries.parse_viewer_lines(
        delivered_lines(inputs, "viewers", files), inputs.read("occupations")
    )
    return _ingest(
        Output(spark, output), "delivered_viewers", parsed, ["user_id", *ATTRIBUTES]
    )


def ingest_occupation_files(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load occupation lookup files into one table, using line numbers as occupation codes.

    Each file is numbered independently, including its blank lines. Returns each file's occupations
    with their codes; duplicates use the line number of the last occurrence.
    """
    lines = delivered_lines(Inputs(spark, tables), "occupations", files)
    return Output(spark, output).write(
        "occupation_codes", deliveries.occupation_dictionaries(lines)
    )


def _merge(
    out: Output,
    folder: SharedPath,
    keys: Sequence[str],
    load_initial: Callable[[], DataFrame],
    parsed: DataFrame,
) -> DataFrame:
    """Upsert a delivery into a stored table, seeding it from ``load_initial`` on the first run.

    The upsert writes only the delivered rows. The diff against the previous snapshot is evaluated
    lazily, when the caller reads the result.
    """
    table = KeyedTable(folder, keys)
    previous_snapshot, _ = run_concurrently(
        out.spark,
        lambda: table.read() if table.exists() else table.replace(load_initial()),
        lambda: out.quarantine_delivery(
            f"delivered_{folder.name}", parsed.select(*LINE_COLUMNS, "reason")
        ),
    )
    return merge_changes(
        previous_snapshot, table.upsert(last_delivered(parsed, keys)), keys
    )


def ingest_movie_files(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Upsert genre flags from pipe-delimited movie files into a stored copy of the catalog.

    Uses the last valid line for each movie. Returns the full catalog, with each movie marked 'inserted',
    'updated' or 'unchanged'.
    """
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    parsed = deliveries.parse_movie_lines(delivered_lines(inputs, "movies", files))
    return _merge(
        out, out.folder / "movies", ["movie_id"], lambda: inputs.movies, parsed
    ).drop("previous")


def merge_ratings(
    inputs: Inputs, out: Output, folder: SharedPath, files: str | None
) -> DataFrame:
    """Upsert a delivery into the ``ratings`` table under ``folder``."""

    def load_initial() -> DataFrame:
        return inputs.counted_ratings.select(
            *RATING_KEY, F.col("rating").cast("bigint")
        )

    parsed = deliveries.parse_rating_lines(delivered_lines(inputs, "ratings", files))
    return _merge(
        out,
        folder / "ratings",
        RATING_KEY,
        load_initial,
        reject_unknown_movies(parsed, inputs.movies),
    )


def merge_viewers(
    inputs: Inputs, out: Output, folder: SharedPath, files: str | None
) -> DataFrame:
    """Upsert a delivery into the ``viewers`` table under ``folder``."""
    parsed = deliveries.parse_viewer_lines(
        delivered_lines(inputs, "viewers", files), inputs.read("occupations")
    )
    return _merge(
        out, folder / "viewers", ["user_id"], lambda: inputs.viewer_attributes, parsed
    )


def merge_rating_delivery(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Upsert delivered rating files into the latest ratings table; incoming ratings always take precedence.

    The first run seeds the table from the rating log. Invalid lines and unknown movies are quarantined.
    Returns every rating with its previous value, marked 'inserted', 'updated' or 'unchanged'.
    """
    out = Output(spark, output)
    merged = merge_ratings(Inputs(spark, tables), out, out.folder, files)
    return merged.select(
        *RATING_KEY,
        "rating",
        F.col("previous.rating").alias("previous_rating"),
        "change",
    )


def merge_viewer_delivery(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Upsert delivered viewer files into the stored attributes; invalid lines never overwrite existing rows.

    The first run seeds the table from the viewers input. Returns every user's attributes, marked 'inserted',
    'updated' or 'unchanged'.
    """
    out = Output(spark, output)
    return merge_viewers(Inputs(spark, tables), out, out.folder, files).drop("previous")

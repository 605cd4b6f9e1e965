"""Streaming jobs that consume ratings.

An updated rating must retract the previous one, however old it is, so these jobs store the latest
rating per user and movie in a table and look up only the keys affected by each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.operators.changes import get_latest_per_key
from reelwood.operators.features.ratings import (
    RATING_KEY,
    counted_ratings,
    reject_unknown_movies,
)
from reelwood.operators.features.user_features import compute_genre_preferences
from reelwood.plans.inputs import Inputs
from reelwood.runtime import cached, run_concurrently
from reelwood.sources.deliveries import LINE_COLUMNS, parse_rating_lines
from reelwood.sources.text_files import number_lines, stream_lines, with_scan_order
from reelwood.stores.output import Output
from reelwood.stores.tables import KeyedTable
from reelwood.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_current_state,
    run_stream,
)

# Text file lines are ordered by batch first; each batch reserves a line ID range of this size.
LINE_IDS_PER_BATCH = 2**40


def stream_user_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    arrivals: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each user's rating count and genre averages as ratings arrive.

    An updated rating replaces the previous one, and a stale rating has no effect. Returns the current
    features for every user with a rating.
    """
    inputs = Inputs(spark, tables, ratings=arrivals)
    out = Output(spark, output)
    ratings_table = KeyedTable(
        out.folder / "latest_ratings", RATING_KEY, order=["rating_seq"]
    )
    features_table = KeyedTable(out.folder / "user_tastes", ["user_id"])

    def update_features(ratings_df: DataFrame, batch_id: int) -> None:
        affected_user_ratings_df = ratings_table.upsert_into_groups(
            counted_ratings(ratings_df, inputs.movies), ["user_id"], batch_id
        )
        features_table.upsert(
            compute_genre_preferences(affected_user_ratings_df, inputs.movies).drop(
                "genre_sums"
            ),
            batch_id,
        )

    run_stream(
        inputs.stream("ratings", pace.source_options(spark)).drop("rated_at"),
        out,
        pace,
        update_features,
        read_once=True,
    )
    return read_current_state(
        features_table, "user_id bigint, ratings bigint, genre_averages array<double>"
    )


def _compute_count_deltas(
    incoming_df: DataFrame, ratings_table: KeyedTable
) -> DataFrame:
    """Return the net change in rater count per movie and rating caused by the incoming ratings."""
    existing_df = (
        ratings_table.read_matching(incoming_df.select(*RATING_KEY))
        if ratings_table.exists()
        else incoming_df.limit(0)
    )
    existing_df = existing_df.select(
        *RATING_KEY,
        F.col("line_id").alias("held_line_id"),
        F.col("rating").alias("held_rating"),
    )
    updates_df = incoming_df.join(existing_df, list(RATING_KEY), "left").where(
        "held_line_id IS NULL OR line_id > held_line_id"
    )
    deltas_df = updates_df.selectExpr(
        "movie_id", "stack(2, rating, 1, held_rating, -1) AS (rating, step)"
    ).dropna()
    return deltas_df.groupBy("movie_id", "rating").agg(F.sum("step").alias("raters"))


def stream_rating_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    files: str | None = None,
    arrivals: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each movie's label counts as rating files are delivered.

    If ``files`` is set, reads text files from it, with later arrivals taking precedence. Otherwise reads
    Parquet files of delivery lines, which are ordered by their own line IDs. Returns the current number
    of users per movie and rating.
    """
    inputs = Inputs(spark, tables, delivery_lines=arrivals)
    out = Output(spark, output)
    ratings_table = KeyedTable(
        out.folder / "latest_ratings", RATING_KEY, order=["line_id"]
    )
    counts_table = KeyedTable(
        out.folder / "label_counts", ["movie_id", "rating"], totals=["raters"]
    )

    def upsert_ratings(parsed_df: DataFrame, batch_id: int) -> None:
        # Commit the counts first: the deltas are computed against the ratings from before this batch.
        with cached(
            get_latest_per_key(
                parsed_df.where(F.isnull("reason")), RATING_KEY, "line_id", ["rating"]
            )
        ) as incoming_df:
            counts_table.upsert(
                _compute_count_deltas(incoming_df, ratings_table), batch_id
            )
            ratings_table.upsert(incoming_df, batch_id)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        if files:
            lines_df = number_lines(with_scan_order(lines_df))
            lines_df = lines_df.withColumn(
                "line_id", F.col("line_id") + batch_id * LINE_IDS_PER_BATCH
            )
        parsed_df = reject_unknown_movies(parse_rating_lines(lines_df), inputs.movies)
        run_concurrently(
            spark,
            lambda: upsert_ratings(parsed_df, batch_id),
            lambda: out.quarantine(
                "delivered_ratings", parsed_df.select(*LINE_COLUMNS, "reason"), batch_id
            ),
        )

    options = pace.source_options(spark)
    if files:
        stream_df = stream_lines(spark, files, options)
    else:
        stream_df = inputs.stream("delivery_lines", options).where(
            F.col("file_kind") == "ratings"
        )
    run_stream(stream_df, out, pace, process_batch)
    return read_current_state(
        counts_table, "movie_id bigint, rating bigint, raters bigint"
    ).where(F.col("raters") > 0)

"""Jobs that build user features from the rating log and viewer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.operators.changes import merge_changes
from reelwood.operators.features import ratings
from reelwood.operators.features.feature_statistics import feature_arity
from reelwood.operators.features.indexing import MAX_CATEGORIES
from reelwood.operators.features.user_features import FeatureLayout, build_feature_rows
from reelwood.operators.features.viewers import invalid_viewers
from reelwood.plans.inputs import Inputs
from reelwood.runtime import run_concurrently
from reelwood.sources.deliveries import (
    delivered_lines,
    last_delivered,
    parse_movie_lines,
)
from reelwood.stores.output import Output


def validate_training_inputs(
    spark: SparkSession, tables: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Find rating and viewer rows that are invalid for training; with ``strict``, raise if any exist.

    Invalid rows are quarantined in full. Returns each row's source table, sequence number and first
    validation error. Outlier ratings and users missing from the viewers table are not errors.
    """
    rejected_ratings, rejected_viewers = Inputs(spark, tables).quarantine_invalid_rows(
        Output(spark, output)
    )
    invalid = rejected_ratings.selectExpr(
        "'ratings' AS source", "rating_seq AS seq", "reason"
    ).union(rejected_viewers.selectExpr("'viewers'", "viewer_seq", "reason"))
    if strict and (count := invalid.count()):
        raise ValueError(
            f"{count} input rows are invalid; they are in the quarantine with their reasons"
        )
    return invalid


def latest_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest valid rating for each user and movie, with its version count.

    A valid row has a user, a rating and a movie in the catalog. Rows are ordered by arrival because
    source timestamps are unreliable. Duplicate deliveries of a row count as one version.
    """
    inputs = Inputs(spark, tables)
    return ratings.rating_history(inputs.read("ratings"), inputs.movies)


def viewer_side_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Encode each user's age, gender and occupation as numbers, and quarantine invalid rows.

    Returns one row per user, with all attributes taken from their latest valid record.
    """
    inputs = Inputs(spark, tables)
    Output(spark, output).quarantine("viewers", invalid_viewers(inputs.checked_viewers))
    return inputs.viewer_attributes


def user_genre_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each user's rating count and genre preferences.

    Returns one row per user and genre. A genre's rating sum is divided by the user's total rating count,
    so the average reflects both how often and how highly they rate the genre.
    """
    genre_profiles = Inputs(spark, tables).tastes
    return genre_profiles.select(
        "user_id", "ratings", F.posexplode("genre_sums").alias("genre", "total")
    ).select(
        "user_id",
        (F.col("genre") + 1).alias("genre_no"),
        "ratings",
        F.col("total").cast("bigint").alias("genre_sum"),
        (F.col("total") / F.col("ratings")).alias("genre_average"),
    )


def user_features_long(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each rater's ratings, attributes, rating count and genre averages as a long-format table.

    Returns user_id, feature_id and value, without rounding or dropping zeros. For raters missing from
    the viewers table, only the three viewer attributes are omitted.
    """
    return Output(spark, output).write(
        "user_features", Inputs(spark, tables).user_features
    )


def user_features_grown_catalog(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Rebuild user features after a movie delivery, shifting reserved feature ids to avoid collisions.

    Movie ids are used as feature ids, so all other feature ids must exceed the maximum movie id.
    Also writes a feature dictionary. Returns the features with their kind.
    """
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    movie_updates = last_delivered(
        parse_movie_lines(delivered_lines(inputs, "movies", files)), ["movie_id"]
    )
    movies = materialize(
        merge_changes(inputs.movies, movie_updates, ["movie_id"]).select(
            "movie_id", "genre_flags"
        )
    )
    layout = FeatureLayout.above(movies)
    feature_rows = build_feature_rows(
        inputs.last_ratings, movies, inputs.viewer_attributes, layout
    )
    features, _ = run_concurrently(
        spark,
        lambda: out.write("user_features", feature_rows),
        lambda: out.write("feature_dictionary", layout.dictionary(movies)),
    )
    return features.select(
        "user_id", "feature_id", layout.kind(F.col("feature_id")).alias("kind"), "value"
    )


def feature_arity_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cardinality of each user feature and flag categorical features.

    Missing values are treated as 0. Returns each feature's number of users with a nonzero value and
    its distinct count, which is exact in this implementation.
    """
    inputs = Inputs(spark, tables)
    arity = feature_arity(inputs.user_features, inputs.layout.count_id)
    distinct_count = F.col("distinct_values")
    is_categorical = (distinct_count <= MAX_CATEGORIES).alias("categorical")
    return arity.select(
        "feature_id",
        "nonzero_users",
        is_categorical,
        distinct_count.alias("distinct_estimate"),
    )

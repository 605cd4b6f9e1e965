"""Validate and deduplicate ratings: require a user, a rating and a known movie; keep the latest per user and movie."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwood.functions.columns import first_rejection_reason, flag_rejected_rows
from reelwood.operators.changes import get_latest_per_key
from reelwood.operators.joins import lookup_join
from reelwood.operators.numbering import number_rows

RATING_KEY = ("user_id", "movie_id")


def _flag_known_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return lookup_join(
        ratings,
        movies.select("movie_id", F.lit(True).alias("known")),
        ["movie_id"],
        "left",
    )


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each row of the rating log, null if it is valid."""
    reason = first_rejection_reason(
        no_user=F.isnull("user_id"),
        unknown_movie=F.isnull("known"),
        no_rating=F.isnull("rating"),
    )
    return _flag_known_movies(ratings, movies).select(
        *ratings.columns, reason.alias("reason")
    )


def invalid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct invalid rows of the rating log, with all their columns and the rejection reason."""
    return validate_ratings(ratings, movies).where(F.isnotnull("reason")).distinct()


def reject_unknown_movies(parsed: DataFrame, movies: DataFrame) -> DataFrame:
    """Flag well-formed incoming ratings as rejected if their movie is not in the catalogue."""
    return flag_rejected_rows(
        _flag_known_movies(parsed, movies), unknown_movie=F.isnull("known")
    ).select(parsed.columns)


def _drop_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.dropna(subset=[*RATING_KEY, "rating"])


def _filter_known_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return lookup_join(ratings, movies.select("movie_id"), ["movie_id"], "left_semi")


def last_ratings(ratings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the latest non-null rating and its rating_seq per user and movie, including unknown movies."""
    return get_latest_per_key(
        _drop_incomplete_ratings(ratings), RATING_KEY, "rating_seq", ["rating"], tasks
    )


def filter_to_raters_of_movies(
    latest_ratings: DataFrame, movie_ids: Collection[int]
) -> DataFrame:
    """Keep all :func:`last_ratings` of users who rated any of the movies. Input partitioned by user is not shuffled."""
    has_rated_any = F.max(F.col("movie_id").isin(*movie_ids)).over(
        Window.partitionBy("user_id")
    )
    return (
        latest_ratings.withColumn("wanted", has_rated_any)
        .where("wanted")
        .drop("wanted")
    )


def counted_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the :func:`last_ratings` of the movies in the catalogue."""
    return last_ratings(_filter_known_movies(ratings, movies))


def rating_history(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, with its timestamp and number of ``versions``."""
    return (
        _filter_known_movies(_drop_incomplete_ratings(ratings), movies)
        .distinct()
        .groupBy(*RATING_KEY)
        .agg(
            F.max_by("rating", "rating_seq").alias("rating"),
            F.max("rating_seq").alias("rating_seq"),
            F.max_by("rated_at", "rating_seq").alias("rated_at"),
            F.count("*").alias("versions"),
        )
    )


def rank_raters_by_arrival(latest_ratings: DataFrame) -> DataFrame:
    """Rank each movie's raters in arrival order; position p of n gets weight n - p + 1."""
    return number_rows(latest_ratings, ["movie_id"], "rating_seq").select(
        "movie_id",
        "user_id",
        "position",
        F.col("group_size").alias("raters"),
        (F.col("group_size") - F.col("position") + 1).alias("weight"),
    )

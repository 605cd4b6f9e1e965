"""Build per-user features in a single feature id space.

Features are derived from a *rater* row: user_id; ``rated``, the user's latest valid ratings sorted by
movie id; their count, ``ratings``; ``genre_sums``; the nullable viewer attributes; and
``layout_base``, from which downstream steps compute the feature ids. A user has at most one rating per
movie, so the row size is bounded by the catalogue size, however active the user is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.functions.numbers import two_decimals
from reelwood.operators.features.viewers import ATTRIBUTES
from reelwood.operators.joins import lookup_join

GENRES = 19
# Movie ids are used directly as feature ids. Age, gender and occupation start at 1700, the rating
# count is 1800, and the genre averages are 1801 to 1819.
FIRST_RESERVED_ID = 1700
COUNT_OFFSET = 100
ATTRIBUTE_KINDS = ("age", "gender", "occupation")


@dataclass(frozen=True)
class FeatureLayout:
    """The feature id ranges reserved for user-level features, above all movie ids."""

    base: int = FIRST_RESERVED_ID

    @classmethod
    def above(cls, movies: DataFrame) -> FeatureLayout:
        """Return the default layout, shifted above the highest movie id if necessary."""
        max_movie_id = movies.agg(F.max("movie_id")).collect()[0][0] or 0
        return cls(max(FIRST_RESERVED_ID, max_movie_id + 1))

    @property
    def attribute_ids(self) -> range:
        return range(self.base, self.base + len(ATTRIBUTES))

    @property
    def count_id(self) -> int:
        return self.base + COUNT_OFFSET

    @property
    def width(self) -> int:
        """The highest feature id."""
        return self.count_id + GENRES

    @property
    def taste_ids(self) -> range:
        """The feature ids of the rating count and the genre averages."""
        return range(self.count_id, self.width + 1)

    def descriptive_ids(self) -> Column:
        """Return the ids of all features other than ratings, as an array."""
        return F.concat(id_array(self.attribute_ids), id_array(self.taste_ids))

    def require_room_for(self, movies: DataFrame) -> None:
        """Raise ValueError if a movie id is outside 1 to base - 1, to prevent feature id collisions."""
        out_of_range = (
            movies.where(~F.col("movie_id").between(1, self.base - 1))
            .select("movie_id")
            .take(1)
        )
        if out_of_range:
            raise ValueError(
                f"movie id {out_of_range[0].movie_id} collides with the reserved feature ids: "
                f"movie ids must lie from 1 to {self.base - 1}"
            )

    def kind(self, feature_id: Column) -> Column:
        kind = F.when(feature_id < self.base, "rating")
        for attribute_id, name in zip(self.attribute_ids, ATTRIBUTE_KINDS):
            kind = kind.when(feature_id == attribute_id, name)
        return kind.when(feature_id == self.count_id, "count").otherwise("genre")

    def dictionary(self, movies: DataFrame) -> DataFrame:
        """Return every feature id with its kind and the corresponding movie_id or genre_no."""
        reserved_ids = movies.sparkSession.range(1, numPartitions=1).select(
            F.explode(self.descriptive_ids())
        )
        all_ids = movies.select(F.col("movie_id").alias("feature_id")).union(
            reserved_ids
        )
        feature_id = F.col("feature_id")
        return all_ids.select(
            feature_id,
            self.kind(feature_id).alias("kind"),
            F.when(feature_id < self.base, feature_id).alias("movie_id"),
            F.when(feature_id > self.count_id, feature_id - self.count_id)
            .cast("int")
            .alias("genre_no"),
        )


def id_array(ids: range) -> Column:
    return F.expr(f"sequence({ids.start}L, {ids.stop - 1}L)")


def attribute_ids() -> Column:
    """Return the feature ids of a rater's attributes."""
    return F.expr(f"sequence(layout_base, layout_base + {len(ATTRIBUTES) - 1})")


def taste_ids() -> Column:
    """Return the feature ids of a rater's rating count and genre averages."""
    return F.expr(
        f"sequence(layout_base + {COUNT_OFFSET}, layout_base + {COUNT_OFFSET + GENRES})"
    )


def collect_movie_ids(df: DataFrame) -> list[int]:
    """Collect the distinct movie ids. Expects only known movies, so the catalogue size bounds the result."""
    return [row.movie_id for row in df.select("movie_id").distinct().collect()]


def _with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep the ratings of known movies and add a genre bitmask. Expects one rating per user and movie."""
    bitmask_sql = " + ".join(
        f"shiftleft(genre_flags[{genre}], {genre})" for genre in range(GENRES)
    )
    genres = movies.selectExpr("movie_id", f"{bitmask_sql} AS genres")
    return lookup_join(
        ratings.select("user_id", "movie_id", "rating"), genres, ["movie_id"]
    )


def repartition_by_user(df: DataFrame, tasks: int | None) -> DataFrame:
    """Repartition by user_id into ``tasks`` partitions, or let Spark choose the number if None."""
    return df.repartition(tasks, "user_id") if tasks else df.repartition("user_id")


def _aggregate_by_user(
    ratings_with_genres: DataFrame, *extra_aggs: Column, tasks: int | None = None
) -> DataFrame:
    """Compute the given aggregates, the rating count and genre_sums for each user.

    Repartitioning first shuffles raw ratings; groupBy alone would shuffle a partial aggregate of 19
    sums for nearly every rating. Doubles hold the sums exactly, and an extreme rating cannot overflow them.
    """
    sums_sql = ", ".join(
        f"sum(double(getbit(genres, {genre}) * rating))" for genre in range(GENRES)
    )
    preference_aggs = [
        F.count("*").alias("ratings"),
        F.expr(f"array({sums_sql})").alias("genre_sums"),
    ]
    return (
        repartition_by_user(ratings_with_genres, tasks)
        .groupBy("user_id")
        .agg(*extra_aggs, *preference_aggs)
    )


def compute_genre_preferences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, genre_sums and genre_averages for each user."""
    return _aggregate_by_user(_with_genres(ratings, movies)).withColumn(
        "genre_averages", genre_averages()
    )


def aggregate_raters(
    ratings: DataFrame,
    movies: DataFrame,
    attributes: DataFrame,
    layout: FeatureLayout,
    tasks: int | None = None,
) -> DataFrame:
    """Build one rater row per user who has rated a known movie, in ``tasks`` partitions if given."""
    sorted_ratings = F.sort_array(
        F.collect_list(F.struct("movie_id", "rating", "genres"))
    ).alias("rated")
    # Co-partition both sides so the join does not shuffle the raters again.
    attributes = repartition_by_user(attributes, tasks) if tasks else attributes
    raters = _aggregate_by_user(
        _with_genres(ratings, movies), sorted_ratings, tasks=tasks
    ).join(attributes, "user_id", "left")
    return raters.withColumn("layout_base", F.lit(layout.base).cast("bigint"))


def genre_averages() -> Column:
    """Divide each genre's sum by the user's total rating count, not by the count for that genre."""
    return F.expr(
        f"array({', '.join(f'genre_sums[{genre}] / ratings' for genre in range(GENRES))})"
    )


def if_attributes_known(array: Column) -> Column:
    """Return ``array`` if the rater's attributes are known, otherwise an empty array."""
    return F.when(F.isnotnull("age"), array).otherwise(F.array())


def raw_features(value_type: str = "double") -> tuple[Column, Column]:
    """Return the ids and values of a rater's non-derived features: ratings and attributes."""
    array_type = f"array<{value_type}>"
    return (
        F.concat("rated.movie_id", if_attributes_known(attribute_ids())),
        F.concat(
            F.col("rated.rating").cast(array_type),
            if_attributes_known(F.array(*ATTRIBUTES).cast(array_type)),
        ),
    )


def with_feature_vector(raters: DataFrame, *, as_written: bool = False) -> DataFrame:
    """Add all of a rater's features as feature_ids and feature_values, including zeros.

    With ``as_written``, genre averages are rounded to two decimals to match training lines and profiles.
    """
    ids, values = raw_features()
    averages = (
        F.transform(genre_averages(), two_decimals).cast("array<double>")
        if as_written
        else genre_averages()
    )
    return raters.withColumns(
        {
            "feature_ids": F.concat(ids, taste_ids()),
            "feature_values": F.concat(
                values, F.array(F.col("ratings").cast("double")), averages
            ),
        }
    )


def build_feature_rows(
    ratings: DataFrame, movies: DataFrame, attributes: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Return features in long format (user_id, feature_id, value) for each user who has rated a known movie."""
    ratings_with_genres = _with_genres(ratings, movies)
    entries = F.arrays_zip(
        layout.descriptive_ids(),
        F.concat(
            F.array(*ATTRIBUTES, "ratings").cast("array<double>"), genre_averages()
        ),
    )
    user_features = _aggregate_by_user(ratings_with_genres).join(
        attributes, "user_id", "left"
    )
    user_features = user_features.select(
        "user_id", F.inline(entries).alias("feature_id", "value")
    ).where(F.isnotnull("value"))
    return user_features.union(
        ratings_with_genres.select("user_id", "movie_id", "rating")
    )


def descriptive_features() -> Column:
    """Return a rater's attributes (0 if unknown), rating count and genre averages as a dense vector."""
    attributes = [F.coalesce(name, F.lit(0)) for name in ATTRIBUTES]
    return F.concat(
        F.array(*attributes, "ratings").cast("array<double>"), genre_averages()
    )


def format_features(separator: str) -> Column:
    """Format all of a rater's features as ``id:value`` in ascending id order; genre averages have two decimals."""
    ids, values = raw_features("string")
    entries = F.zip_with(
        F.concat(ids, taste_ids()).cast("array<string>"),
        F.concat(
            values,
            F.array(F.col("ratings").cast("string")),
            F.transform(genre_averages(), two_decimals),
        ),
        lambda id_, value: F.concat(id_, F.lit(":"), value),
    )
    return F.array_join(entries, separator)

"""Job inputs: the source tables and the shared DataFrames derived from them."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.files import SharedPath
from reelwood.operators.features import profiles, ratings, viewers
from reelwood.operators.features.user_features import (
    FIRST_RESERVED_ID,
    FeatureLayout,
    build_feature_rows,
    aggregate_raters,
    compute_genre_preferences,
)
from reelwood.operators.models.tables import Models
from reelwood.runtime import RATINGS_PER_TASK, run_concurrently
from reelwood.sources.tables import Tables
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output
from reelwood.stores.profiles import ProfileStore


class Inputs(Tables):
    """Input tables for a single job run; the plan for each derived DataFrame is built at most once."""

    @cached_property
    def movies(self) -> DataFrame:
        return self.read("movies").select("movie_id", "genre_flags")

    @cached_property
    def layout(self) -> FeatureLayout:
        """The feature layout stored with the tables, or the default. Raises if the movie catalog does not fit."""
        layout = FeatureLayout(self.last_import.get("layout_base", FIRST_RESERVED_ID))
        layout.require_room_for(self.movies)
        return layout

    @cached_property
    def last_ratings(self) -> DataFrame:
        return ratings.last_ratings(self.read("ratings"))

    @cached_property
    def counted_ratings(self) -> DataFrame:
        return ratings.counted_ratings(self.read("ratings"), self.movies)

    @cached_property
    def checked_viewers(self) -> DataFrame:
        return viewers.validate_viewers(self.read("viewers"), self.read("occupations"))

    @cached_property
    def viewer_attributes(self) -> DataFrame:
        return viewers.viewer_attributes(self.checked_viewers)

    @cached_property
    def rater_tasks(self) -> int | None:
        """The number of tasks for aggregating raters, or None if the default parallelism is enough.

        Spark would size partitions by input bytes, but each small rating row expands into a full training example.
        """
        num_tasks = ceil(self.read("ratings").count() / RATINGS_PER_TASK.of(self.spark))
        return (
            num_tasks
            if num_tasks > self.spark.sparkContext.defaultParallelism
            else None
        )

    def _gather(self, last_ratings: DataFrame) -> DataFrame:
        attributes = viewers.viewer_attributes(self.checked_viewers, self.rater_tasks)
        return aggregate_raters(
            last_ratings, self.movies, attributes, self.layout, self.rater_tasks
        )

    @cached_property
    def raters(self) -> DataFrame:
        return self._gather(
            ratings.last_ratings(self.read("ratings"), self.rater_tasks)
        )

    def raters_of(self, movie_ids: Collection[int] | None) -> DataFrame:
        """Return the raters of any of the given movies (all raters if None), filtering before aggregation."""
        if movie_ids is None:
            return self.raters
        ratings_df = self.read("ratings")
        num_tasks = self.rater_tasks
        if num_tasks:
            # Avoid a semi join: Spark would push it below the repartition, where task size grows with the input.
            filtered_ratings = ratings.filter_to_raters_of_movies(
                ratings.last_ratings(ratings_df, num_tasks), movie_ids
            )
        else:
            users = (
                ratings_df.where(F.col("movie_id").isin(*movie_ids))
                .select("user_id")
                .distinct()
            )
            filtered_ratings = ratings.last_ratings(
                ratings_df.join(users, "user_id", "semi")
            )
        return self._gather(filtered_ratings)

    @cached_property
    def tastes(self) -> DataFrame:
        return compute_genre_preferences(self.last_ratings, self.movies)

    @cached_property
    def user_features(self) -> DataFrame:
        return build_feature_rows(
            self.last_ratings, self.movies, self.viewer_attributes, self.layout
        )

    def quarantine_invalid_rows(self, out: Output) -> list[DataFrame]:
        """Quarantine invalid ratings and viewers, and return both quarantine tables."""
        return run_concurrently(
            self.spark,
            lambda: out.quarantine(
                "ratings", ratings.invalid_ratings(self.read("ratings"), self.movies)
            ),
            lambda: out.quarantine(
                "viewers", viewers.invalid_viewers(self.checked_viewers)
            ),
        )

    def models(self, store_path: str | None = None) -> Models:
        """Load the current models from the model store if given, otherwise from model_catalog and tree_nodes."""
        if store_path:
            return ModelStore(SharedPath(self.spark, store_path)).models()
        return Models(self.read("model_catalog"), self.read("tree_nodes"))

    def flat_models(self, store_path: str | None = None) -> Models:
        """Like :meth:`models`, for jobs that do not need tree nodes."""
        return (
            self.models(store_path)
            if store_path
            else Models.flat(self.read("model_catalog"))
        )

    def profiles(self, store_path: str | None = None) -> DataFrame:
        """Load profiles from the profile store if given, otherwise the latest valid ones from profile_writes."""
        if store_path:
            return (
                ProfileStore(SharedPath(self.spark, store_path))
                .read()
                .select("user_key", "write_seq", "profile")
            )
        return profiles.get_latest_profiles(
            profiles.validate_profile_writes(self.read_for_parsing("profile_writes"))
        )

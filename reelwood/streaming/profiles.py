"""Streaming jobs that consume profile writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.operators.features.profiles import (
    validate_profile_writes,
    get_latest_profiles,
    parse_profile_vectors,
)
from reelwood.operators.scoring import recommendations
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.plans.inputs import Inputs
from reelwood.runtime import run_concurrently
from reelwood.stores.output import Output
from reelwood.stores.profiles import ProfileStore
from reelwood.stores.tables import KeyedTable
from reelwood.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_current_state,
    deduplicate_stream,
    run_stream,
)


def stream_profile_store(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    arrivals: str | None = None,
    profiles: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming writes into the profile store and count the valid writes per key.

    A late-arriving older write never overwrites a newer one, and invalid writes are quarantined.
    Returns the profiles that the stream has written.
    """
    inputs = Inputs(spark, tables, profile_writes=arrivals)
    out = Output(spark, output)
    store = ProfileStore(out.location("profiles", profiles))
    counts_table = KeyedTable(
        out.folder / "write_counts", ["user_key"], totals=["writes"]
    )

    def upsert_profiles(validated_df: DataFrame, batch_id: int) -> None:
        write_counts_df = (
            validated_df.where(F.isnull("reason"))
            .groupBy("user_key")
            .agg(F.count("*").alias("writes"))
        )
        run_concurrently(
            spark,
            lambda: store.apply_writes(validated_df),
            lambda: counts_table.upsert(write_counts_df, batch_id),
            lambda: out.quarantine("profile_writes", validated_df, batch_id),
        )

    stream_df = deduplicate_stream(
        inputs.stream("profile_writes", pace.source_options(spark)), "write_seq"
    )
    run_stream(validate_profile_writes(stream_df), out, pace, upsert_profiles)
    profiles_df = read_current_state(
        store, "user_key string, write_seq bigint, profile string"
    )
    return profiles_df.join(
        read_current_state(counts_table, "user_key string, writes bigint"), "user_key"
    )


def stream_recommendations(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    arrivals: str | None = None,
    models: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh a user's recommended movie whenever their profile changes.

    Recommendations are versioned by the profile's write_seq, so a stale write never overwrites a newer result.
    Returns the current top-ranked movie for each profile.
    """
    inputs = Inputs(spark, tables, profile_writes=arrivals)
    out = Output(spark, output)
    recommendations_table = KeyedTable(
        out.folder / "recommendations", ["user_key"], order=["write_seq"]
    )
    scorer = ForestScorer(inputs.models(models).movie_forests())

    def refresh_recommendations(writes_df: DataFrame, batch_id: int) -> None:
        users_df = parse_profile_vectors(
            get_latest_profiles(validate_profile_writes(writes_df)),
            "user_key",
            "write_seq",
        )
        recommendations_table.upsert(
            recommendations.rank_movies(users_df, scorer, count=1).drop(
                "own_rating", "rank"
            ),
            batch_id,
        )

    stream_df = inputs.stream_for_parsing("profile_writes", pace.source_options(spark))
    run_stream(stream_df, out, pace, refresh_recommendations, read_once=True)
    return read_current_state(
        recommendations_table,
        "user_key string, write_seq bigint, movie_id bigint, predicted_rating double",
    )

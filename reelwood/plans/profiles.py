"""Jobs that write to and read from the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.functions.text_forms import entry_count
from reelwood.functions.vectors import explode_entries
from reelwood.operators.features.profiles import (
    validate_profile_writes,
    compute_profiles,
    parse_profile_vectors,
)
from reelwood.operators.scoring.serving import join_profiles
from reelwood.plans.inputs import Inputs
from reelwood.runtime import cached, run_concurrently
from reelwood.stores.output import Output
from reelwood.stores.profiles import ProfileStore


def _apply_writes(inputs: Inputs, out: Output, store: ProfileStore) -> None:
    with cached(
        validate_profile_writes(inputs.read_for_parsing("profile_writes"))
    ) as validated:
        run_concurrently(
            out.spark,
            lambda: store.apply_writes(validated),
            lambda: out.quarantine_delivery("profile_writes", validated),
        )


def upsert_profiles(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    writes: str | None = None,
    profiles: str | None = None,
) -> DataFrame:
    """Upsert a batch of profile writes into the profile store, keeping the latest valid write per key.

    Writes without a key or with a malformed profile are quarantined. Batches are idempotent and may be
    applied in any order. Returns all profiles in the store.
    """
    out = Output(spark, output)
    store = ProfileStore(out.location("profiles", profiles))
    _apply_writes(Inputs(spark, tables, profile_writes=writes), out, store)
    return store.read().select(
        "user_key",
        "write_seq",
        "profile",
        entry_count(F.col("profile")).alias("entries"),
    )


def publish_user_profiles(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    profiles: str | None = None,
) -> DataFrame:
    """Load every rater's features into the profile store.

    A new store is seeded from the app's profile_writes, if that input table exists. Returns all profiles
    in the store; origin indicates whether each was computed from 'ratings' or written by the 'app'.
    """
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    store = ProfileStore(out.location("profiles", profiles))
    if not store.exists() and inputs.path("profile_writes").exists():
        _apply_writes(inputs, out, store)
    store.apply_computed(compute_profiles(inputs.raters))
    return store.read().select("user_key", "profile", "origin")


def decode_profiles(
    spark: SparkSession, tables: str | None = None, *, profiles: str | None = None
) -> DataFrame:
    """Parse the stored profile strings into a table of feature values.

    Returns one row per entry, with its feature id unchanged; explicit zeros are kept.
    """
    return parse_profile_vectors(
        Inputs(spark, tables).profiles(profiles), "user_key"
    ).select("user_key", explode_entries())


def lookup_request_profiles(
    spark: SparkSession, tables: str, *, profiles: str | None = None
) -> DataFrame:
    """Look up the stored profile for every request that has a user key.

    Keys are joined by exact string match. Returns one row per such request, whether or not a profile was found.
    """
    inputs = Inputs(spark, tables)
    requests = (
        inputs.read("score_requests")
        .select("request_id", "user_key")
        .where(F.isnotnull("user_key"))
    )
    return join_profiles(requests, inputs.profiles(profiles)).select(
        "request_id",
        "user_key",
        F.isnotnull("profile").alias("found"),
        "write_seq",
        "profile",
    )

"""User profiles: raw feature values serialized as sparse text and stored by user key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.functions.columns import first_rejection_reason, evaluate_once
from reelwood.functions.text_forms import (
    are_valid_entries,
    is_sparse_text,
    parse_sparse_entries,
)
from reelwood.operators.changes import get_latest_per_key
from reelwood.operators.features.user_features import format_features


def with_features(df: DataFrame, text_col: str) -> DataFrame:
    """Parse sparse text and add feature_ids, feature_values and a ``well_formed`` flag."""
    entries = F.col("_entries")
    parsed = df.withColumn(
        "_entries", evaluate_once(parse_sparse_entries(F.col(text_col)))
    )
    return parsed.select(
        *df.columns, "_entries.*", are_valid_entries(entries).alias("well_formed")
    )


def parse_profile_vectors(profiles: DataFrame, *id_cols: str) -> DataFrame:
    """Parse stored profiles into sparse vectors, keeping ``id_cols``. Profiles are assumed to be well-formed."""
    parsed = profiles.select(
        *id_cols,
        evaluate_once(parse_sparse_entries(F.col("profile"))).alias("_entries"),
    )
    return parsed.select(*id_cols, "_entries.*")


def validate_profile_writes(writes: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each profile write, null if it is valid."""
    profile = F.col("profile")
    reason = first_rejection_reason(
        no_key=F.isnull("user_key"),
        no_profile=profile.isNull(),
        malformed=~is_sparse_text(profile),
    )
    return writes.withColumn("reason", evaluate_once(reason))


def get_latest_profiles(validated: DataFrame) -> DataFrame:
    """Return the write_seq and profile of the latest valid write for each user_key."""
    return get_latest_per_key(
        validated.where(F.isnull("reason")), ["user_key"], "write_seq", ["profile"]
    )


def compute_profiles(raters: DataFrame) -> DataFrame:
    """Serialize each rater's features as a profile, under the user key that requests use."""
    user_key = F.concat(
        F.lit("user-"), F.col("user_id").cast("string"), F.lit("-profile")
    )
    return raters.select(
        user_key.alias("user_key"), format_features(",").alias("profile")
    )

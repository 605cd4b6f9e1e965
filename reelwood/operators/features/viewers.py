"""Validate viewer attributes and encode them as numbers. Strings match exactly, with no trimming or case folding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.functions.columns import first_rejection_reason
from reelwood.functions.text_forms import matches_pattern
from reelwood.operators.changes import get_latest_per_key
from reelwood.operators.joins import lookup_join

ATTRIBUTES = ("age", "gender_code", "occupation_code")
# Numeric encoding of gender in feature vectors.
GENDER_CODES = {"M": 0, "F": 1}


def with_attribute_codes(viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """Add years, gender_code and occupation_code; each is null if its source value is malformed or unknown.

    An occupation's code is its last line number in the ``occupations`` lookup table.
    """
    occupation_codes = occupations.groupBy("occupation").agg(
        F.max("line_no").alias("occupation_code")
    )
    age, gender = F.col("age"), F.col("gender")
    return lookup_join(viewers, occupation_codes, ["occupation"], "left").withColumns(
        {
            "years": F.when(matches_pattern(age, "[0-9]{1,3}"), age.cast("int")),
            "gender_code": F.coalesce(
                *[F.when(gender == text, code) for text, code in GENDER_CODES.items()]
            ),
        }
    )


def attribute_rejection_rules() -> dict[str, Column]:
    """Return the rejection rules for the output of :func:`with_attribute_codes`, in order of precedence."""
    return {
        "bad_age": F.isnull("years"),
        "bad_gender": F.isnull("gender_code"),
        "unknown_occupation": F.isnull("occupation_code"),
    }


def validate_viewers(viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """Add the attribute codes and a rejection ``reason``, which is null for valid rows."""
    reason = first_rejection_reason(
        no_user=F.isnull("user_id"), **attribute_rejection_rules()
    )
    return with_attribute_codes(viewers, occupations).select(
        *viewers.columns,
        reason.alias("reason"),
        "years",
        "gender_code",
        "occupation_code",
    )


def invalid_viewers(validated: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`validate_viewers`, with their original columns and the reason."""
    return validated.where(F.isnotnull("reason")).drop(
        "years", "gender_code", "occupation_code"
    )


def viewer_attributes(validated: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the attributes of each user's latest valid row from :func:`validate_viewers`."""
    valid_viewers = validated.where(F.isnull("reason")).withColumn(
        "age", F.col("years")
    )
    return get_latest_per_key(
        valid_viewers, ["user_id"], "viewer_seq", ATTRIBUTES, tasks
    ).drop("viewer_seq")

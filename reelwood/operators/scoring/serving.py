"""Serving score requests from model tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.functions.columns import first_rejection_reason, evaluate_once
from reelwood.functions.numbers import double_text
from reelwood.functions.text_forms import all_finite, parse_number_list
from reelwood.functions.vectors import (
    VECTOR_COLUMNS,
    to_dense_array,
    dense_dot,
    nearest_center,
)
from reelwood.operators.features.indexing import code_of
from reelwood.operators.features.profiles import with_features
from reelwood.operators.joins import lookup_join, salted_join
from reelwood.operators.models.tables import Models
from reelwood.operators.scoring.forests import ForestScorer


def deduplicate_requests(rows: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by request_id.

    Duplicates get identical replies, so this is best done after scoring, once the payloads are dropped.
    """
    return rows.dropDuplicates(["request_id"])


def parse_sparse_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse sparse text payloads into feature vectors, keeping only well-formed requests."""
    non_null = requests.dropna(subset=["model_id", "payload"])
    valid = with_features(non_null, "payload").where("well_formed")
    return valid.select("request_id", "model_id", *extra_cols, *VECTOR_COLUMNS)


def join_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join deduplicated requests to profiles. Salted because both sides grow and user_key may be skewed."""
    return salted_join(deduplicate_requests(requests), profiles, ["user_key"], "left")


def _build_category_mappings(models: Models) -> DataFrame:
    """Return each forest's width, ``levels`` by feature index, and implied_ids (features not coded 0 when absent)."""
    sorted_categories = F.sort_array("categories")
    ids = F.transform(
        sorted_categories["feature_index"], lambda index: index.cast("bigint") + 1
    )
    forests = models.of_kind("forest").catalog.withColumns(
        {"ids": ids, "levels": sorted_categories["levels"]}
    )
    implied_ids = F.filter(
        "ids", lambda _, i: ~F.get(F.col("levels")[i], 0).eqNullSafe(0)
    )
    levels = to_dense_array(
        F.col("ids"),
        F.col("levels"),
        F.coalesce(F.array_max("ids"), F.lit(0)),
        absent=None,
    )
    return forests.select(
        "model_id", "width", levels.alias("levels"), implied_ids.alias("implied_ids")
    )


def encode_requests(requests: DataFrame, models: Models) -> DataFrame:
    """Encode each forest request with the forest's category codes; ``encoded`` lists non-zero entries by index.

    Only the request's own entries are processed, plus the few features for which an absent value
    does not map to code 0.
    """

    def encode_entry(entry: Column) -> Column:
        index = entry["id"] - 1
        value = F.coalesce(entry["value"], F.lit(0.0))
        return F.struct(
            index.alias("index"),
            code_of(value, F.get("levels", index.cast("int"))).alias("code"),
        )

    def format_entry(entry: Column) -> Column:
        formatted = F.concat(
            entry["index"].cast("string"), F.lit(":"), double_text(entry["code"])
        )
        return F.when(entry["code"] != 0, formatted)

    ids = F.array_union("feature_ids", "implied_ids")
    entries = F.sort_array(
        F.arrays_zip(ids.alias("id"), F.col("feature_values").alias("value"))
    )
    in_range = F.filter(entries, lambda entry: entry["id"].between(1, F.col("width")))
    encoded = F.array_join(
        F.transform(F.transform(in_range, encode_entry), format_entry), ","
    )
    joined = lookup_join(
        parse_sparse_requests(requests), _build_category_mappings(models), ["model_id"]
    )
    return deduplicate_requests(
        joined.select("request_id", "model_id", encoded.alias("encoded"))
    )


class RequestScorer:
    """Scores forest, linear and k-means requests in a single pass, preparing the models only once."""

    def __init__(self, models: Models) -> None:
        self._catalog = models.catalog.select(
            "model_id", "kind", "width", "intercept", "coefficients", "centers"
        )
        self._forests = ForestScorer(models)

    def answer(
        self, requests: DataFrame, profiles: DataFrame | None = None, *extra_cols: str
    ) -> DataFrame:
        """Return one row per request_id with its model_id, status and reply (null unless status is 'ok').

        Forests parse the payload as sparse text, falling back to the user's stored profile if it is null. Other
        model kinds parse a number list. Only requests without a payload are shuffled for the profile join.
        """
        request_cols = ["request_id", "model_id", *extra_cols]
        raw_inputs = requests.select(
            *request_cols, "payload", F.lit(None).cast("string").alias("profile")
        )
        if profiles is not None:
            profile_requests = requests.where(F.isnull("payload")).select(
                *request_cols, "payload", "user_key"
            )
            profile_requests = join_profiles(
                profile_requests, profiles.select("user_key", "profile")
            ).drop("user_key")
            raw_inputs = raw_inputs.where(F.isnotnull("payload")).unionByName(
                profile_requests
            )

        kind, numbers = F.col("kind"), F.col("numbers")
        is_forest = kind == "forest"
        joined = lookup_join(raw_inputs, self._catalog, ["model_id"], "left")
        joined = with_features(
            joined.withColumn(
                "text", F.when(is_forest, F.coalesce("payload", "profile"))
            ),
            "text",
        )
        joined = joined.withColumn(
            "numbers",
            evaluate_once(F.when(~is_forest, parse_number_list(F.col("payload")))),
        )
        rejection_reason = first_rejection_reason(
            unknown_model=kind.isNull(),
            no_profile=is_forest & F.isnull("text"),
            malformed=~F.when(is_forest, F.col("well_formed")).otherwise(
                all_finite(numbers)
            ),
            wrong_width=~is_forest & (F.size(numbers) != F.col("width")),
        )
        kind_if_valid = F.when(F.col("status") == "ok", kind)
        flat_reply = F.when(
            kind_if_valid == "linear",
            F.col("intercept") + dense_dot(numbers, F.col("coefficients")),
        ).when(kind_if_valid == "kmeans", nearest_center(numbers, F.col("centers")))
        validated = joined.withColumn(
            "status", F.coalesce(rejection_reason, F.lit("ok"))
        ).select(
            *request_cols,
            "status",
            flat_reply.alias("flat_reply"),
            *[
                F.when(kind_if_valid == "forest", F.col(name)).alias(name)
                for name in VECTOR_COLUMNS
            ],
        )
        reply = F.when(
            F.col("status") == "ok", F.coalesce("flat_reply", "predicted_label")
        )
        scored = self._forests.score(validated, ["predicted_label"], outer=True)
        return deduplicate_requests(
            scored.select(*request_cols, "status", reply.alias("reply"))
        )


def get_rejected_requests(replies: DataFrame) -> DataFrame:
    """Filter replies to the rejected requests, with their status as the ``reason``."""
    return replies.where(F.col("status") != "ok").select(
        "request_id", "model_id", F.col("status").alias("reason")
    )

"""Jobs that score requests with stored models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.functions.columns import evaluate_once
from reelwood.functions.text_forms import is_sparse_text
from reelwood.operators.joins import lookup_join
from reelwood.operators.models.export import with_node_paths
from reelwood.operators.models.tables import Models
from reelwood.operators.numbering import page
from reelwood.operators.scoring import serving
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.plans.inputs import Inputs
from reelwood.runtime import run_concurrently
from reelwood.stores.output import Output


def _score_requests(
    inputs: Inputs, models: Models, output_cols: Sequence[str]
) -> DataFrame:
    requests = serving.parse_sparse_requests(inputs.read_for_parsing("score_requests"))
    return serving.deduplicate_requests(
        ForestScorer(models).score(requests, output_cols)
    )


def forest_score_soft(
    spark: SparkSession, tables: str, *, models: str | None = None
) -> DataFrame:
    """Score forest requests by soft voting, averaging leaf class probabilities across trees.

    Requests for unknown forests or without a well-formed payload are skipped. Returns the predicted
    class, its label and all class probabilities for each request.
    """
    inputs = Inputs(spark, tables)
    scored = _score_requests(
        inputs,
        inputs.models(models),
        ["class_index", "predicted_label", "probabilities"],
    )
    return scored.withColumnRenamed("predicted_label", "label")


def forest_score_hard(
    spark: SparkSession, tables: str, *, models: str | None = None
) -> DataFrame:
    """Score forest requests by hard (majority) voting across trees.

    Each tree votes for its leaf's prediction, and ties go to the lowest class index. Returns the
    predicted class, its label and its vote count for each request.
    """
    inputs = Inputs(spark, tables)
    output_cols = ["majority_class", "majority_label", "majority_votes", "trees"]
    scored = _score_requests(inputs, inputs.models(models), output_cols)
    return scored.toDF(
        "request_id", "model_id", "class_index", "label", "votes", "trees"
    )


def forest_leaf_assignment(
    spark: SparkSession, tables: str, *, models: str | None = None
) -> DataFrame:
    """Report the leaf that every forest request reaches in every tree.

    Returns the leaf's node number and path per request and tree. Combined with the leaf rules, these
    explain a prediction.
    """
    inputs = Inputs(spark, tables)
    forests = inputs.models(models)
    join_keys = ["model_id", "tree_no", "node_no"]
    scored, paths = run_concurrently(
        spark,
        lambda: _score_requests(inputs, forests, ["leaves"]),
        lambda: materialize(
            with_node_paths(forests.nodes)
            .where(F.col("kind") == "leaf")
            .select(*join_keys, "path")
        ),
    )
    assignments = lookup_join(
        scored.select("request_id", "model_id", F.inline("leaves")), paths, join_keys
    )
    return assignments.select(
        "request_id", F.col("tree_no").cast("int"), "model_id", "node_no", "path"
    )


def forest_vote_parity(
    spark: SparkSession, tables: str, *, models: str | None = None
) -> DataFrame:
    """Count how often hard voting and soft voting disagree for each forest.

    For these requests, a server that uses hard voting predicts differently from Spark ML. Returns one row
    per forest, including the id of the first mismatched request.
    """
    inputs = Inputs(spark, tables)
    forests = inputs.models(models)
    is_mismatch = F.col("class_index") != F.col("majority_class")
    counts = (
        _score_requests(inputs, forests, ["class_index", "majority_class"])
        .groupBy("model_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_mismatch).alias("diffs"),
            (F.count_if(is_mismatch) / F.count("*")).alias("diff_rate"),
            F.min(F.when(is_mismatch, F.col("request_id"))).alias("first_diff"),
        )
    )
    model_ids = forests.of_kind("forest").catalog.select("model_id")
    return model_ids.join(counts, "model_id", "left").fillna(0, ["requests", "diffs"])


def prediction_preview(
    spark: SparkSession,
    tables: str,
    *,
    models: str | None = None,
    offset: int = 0,
    size: int = 5,
) -> DataFrame:
    """Return one page of each forest's predictions with their payloads; only that page is scored.

    Each forest's requests are ordered by id, and the page starts at the zero-based ``offset``.
    """
    inputs = Inputs(spark, tables)
    requests = inputs.read_for_parsing("score_requests").select(
        "request_id", "model_id", "payload"
    )
    valid_requests = requests.withColumn(
        "readable", evaluate_once(is_sparse_text(F.col("payload")))
    ).where("readable")
    page_requests = page(
        serving.deduplicate_requests(valid_requests),
        ["model_id"],
        "request_id",
        offset,
        size,
    )
    vectors = serving.parse_sparse_requests(page_requests, "position", "payload")
    scored = ForestScorer(inputs.models(models)).score(vectors, ["predicted_label"])
    return scored.select(
        "model_id",
        "position",
        "request_id",
        F.col("predicted_label").alias("label"),
        "payload",
    )


def encode_requests_for_forest(
    spark: SparkSession, tables: str, *, models: str | None = None
) -> DataFrame:
    """Encode raw requests in the text format that their exported forest expects.

    Tree lines use category codes and zero-based feature indexes, so a server that has only the tree lines
    needs this encoding. A category value not seen in training gets the next unused code.
    """
    inputs = Inputs(spark, tables)
    return serving.encode_requests(
        inputs.read_for_parsing("score_requests"), inputs.flat_models(models)
    )


def serve_requests(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    requests: str | None = None,
    models: str | None = None,
    profiles: str | None = None,
) -> DataFrame:
    """Score a mixed batch of forest, linear and k-means requests, recording a reason for each rejection.

    Replies are appended to those already in ``output``; requests that already have a reply are skipped.
    Returns all replies, with status 'ok', 'unknown_model', 'no_profile', 'malformed' or 'wrong_width'.
    """
    inputs = Inputs(spark, tables, score_requests=requests)
    out = Output(spark, output)
    replies = out.table("replies")
    pending = inputs.read_for_parsing("score_requests")
    if replies.exists():
        pending = serving.deduplicate_requests(pending).join(
            replies.read(), "request_id", "left_anti"
        )
    replies.append(
        serving.RequestScorer(inputs.models(models)).answer(
            pending, inputs.profiles(profiles)
        )
    )
    out.quarantine("score_requests", serving.get_rejected_requests(replies.read()))
    return replies.read()

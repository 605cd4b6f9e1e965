"""Streaming jobs that consume score requests. Models and profiles are not refreshed while a stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.functions.columns import utc_date
from reelwood.operators.joins import semi_join_keys
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.operators.scoring.serving import (
    RequestScorer,
    get_rejected_requests,
    parse_sparse_requests,
)
from reelwood.plans.inputs import Inputs
from reelwood.runtime import run_concurrently
from reelwood.stores.output import Output
from reelwood.stores.tables import KeyedTable
from reelwood.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_current_state,
    deduplicate_stream,
    run_stream,
)


def _read_request_stream(inputs: Inputs, pace: Pace) -> DataFrame:
    return deduplicate_stream(
        inputs.stream("score_requests", pace.source_options(inputs.spark)), "request_id"
    )


def stream_serve_requests(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    arrivals: str | None = None,
    models: str | None = None,
    profiles: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Serve incoming forest, linear and k-means requests, replying to each exactly once.

    An invalid request gets a rejection reply and never fails the stream. Returns all replies so far.
    """
    inputs = Inputs(spark, tables, score_requests=arrivals)
    out = Output(spark, output)
    replies_table = out.table("replies")
    scorer, profiles_df = run_concurrently(
        spark,
        lambda: RequestScorer(inputs.models(models)),
        lambda: materialize(inputs.profiles(profiles)),
    )

    def score_batch(requests_df: DataFrame, batch_id: int) -> None:
        lookup_keys_df = (
            requests_df.where(F.isnull("payload")).select("user_key").distinct()
        )
        replies_df = replies_table.append(
            scorer.answer(requests_df, semi_join_keys(profiles_df, lookup_keys_df)),
            batch_id,
        )
        out.quarantine("score_requests", get_rejected_requests(replies_df), batch_id)

    run_stream(_read_request_stream(inputs, pace), out, pace, score_batch)
    return read_current_state(
        replies_table, "request_id bigint, model_id string, status string, reply double"
    )


def stream_prediction_counts(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    arrivals: str | None = None,
    models: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each forest's daily distribution of predicted labels by event time, including late requests.

    A shift in the distribution is an early sign of data drift. Returns the deduplicated request count
    per forest, UTC day and label.
    """
    inputs = Inputs(spark, tables, score_requests=arrivals)
    out = Output(spark, output)
    counts_table = KeyedTable(
        out.folder / "prediction_counts",
        ["model_id", "day", "label"],
        totals=["requests"],
    )
    scorer = ForestScorer(inputs.models(models))

    def update_counts(requests_df: DataFrame, batch_id: int) -> None:
        dated_df = requests_df.where(F.isnotnull("requested_at")).withColumn(
            "day", utc_date("requested_at")
        )
        scored_df = scorer.score(
            parse_sparse_requests(dated_df, "day"), ["predicted_label"]
        )
        daily_groups = scored_df.groupBy(
            "model_id", "day", F.col("predicted_label").alias("label")
        )
        counts_table.upsert(daily_groups.agg(F.count("*").alias("requests")), batch_id)

    run_stream(_read_request_stream(inputs, pace), out, pace, update_counts)
    return read_current_state(
        counts_table, "model_id string, day date, label double, requests bigint"
    )

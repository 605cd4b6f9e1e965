"""Spark session setup, configurable size limits, and helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden through its Spark config key."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a table or set of models to broadcast.
BROADCAST_BYTES = ConfigurableLimit("spark.reelwood.broadcastBytes", 64 * 1024 * 1024)
# Rows that one task scores at a time when the models are too large to broadcast.
ROWS_PER_GROUP = ConfigurableLimit("spark.reelwood.rowsPerGroup", 50_000)
# Ratings per task when grouping by user to build training examples.
RATINGS_PER_TASK = ConfigurableLimit("spark.reelwood.ratingsPerTask", 250_000)
# Maximum log rows per task before deduplication. A value above 0 triggers a scan to count them first.
RAW_ROWS_PER_TASK = ConfigurableLimit("spark.reelwood.rawRowsPerTask", 0)


def build_session(
    name: str = "reelwood", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; master, memory and checkpoint directory come from the cluster config."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Ratings expand into much larger training examples, so small shuffles should still use every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Iterations and micro-batches reuse more generated classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Recording the Python call site of every expression doubles the time spent building plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the Spark settings that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_local_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it launches no Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame for reuse across actions; blocks on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

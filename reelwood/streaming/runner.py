"""Helpers for running micro-batch streams with exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelwood.files import short_lived_scratch
from reelwood.runtime import cached, default_settings, create_local_df
from reelwood.stores.output import Output
from reelwood.stores.tables import Table

BYTES_PER_CORE_AND_BATCH = 256 * 1024 * 1024

# Duplicates can arrive arbitrarily late, so deduplication state never expires. Keep it on disk, not on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a file stream.

    If ``every`` is set, e.g. '30 seconds', the stream keeps running and polls for files at that interval.
    Batches are limited to ``files_per_batch`` files if set, or else to a byte size that scales with the cluster.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def source_options(self, spark: SparkSession) -> dict[str, int]:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {
            "maxBytesPerTrigger": BYTES_PER_CORE_AND_BATCH
            * spark.sparkContext.defaultParallelism
        }


AVAILABLE_NOW = Pace()


def deduplicate_stream(stream_df: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate a stream on ``key_column``, no matter how late the duplicates arrive.

    Each Arrow batch is deduplicated map-side first, because the stateful operator shuffles all of
    its input and would send every duplicate of a hot key to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_column]
    )


def run_stream(
    stream_df: DataFrame,
    out: Output,
    trigger_config: Pace,
    batch_handler: Callable[[DataFrame, int], None],
    *,
    read_once: bool = False,
) -> None:
    """Call ``batch_handler(batch_df, batch_id)`` for each micro-batch until the query terminates.

    After a restart, Spark replays the unfinished batch with the same rows and ID, and table writes that
    are given the ID are idempotent. The checkpoint and tables therefore share one directory.
    Batches are cached unless ``read_once`` is set, which is for stateless streams that read each batch once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(), ExitStack() as stack:
            if not read_once:
                # A stateful operator must process every partition of the batch exactly once.
                stack.enter_context(cached(batch_df)).count()
            batch_handler(batch_df, batch_id)

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        **trigger_options
    )
    with default_settings(out.spark, _ROCKSDB_STATE_STORE_CONF):
        query = writer.start(checkpointLocation=str(out.folder / "checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_current_state(table: Table, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a sink table, or return an empty DataFrame if it has no commits yet."""
    empty_df = create_local_df(table.folder.spark, [], schema)
    return table.read().select(empty_df.columns) if table.exists() else empty_df

"""An input batch is not rescanned just to compute a metric or checksum. All test data is synthetic."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from reelwood.stores.output import Output
from tests.building import frame
from tests.comparison import to_sorted_rows

SCHEMA = "line_id bigint, line string, reason string"
VALID_ROWS = [(1, "good", None), (2, None, None)]
REJECTED_ROWS = [
    (None, None, "no_line"),
    (3, "", "blank"),
    (4, "damaged", "bad_id"),
    (4, "damaged", "bad_id"),
]


def test_quarantine_scans_input_once(spark: SparkSession, output: str) -> None:
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    Output(spark, output).quarantine_delivery(
        "lines",
        frame(spark, VALID_ROWS + REJECTED_ROWS, SCHEMA).mapInArrow(count_rows, SCHEMA),
    )
    assert rows_read.value == len(VALID_ROWS + REJECTED_ROWS)


@pytest.mark.parametrize(
    "good, refused",
    [(VALID_ROWS, REJECTED_ROWS), (VALID_ROWS, []), ([], [])],
    ids=["odd", "clean", "empty"],
)
def test_quarantine_is_idempotent_and_stores_batch_checksum(
    spark: SparkSession, output: str, good: list[tuple], refused: list[tuple]
) -> None:
    job_output = Output(spark, output)
    validated_df = frame(spark, good + refused, SCHEMA)
    checksum = validated_df.selectExpr(
        "xxhash64(sum(cast(xxhash64(*) AS decimal(20))))"
    ).first()[0]
    for _ in range(2):
        job_output.quarantine_delivery("lines", validated_df)
    assert to_sorted_rows(job_output.quarantined("lines")) == [
        (*row, checksum) for row in refused
    ]

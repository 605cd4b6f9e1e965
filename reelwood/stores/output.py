"""Manage a job's output folder: result tables, quarantine tables and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelwood.files import SharedPath, create_scratch_folder, materialize
from reelwood.stores.tables import CommitLog, Table

log = logging.getLogger("reelwood")


class Output:
    """Writes tables to ``<folder>/<name>``, rejected rows to ``quarantine/`` and metrics to ``reports/``.

    If no folder is given, output goes to a scratch folder that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            SharedPath(spark, folder) if folder else create_scratch_folder(spark)
        )

    def location(self, name: str, path_override: str | None = None) -> SharedPath:
        """Return a store's path: ``path_override`` if given, otherwise ``<folder>/<name>``."""
        return (
            SharedPath(self.spark, path_override)
            if path_override
            else self.folder / name
        )

    def table(self, name: str) -> Table:
        return Table(self.folder / name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        return self.table(name).replace(
            rows, partition_by=partition_by, cluster_by=cluster_by
        )

    def quarantine(
        self, name: str, validated_df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Quarantine rows with a rejection ``reason``, overwriting for a full run or appending for a micro-batch."""
        table = self.table(f"quarantine/{name}")
        rejected_df = validated_df.where(F.col("reason").isNotNull())
        return (
            table.replace(rejected_df)
            if batch_id is None
            else table.append(rejected_df, batch_id)
        )

    def quarantine_delivery(self, name: str, validated_df: DataFrame) -> None:
        """Append a delivery's rejected rows to the quarantine table.

        The ``delivery`` column holds a checksum of the whole delivery, which makes reruns idempotent. It is
        computed in the same pass that filters the rejected rows, so the delivery is read and validated once.
        """
        table = self.table(f"quarantine/{name}")
        checksum_expr = F.sum(F.xxhash64(*validated_df.columns).cast("decimal(20)"))
        observation = Observation()
        rejected_df = materialize(
            validated_df.observe(
                observation, F.xxhash64(checksum_expr).alias("delivery")
            ).where(F.isnotnull("reason"))
        )
        delivery_checksum = observation.get["delivery"]
        if (
            not table.exists()
            or table.read().where(F.col("delivery") == delivery_checksum).isEmpty()
        ):
            table.append(
                rejected_df.withColumn(
                    "delivery", F.lit(delivery_checksum).cast("bigint")
                )
            )

    def quarantined(self, name: str) -> DataFrame:
        return self.table(f"quarantine/{name}").read()

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's metrics and save them alongside its tables."""
        log.info("%s: %s", name, json.dumps(metrics))
        report_log = CommitLog(self.folder / "reports" / name)
        report_log.add(report_log.latest(), figures=metrics)

    def last_report(self, name: str) -> dict[str, Any]:
        """Return the latest metrics reported under ``name``, or an empty dict if there are none."""
        return CommitLog(self.folder / "reports" / name).latest().get("figures", {})

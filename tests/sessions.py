"""Spark sessions for tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from reelwood.runtime import BROADCAST_BYTES, ROWS_PER_GROUP, build_session

NO_BROADCAST_CONF = {
    BROADCAST_BYTES.key: 0,
    ROWS_PER_GROUP.key: 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
FORCE_SHUFFLE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.enabled": "false",
}


def local_session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("reelwood tests", settings)


def with_settings(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a new session on the same SparkContext, applying the settings without affecting the original."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session

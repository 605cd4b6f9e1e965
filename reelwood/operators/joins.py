"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.functions.vectors import to_dense_array
from reelwood.operators.sizes import fits_in_broadcast

# A key outside the 1,000 most frequent holds under 0.1% of the rows and needs no salting.
MAX_HOT_KEYS = 1000
# Salting replicates a key's lookup rows once per salt, which only pays off with this many rows per replica.
MIN_ROWS_PER_SALT = 100
AS_OF_SALTS = 32
# The bitmap filter's false positive rate is one in this many, until it reaches its 32 MB cap.
FILTER_BITS_PER_KEY = 1024
MAX_FILTER_BITS = 1 << 28


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually small and has few rows per key.

    Broadcasts the table if it is within the size limit; otherwise falls back to a salted join.
    """
    if fits_in_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def _build_bitmap_filter(keys: DataFrame) -> Column:
    """Build a hash bitmap predicate that matches all materialized ``keys``, with few false positives."""
    num_words = min(keys.count() * FILTER_BITS_PER_KEY, MAX_FILTER_BITS) // 64 + 1
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(64 * num_words))
    word_index = (F.shiftright(bit_index, 6) + 1).cast("int")
    mask = F.call_function("shiftleft", F.expr("1L"), bit_index % 64)
    words = keys.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    words = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("used")
    )
    words = words.select(
        F.inline(F.array(F.struct("used.word", "used.bits"))).alias("word", "bits")
    )
    bitmap = materialize(
        words.select(
            to_dense_array(F.col("word"), F.col("bits"), num_words, absent=0).alias(
                "bitmap"
            )
        )
    ).scalar()
    return F.element_at(bitmap, word_index).bitwiseAND(mask) != 0


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Semi-join a large table to the distinct ``keys`` without shuffling the whole table.

    A key set too large to broadcast is hashed into a bitmap of bounded size. The bitmap prefilters the
    table during the scan, and only the rows that pass are shuffled for the exact join.

    When filtering several tables, pass ``fits_in_broadcast(keys)`` to measure the keys only once.
    """
    if can_broadcast is None:
        can_broadcast = fits_in_broadcast(keys)
    if can_broadcast:
        return rows.join(F.broadcast(keys), keys.columns, "left_semi").select(
            rows.columns
        )
    keys = materialize(
        keys.select(
            [F.col(name).cast(rows.schema[name].dataType) for name in keys.columns]
        )
    )
    return salted_join(
        materialize(rows.where(_build_bitmap_filter(keys))),
        keys,
        keys.columns,
        "left_semi",
    ).select(rows.columns)


def _find_hot_keys(rows: DataFrame, key: Column, num_salts: int) -> list[int]:
    counts = (
        rows.groupBy(key.alias("key"))
        .count()
        .where(F.col("count") >= num_salts * MIN_ROWS_PER_SALT)
    )
    return [
        row.key for row in counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting each hot key of ``rows`` across all partitions.

    Null counts as a key. The salt is a hash of the row, so partitioning is deterministic across task
    retries. Exact duplicates share a salt and are best removed beforehand.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(*on)
    num_salts = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    # Without the hint, Spark would still broadcast a large table whose files are small.
    if not (hot_keys := _find_hot_keys(rows, key_hash, num_salts)):
        return rows.join(table.hint("merge"), list(on), how)
    # Align the join key types, since equal values of different types hash differently.
    table = table.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in on}
    )
    salts_per_key = (
        F.when(key_hash.isin(hot_keys), num_salts).otherwise(1).cast("bigint")
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), salts_per_key))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def with_version_as_of(
    events: DataFrame, versions: DataFrame, key: str, time: str, identity: str
) -> DataFrame:
    """As-of join each event to the highest ``version`` of its key with effective_at at or before ``time``.

    To avoid joining events to every version of their key, both are sorted into one window partition per
    key, hour and salt, and a running maximum forward-fills the version. Each partition is seeded with
    the version in effect from earlier hours, computed from just one row per key and hour.
    Events are deduplicated on ``identity``.
    """

    def hour_bucket(column: str) -> Column:
        return F.floor(F.unix_seconds(column) / 3600).alias("_hour")

    bucket_key = [key, "_hour"]
    salt = F.pmod(F.xxhash64(identity), F.lit(AS_OF_SALTS)).alias("_salt")
    salted_events = events.where(F.isnotnull(key) & F.isnotnull(time)).select(
        "*", hour_bucket(time), salt
    )
    changes = versions.groupBy(key, F.col("effective_at").alias(time)).agg(
        F.max("version").alias("version")
    )
    changes = changes.select("*", hour_bucket(time))

    buckets = (
        salted_events.select(*bucket_key, "_salt")
        .distinct()
        .unionByName(changes.drop(time), allowMissingColumns=True)
    )
    buckets = materialize(
        buckets.groupBy(bucket_key).agg(
            F.collect_set("_salt").alias("_salts"), F.max("version").alias("version")
        )
    )
    prior_hours_window = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = buckets.withColumn("version", F.max("version").over(prior_hours_window))
    version_rows = seed_rows.unionByName(
        changes.join(buckets.drop("version"), bucket_key), allowMissingColumns=True
    )
    version_rows = version_rows.withColumn("_salt", F.explode("_salts")).drop("_salts")

    # Nulls sort first, so seed rows (null time) lead and version changes precede events with the same timestamp.
    fill_window = (
        Window.partitionBy(*bucket_key, "_salt")
        .orderBy(time, "_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_events.dropDuplicates([identity])
        .withColumn("_event", F.lit(True))
        .unionByName(version_rows, allowMissingColumns=True)
        .withColumn("version", F.max("version").over(fill_window))
        .where(F.col("_event") & F.isnotnull("version"))
        .select(*events.columns, "version")
    )

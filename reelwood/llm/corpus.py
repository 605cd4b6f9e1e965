"""Helpers for reading a corpus and adding columns to it, regardless of its existing schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.operators.sizes import fits_in_broadcast
from reelwood.sources.tables import Tables, repartition_if_small

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table and cap the session's Arrow batch size, unless it is already configured.

    Each text batch is copied off-heap several times during transfer to Python. The setting persists
    after this call because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(str(Tables(spark, tables_dir).path(name)))


def read_corpus(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned across cores to avoid running as one task."""
    source_path = Tables(spark, tables_dir).path(name)
    df = read_table(spark, tables_dir, name)
    return repartition_if_small(df, source_path) if source_path.is_file() else df


def utf8(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a document key that is stable across scans and sorts by doc_id (nulls last), then text hash."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(utf8()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_on_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a materialized lookup table with at most one row per ``document`` key.

    The lookup table is broadcast if it fits, which avoids shuffling the text. Otherwise a sort-merge join
    shuffles it once. Only duplicate rows share a key, and Spark's skew join optimization splits those.
    """
    join_key = unique_column_name(docs, "document")
    lookup_df = lookup_df.withColumnRenamed("document", join_key)
    lookup_df = (
        F.broadcast(lookup_df)
        if fits_in_broadcast(lookup_df)
        else lookup_df.hint("merge")
    )
    return (
        docs.drop(*lookup_df.columns)
        .withColumn(join_key, document_key())
        .join(lookup_df, join_key, how)
        .drop(join_key)
    )

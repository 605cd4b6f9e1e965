"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize_with_cleanup
from reelwood.llm.corpus import read_corpus, read_table, unique_column_name
from reelwood.llm.decontamination import drop_contaminated
from reelwood.llm.line_chunks import remove_repeated_chunks
from reelwood.llm.near_duplicates import drop_near_duplicates
from reelwood.llm.packing import pack_documents
from reelwood.llm.queries import quality_model_of
from reelwood.llm.tokens import Encoder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.7 by a classifier trained on the labelled documents in ``sf_dir``."""
    return quality_model_of(spark, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` if present, and drop documents left blank as a result."""
    input_spans_col = unique_column_name(docs, "own_spans")
    cleaned_df = remove_repeated_chunks(
        docs.withColumnRenamed("removed_spans", input_spans_col)
    )
    is_modified = F.size("removed_spans") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
        )
    filtered_df = cleaned_df.where(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.drop("removed_spans").withColumnRenamed(
        input_spans_col, "removed_spans"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by a five-word shingle similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of up to 2048 tokens."""
    pieces_df = pack_documents(docs, Encoder(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs

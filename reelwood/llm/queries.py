"""Jobs that run each operator on a folder of tables and return verifiable metrics for every input row.

The folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.llm.corpus import read_corpus, read_table, utf8
from reelwood.llm.decontamination import find_benchmark_passages
from reelwood.llm.fingerprints import with_fingerprints
from reelwood.llm.learning import in_fold
from reelwood.llm.line_chunks import remove_repeated_chunks
from reelwood.llm.minhash import MinHash
from reelwood.llm.near_duplicates import find_near_duplicates
from reelwood.llm.packing import tokenize_and_split, place_pieces
from reelwood.llm.quality import MIN_QUALITY, QualityModel, train_quality_model
from reelwood.llm.sharding import assign_shards
from reelwood.llm.token_records import TokenRecords
from reelwood.llm.tokens import Encoder
from reelwood.llm.toxicity import train_toxicity_model
from reelwood.llm.warc import WarcArchive
from reelwood.stores.output import Output


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    matches = find_benchmark_passages(
        read_corpus(spark, tables), read_table(spark, tables, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ``output`` as WARC bundles, then read them back and return the record metadata."""
    archive = WarcArchive(Output(spark, output).folder)
    archive.write(read_corpus(spark, tables, "pages"))
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_documents(spark: SparkSession, tables: str, *, shards: int = 16) -> DataFrame:
    """Return each document's size and checksum, and its shard and slot in a deterministic shuffle.

    Shards are balanced by row count. Adding a shard redistributes all rows, so grown_shard is null.
    """
    size = (F.length(utf8()).cast("bigint") + 1).alias("size")
    checksum = F.crc32(utf8()).alias("text_crc32")
    doc_stats = read_table(spark, tables, "documents").select("doc_id", size, checksum)
    assigned = assign_shards(
        doc_stats, shards, order=[F.asc_nulls_last("doc_id"), "text_crc32", "size"]
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score and offending sentence count, holding out 20% of the labels."""
    docs = read_corpus(spark, tables)
    held_out = in_fold(5, 0)
    scored = train_toxicity_model(
        docs, read_table(spark, tables, "labels").where(~held_out)
    ).score(docs)
    return scored.select(
        *_prediction_columns(held_out, 0.5),
        F.size("offending_spans").alias("n_offending"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Return a short similarity-preserving fingerprint of each document's full text."""
    return with_fingerprints(read_corpus(spark, tables)).select("doc_id", "fingerprint")


def export_token_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all documents to ``output`` as token records, then read them back and return the record metadata."""
    records = TokenRecords(Output(spark, output).folder)
    records.write(read_table(spark, tables, "documents"), Encoder(spark))
    return records.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_quality_holdout() -> Column:
    return in_fold(4, 2)


def quality_model_of(spark: SparkSession, tables: str) -> QualityModel:
    """Train a quality model on the folder's documents and labels, holding out 25% of the labels."""
    labels = read_table(spark, tables, "labels").where(~_is_quality_holdout())
    return train_quality_model(read_corpus(spark, tables), labels)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    scored = quality_model_of(spark, tables).score(read_corpus(spark, tables))
    return scored.select(*_prediction_columns(_is_quality_holdout(), MIN_QUALITY))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens; return each piece's placement and token checksum."""
    pieces = tokenize_and_split(read_corpus(spark, tables), Encoder(spark))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus; return each text with its removed chunk and byte counts."""
    cleaned = remove_repeated_chunks(read_corpus(spark, tables))
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_spans)) AS removed_chunks",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes",
    )


def near_duplicate_groups(
    spark: SparkSession, tables: str, *, threshold: float = 0.85
) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication retains it."""
    return find_near_duplicates(read_corpus(spark, tables), MinHash(threshold))

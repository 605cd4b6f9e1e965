"""Group exact and near-duplicate documents and keep one document per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.files import materialize, materialize_with_cleanup
from reelwood.llm.components import connected_components
from reelwood.llm.corpus import join_on_document_key, document_key, unique_column_name
from reelwood.llm.group_links import link_groups
from reelwood.llm.minhash import SKETCH_SCHEMA, MinHash
from reelwood.llm.texts import apply_text_udf
from reelwood.operators.joins import lookup_join

SIGNATURES_PER_BLOCK = 512
SETS_PER_BLOCK = 128


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link nodes with identical shingle sets to the lowest such node, their ``root``."""
    digest_groups = sketches.groupBy("set_digest").agg(
        F.min("node").alias("root"), F.count("*").alias("nodes")
    )
    duplicate_digests = materialize(
        digest_groups.where(F.col("nodes") > 1).drop("nodes")
    )
    members = lookup_join(
        sketches.select("set_digest", "node"), duplicate_digests, ["set_digest"]
    )
    return materialize(
        members.where(F.col("node") != F.col("root")).select("node", "root")
    )


def _get_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members and signatures of every LSH bucket with more than one member.

    Near duplicates share most of their bands, so each bucket is rekeyed by a hash of its members and
    buckets with identical membership are compared only once.
    """
    banded = sketches.select(F.explode("buckets").alias("bucket"), "node")
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    candidate_buckets = materialize(buckets.where(F.col("nodes") > 1).drop("nodes"))
    groups = (
        lookup_join(banded, candidate_buckets, ["bucket"])
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"))
    )
    members = groups.join(
        sketches.select("node", F.col("signature").alias("payload")), "node"
    )
    return members.select(F.explode("groups").alias("group"), "node", "payload")


def _link_near_duplicates(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links between similar but distinct shingle sets.

    Candidates are first clustered by matching signatures within each bucket. Their full sets are then
    computed and compared within each cluster, so a set is shuffled once instead of once per band.
    """
    clusters = materialize_with_cleanup(
        docs.sparkSession,
        lambda: connected_components(
            link_groups(
                _get_candidate_buckets(sketches),
                minhash.match_signatures,
                SIGNATURES_PER_BLOCK,
            )
        ).join(sketches.select("node", "document"), "node"),
    )
    candidates = join_on_document_key(
        docs.select("doc_id", "text"), clusters, "inner"
    ).dropDuplicates(["node"])
    shingle_sets = apply_text_udf(minhash.shingle_sets, "binary").alias("payload")
    return link_groups(
        candidates.select(F.col("root").alias("group"), "node", shingle_sets),
        minhash.match_sets,
        SETS_PER_BLOCK,
    )


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``document`` key, n_shingles and ``first``, the lowest key in its duplicate group, if any."""
    sketches = docs.select(
        document_key().alias("document"),
        apply_text_udf(minhash.sketches, SKETCH_SCHEMA).alias("sketch"),
    )
    sketches = materialize(
        sketches.select(
            F.monotonically_increasing_id().alias("node"), "document", "sketch.*"
        )
    )
    non_empty = sketches.where(F.col("n_shingles") > 0)
    exact_links = _link_exact_duplicates(non_empty)
    near_links = _link_near_duplicates(
        docs,
        lookup_join(non_empty, exact_links.select("node"), ["node"], "left_anti"),
        minhash,
    )

    nodes = sketches.select("node", "document", "n_shingles")
    components = materialize(
        connected_components(exact_links.union(near_links)).join(
            nodes.drop("n_shingles"), "node"
        )
    )
    canonical_keys = materialize(
        components.groupBy("root").agg(F.min("document").alias("first"))
    )
    return nodes.join(
        lookup_join(components, canonical_keys, ["root"]).select("node", "first"),
        "node",
        "left",
    ).drop("node")


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return doc_id, n_shingles, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the lowest doc_id in the connected component, and documents with that doc_id are
    kept. Every link is verified on the full shingle sets, and no bucket or group is capped: identical
    sets are deduplicated before banding, and large buckets are split as described in
    :func:`~reelwood.llm.group_links.link_groups`.

    Documents without words are never linked. Rows that share a doc_id are linked only by their
    texts. A null doc_id is chosen only if the group has no other. Other columns are ignored.
    """
    groups = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_duplicate_groups(docs, minhash)
    )
    component_id = F.coalesce("first", "document")["doc_id"]
    is_canonical = component_id.eqNullSafe(F.col("document.doc_id"))
    return groups.select(
        "document.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group, preserving the input columns.

    The row with the lowest doc_id is kept, with ties broken by a hash of the text. Repeated rows are kept once.
    """

    def find_duplicate_keys() -> DataFrame:
        grouped = _assign_duplicate_groups(docs, minhash).where(F.isnotnull("first"))
        key_counts = grouped.groupBy(
            "document", (F.col("document") == F.col("first")).alias("is_first")
        ).count()
        return key_counts.where(~F.col("is_first") | (F.col("count") > 1)).drop("count")

    duplicate_keys = materialize_with_cleanup(docs.sparkSession, find_duplicate_keys)
    unique_docs = join_on_document_key(
        docs, duplicate_keys.select("document"), "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.where("is_first").select("document")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "document")
    deduplicated = (
        join_on_document_key(docs, repeated_canonical_keys, "left_semi")
        .withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_docs.union(deduplicated)

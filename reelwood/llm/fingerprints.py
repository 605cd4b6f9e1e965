"""Locality-sensitive fingerprints: similar texts produce similar quartile bucket digests.

The scheme follows TLSH (Oliver, Cheng and Chen, 2013). Byte triplets are hashed into buckets and counted,
and each bucket is stored as the quartile that its count falls in.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.llm.texts import Texts, mix64, apply_text_udf

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
WINDOW_BYTES = 5
LENGTH_BINS_PER_DOUBLING = 4
# Unrelated texts differ by about 1.6 per bucket, so the distance is capped at 2 per bucket.
MAX_DISTANCE = 2 * BUCKETS

# Digest layout: a two-byte checksum, the length, two quartile ratios, and the buckets' high and low bits.
_LENGTH = 2
_RATIOS = 3
_HIGH_BITS = 5
_LOW_BITS = 5 + BUCKETS // 8
_BYTES_PER_CHUNK = 1 << 15


def bucket_counts(texts: Texts) -> np.ndarray:
    """Count the byte triplets that hash to each bucket, per text.

    Each byte forms six triplets, one per pair of the four preceding bytes. Texts are left-padded with zeros.
    """
    lookback = WINDOW_BYTES - 1
    # Read each window as one little-endian integer and extract its triplets with bit masks.
    padded = b"".join([bytes(lookback), texts.data, bytes(8 - lookback)])
    windows = np.ndarray(len(texts.data), "<u8", padded, strides=1)
    masks = np.array(
        [
            sum(0xFF << 8 * i for i in (*pair, lookback))
            for pair in combinations(range(lookback), 2)
        ],
        "u8",
    )
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    for start in range(0, len(windows), _BYTES_PER_CHUNK):
        chunk = windows[start : start + _BYTES_PER_CHUNK].copy()
        first_text, last_text = (
            np.searchsorted(texts.offsets, [start, start + len(chunk) - 1], "right") - 1
        )
        offsets = texts.offsets[first_text : last_text + 2] - start
        for position in range(lookback):
            prefix_indices = offsets[:-1] + position
            chunk[
                prefix_indices[(prefix_indices >= 0) & (prefix_indices < len(chunk))]
            ] &= ~np.uint64((1 << 8 * (lookback - position)) - 1)
        flat_counts = counts[first_text : last_text + 1].reshape(-1)
        row_offsets = np.repeat(
            np.arange(0, len(flat_counts), BUCKETS),
            np.diff(offsets.clip(0, len(chunk))),
        )
        for mask, multiplier in zip(masks, mix64(masks) | 1):
            buckets = ((chunk & mask) * multiplier >> (64 - BUCKET_BITS)).view(np.int64)
            flat_counts += np.bincount(
                row_offsets + buckets, minlength=len(flat_counts)
            )
    return counts


def _compute_digests(texts: Texts) -> pa.Array:
    counts = bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[
        :, [BUCKETS * quarter // 4 - 1 for quarter in (1, 2, 3)]
    ]
    levels = sum(
        (counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T
    )
    fields = [
        texts.hashes().astype(">u2").view(np.uint8).reshape(-1, 2),
        np.log2(np.diff(texts.offsets)[:, None] + 1) * LENGTH_BINS_PER_DOUBLING,
        quartiles[:, :2] * 16 // np.maximum(quartiles[:, 2:], 1),
        np.packbits(levels >> 1, axis=1),
        np.packbits(levels & 1, axis=1),
    ]
    return pa.array(
        [
            row.tobytes().hex()
            for row in np.hstack([field.astype(np.uint8) for field in fields])
        ]
    )


def fingerprint(text: Column | str = "text") -> Column:
    """Return the digest of the full text as 138 hex digits.

    Equal texts have equal digests. Null is treated as the empty text, which also has a digest. Texts of
    only a few bytes leave most buckets empty, so their digests are all similar.
    """
    return apply_text_udf(_compute_digests, "string", text)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each document's ``fingerprint``, in one scan and without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint())


def _extract_digest_field(
    digest: Column | str, byte_offset: int, size: int = 1
) -> Column:
    return F.conv(F.substring(digest, 2 * byte_offset + 1, 2 * size), 16, -10).cast(
        "bigint"
    )


def _bucket_distance(
    left: Column | str, right: Column | str, byte_offset: int
) -> Column:
    """Sum the quartile differences over 64 buckets, scoring lowest versus highest as six."""
    left_high, left_low, right_high, right_low = (
        _extract_digest_field(digest, field_offset + byte_offset, 8)
        for digest in (left, right)
        for field_offset in (_HIGH_BITS, _LOW_BITS)
    )
    # A bit is set where exactly one of the two counts exceeds the first, second or third quartile.
    q1_diff = left_high.bitwiseOR(left_low).bitwiseXOR(right_high.bitwiseOR(right_low))
    q2_diff = left_high.bitwiseXOR(right_high)
    q3_diff = left_high.bitwiseAND(left_low).bitwiseXOR(
        right_high.bitwiseAND(right_low)
    )
    return (
        F.bit_count(q1_diff)
        + F.bit_count(q2_diff)
        + F.bit_count(q3_diff)
        + 3 * F.bit_count(q1_diff.bitwiseAND(q3_diff))
    )


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DISTANCE``, or null if either is null."""

    def field_distance(byte_offset: int, size: int = 1) -> Column:
        return F.abs(
            _extract_digest_field(left, byte_offset, size)
            - _extract_digest_field(right, byte_offset, size)
        )

    header = [
        F.least(field_distance(0, 2), F.lit(1)),
        F.least(4 * field_distance(_LENGTH), F.lit(64)),
        field_distance(_RATIOS),
        field_distance(_RATIOS + 1),
    ]
    body = [
        _bucket_distance(left, right, byte_offset)
        for byte_offset in range(0, BUCKETS // 8, 8)
    ]
    total = F.least(reduce(operator.add, header + body), F.lit(MAX_DISTANCE))
    return F.when(F.isnotnull(left) & F.isnotnull(right), total)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two digests, from 0 (maximum distance) to 1 (equal)."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE

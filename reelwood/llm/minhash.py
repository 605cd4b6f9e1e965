"""Shingle sets, MinHash signatures, and similarity predicates for both."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from reelwood.functions.columns import SEED
from reelwood.llm.group_links import LinkPredicate
from reelwood.llm.texts import Texts, build_byte_class_table, mix64, lengths_to_offsets
from reelwood.operators.batches import as_lists

SKETCH_SCHEMA = (
    "n_shingles bigint, set_digest binary, signature binary, buckets array<bigint>"
)

_WORD_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0d]")
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A document is represented as its set of shingles of ``shingle_words`` consecutive words, after ASCII
    lowercasing and splitting on ASCII whitespace; a shorter document forms one shingle. Two documents
    are linked if their Jaccard similarity is at least ``threshold``.

    A signature holds the minima of ``hashes`` multiply-add-shift hash functions. The band width and the
    required number of matching positions are each maximized subject to a false negative rate of at most
    ``miss_chance`` for a pair exactly at the threshold. The rate is lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 192
    miss_chance: float = 1e-6
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        if (1 - self.threshold) ** self.hashes > self.miss_chance:
            raise ValueError(
                "there are too few hashes to miss pairs at this threshold so rarely"
            )

    @cached_property
    def band_width(self) -> int:
        widths = range(1, self.hashes + 1)
        return max(
            n
            for n in widths
            if (1 - self.threshold**n) ** (self.hashes // n) <= self.miss_chance
        )

    @cached_property
    def min_agreements(self) -> int:
        """Minimum number of matching signature positions, from the binomial distribution at the threshold."""
        pmf = np.ones(1)
        for _ in range(self.hashes):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return int(np.searchsorted(np.cumsum(pmf), self.miss_chance, "right"))

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _sets(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield each text's distinct 64-bit shingle hashes in ascending order."""
        words = texts.lowered().words(_WORD_BYTES)
        width = self.shingle_words
        # Right-pad each text with zeros so that shingles never cross texts and a short text still has one.
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.owners()] = (
            words.vocabulary.hashes()[words.codes]
        )
        shingles = np.zeros(len(padded) - width, np.uint64)
        for offset, multiplier in enumerate(
            mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
        ):
            shingles += padded[offset : offset + len(shingles)] * multiplier
        for start, word_count in zip(starts.tolist(), words.counts().tolist()):
            sorted_hashes = np.sort(
                shingles[
                    start : start + max(word_count - width + 1, min(word_count, 1))
                ]
            )
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )

    def shingle_sets(self, texts: Texts) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in self._sets(texts)], pa.binary()
        )

    def sketches(self, texts: Texts) -> pa.StructArray:
        """Return each text's shingle count, 128-bit set digest, signature (one byte per minimum) and bucket per band."""
        random_bytes = hashlib.shake_128(str(self.seed).encode()).digest(
            16 * self.hashes
        )
        multipliers, addends = np.frombuffer(random_bytes, "<u8").reshape(
            2, self.hashes, 1
        )
        sets = list(self._sets(texts))
        minima = np.full((len(texts), self.hashes), np.iinfo(np.uint64).max, np.uint64)
        for text_minima, shingles in zip(minima, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                hashed = multipliers * (
                    shingles[start : start + _SHINGLES_PER_BATCH] >> 32
                )
                hashed += addends
                np.minimum(text_minima, hashed.min(axis=1), out=text_minima)
        minima >>= 32

        num_bands = self.hashes // self.band_width
        buckets = mix64(np.arange(num_bands, dtype=np.uint64))
        for band_row in range(self.band_width):
            buckets = mix64(
                buckets + minima[:, band_row * num_bands : (band_row + 1) * num_bands]
            )
        columns = [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                pa.binary(),
            ),
            pa.array([row.tobytes() for row in minima.astype(np.uint8)], pa.binary()),
            as_lists(buckets.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_digest", "signature", "buckets"]
        )

    def match_signatures(self, signatures: list[bytes]) -> LinkPredicate:
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self.hashes)
        return (
            lambda member, candidates: (matrix[candidates] == matrix[member]).sum(
                axis=1
            )
            >= self.min_agreements
        )

    def match_sets(self, sets: list[bytes]) -> LinkPredicate:
        sizes = np.array([len(shingles) // 8 for shingles in sets])
        unique_shingles, codes = np.unique(
            np.frombuffer(b"".join(sets), np.uint64), return_inverse=True
        )
        encoded_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
        in_member_set = np.zeros(len(unique_shingles), bool)
        numerator, denominator = self._exact_threshold

        def is_linked(member: int, candidates: np.ndarray) -> np.ndarray:
            in_member_set[encoded_sets[member]] = True
            is_shared = in_member_set[
                np.concatenate(
                    [encoded_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_member_set[encoded_sets[member]] = False
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return denominator * intersection_sizes >= numerator * (
                sizes[member] + sizes[candidates] - intersection_sizes
            )

        return is_linked

"""Wu-Manber (1994) multi-pattern matching over sequences of word IDs."""

from __future__ import annotations

import numpy as np

from reelwood.llm.texts import bounded_slices, lengths_to_offsets, concat_ranges

BLOCK_SYMBOLS = 3
MAX_TABLE_BITS = 24
# Number of positions each cursor scans. All cursors in a text advance in one vectorized step.
POSITIONS_PER_CURSOR = 256
COMPARISONS_PER_BATCH = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Finds all occurrences of equal-length patterns, given as the rows of a symbol matrix.

    The shift table maps the block of symbols at a cursor to the distance the cursor can safely
    skip. When the shift is 0, the patterns that end in that block are filtered by prefix hash,
    and the remaining candidates are verified against the text symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(BLOCK_SYMBOLS, (self.length + 1) // 2)
        self._bits = min(MAX_TABLE_BITS, patterns.size.bit_length() + 3)

        symbols = patterns.ravel()
        starts = np.arange(num_patterns) * self.length
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._hash(symbols, starts + self.length - 1 - shift)] = shift
        keys = self._bucket_keys(symbols, starts)
        self._bucketed = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._bucketed]

    def _hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the blocks ending at the positions in ``ends`` (inclusive)."""
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * _MULTIPLIER
        return (hashes >> (64 - self._bits)).astype(np.int64)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._hash(symbols, starts + self.length - 1)
        return suffix_hashes << self._bits | self._hash(
            symbols, starts + self._block - 1
        )

    def possible_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(symbols), POSITIONS_PER_CURSOR)
        limits = np.minimum(cursors + POSITIONS_PER_CURSOR, len(symbols))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends) - (self.length - 1)

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        candidates = self.possible_starts(symbols)
        keys = self._bucket_keys(symbols, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        matches = [np.empty((2, 0), np.int64)]
        for batch in bounded_slices(lengths_to_offsets(sizes), COMPARISONS_PER_BATCH):
            starts = np.repeat(candidates[batch], sizes[batch])
            pattern_ids = self._bucketed[
                concat_ranges(bucket_starts[batch], sizes[batch])
            ]
            for offset in range(self.length):
                is_match = (
                    symbols[starts + offset] == self.patterns[pattern_ids, offset]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.stack([starts, pattern_ids]))
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

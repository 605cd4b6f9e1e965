"""Vectorized CRC-32C for batches of messages. The standard library's CRC-32 uses a different polynomial."""

from __future__ import annotations

import numpy as np

from reelwood.llm.texts import Texts, lengths_to_offsets

# Bit-reversed Castagnoli polynomial.
POLYNOMIAL = 0x82F63B78
WORDS_PER_FOLD = 16
# Four-byte prefix that advances the CRC register from 0 to the standard initial value, 0xFFFFFFFF.
_INIT_PREFIX = bytes.fromhex("54641f64")
# Entry [i, b] is the word with byte b at byte position i and zeros elsewhere.
_SINGLE_BYTES = (
    np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
)


def _apply_linear_map(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Transform each word by the linear map from ``_SINGLE_BYTES`` to ``table``."""
    word_bytes = np.ascontiguousarray(words, "<u4")[..., None].view(np.uint8)
    term0, term1, term2, term3 = (table[i].take(word_bytes[..., i]) for i in range(4))
    return term0 ^ term1 ^ term2 ^ term3


def _build_word_shift_table() -> np.ndarray:
    table = _SINGLE_BYTES
    for _ in range(32):
        table = (table >> 1) ^ (table & 1) * np.uint32(POLYNOMIAL)
    return table


def crc32c(messages: list[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message.

    A zero-initialized CRC is linear and unaffected by leading zeros. This allows each 16-word block to
    be folded into one word in a vectorized pass, repeated until every message is a single word.
    """
    word_shift_table = shift_table = _build_word_shift_table()
    buffers, block_bytes = [
        _INIT_PREFIX + message for message in messages
    ], 4 * WORDS_PER_FOLD
    while True:
        buffers = [bytes(-len(buffer) % block_bytes) + buffer for buffer in buffers]
        words = np.frombuffer(b"".join(buffers), "<u4").reshape(-1, WORDS_PER_FOLD)
        folded, next_table = words[:, 0], shift_table
        for i in range(1, WORDS_PER_FOLD):
            folded = _apply_linear_map(shift_table, folded) ^ words[:, i]
            next_table = _apply_linear_map(shift_table, next_table)
        if len(folded) == len(buffers):
            return ~_apply_linear_map(word_shift_table, folded)
        offsets = lengths_to_offsets(
            [len(buffer) // WORDS_PER_FOLD for buffer in buffers]
        )
        buffers, shift_table = (
            Texts(folded.astype("<u4").view(np.uint8), offsets),
            next_table,
        )


def masked_crc32c(messages: list[bytes]) -> np.ndarray:
    """Compute masked (rotated and offset) checksums, so data with embedded CRCs can be safely checksummed."""
    checksums = crc32c(messages)
    return (checksums >> 15 | checksums << 17) + np.uint32(0xA282EAD8)

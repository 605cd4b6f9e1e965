"""Tokenize full texts into token IDs, stored as little-endian uint32 values in a binary column."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelwood.llm.texts import Texts, build_byte_class_table, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Recommended encoding batch size in bytes. Larger batches have a higher share of duplicate words.
ENCODING_BYTES = 8 << 20
FRAGMENTS_PER_STRING = 512
STRINGS_PER_CALL = 64

_BLANK, _MARK, _LETTER, _OTHER_ASCII, _NOT_ASCII = range(1, 6)
_BYTE_CLASSES = build_byte_class_table(
    rb"[ \n]", rb"[.,;:!?]", rb"[A-Za-z]", rb"[!-~]", rb"[\x80-\xff]"
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = build_byte_class_table(rb"[\x80\x81\x9a\xa0\xc2]")


def _replace_invalid_utf8(texts: Texts) -> Texts:
    """Replace invalid UTF-8 bytes with U+FFFD. Valid input is returned without copying."""
    try:
        texts.to_arrow().cast(pa.large_string())
    except pa.ArrowInvalid:
        return Texts.of([text.decode(errors="replace").encode() for text in texts])
    return texts


def _find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return a mask of the positions where a byte-level tokenizer starts a new token in any context.

    These are before a space or newline that follows non-whitespace, and before any of ``.,;:!?`` that follows a letter.
    """
    classes = texts.translated(_BYTE_CLASSES)
    non_space = classes > _BLANK
    non_space[1:] &= (classes[1:] != _NOT_ASCII) | (
        texts.translated(_UNICODE_SPACE_BYTES)[:-1] == 0
    )
    splits = np.zeros(len(classes) + 1, bool)
    splits[1:-1] = (classes[1:] == _BLANK) & non_space[:-1] | (classes[1:] == _MARK) & (
        classes[:-1] == _LETTER
    )
    return splits


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return the byte length per token ID, or None unless the tokenizer is lossless and splits at the safe points."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    model = config["model"]
    if (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            "merges" in model,
        )
        != ("ByteLevel", True, True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(set(token["content"]) & set(" \n.,;:!?") for token in added_tokens)
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


class Encoder:
    """Encodes texts using a ``tokenizers`` vocabulary file and appends ``end_id`` to each.

    The file is loaded on the driver and broadcast. It defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    No special tokens are added, and invalid UTF-8 bytes are treated as U+FFFD.

    Most words in a corpus are duplicates, so with a byte-level vocabulary, texts are split at
    guaranteed token boundaries and each distinct fragment is encoded only once. The resulting IDs
    are identical to encoding the full text. Other tokenizers receive the texts unsplit.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: str | None = None, *, end_id: int = 0
    ) -> None:
        config_json = Path(
            vocabulary or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        ).read_text("utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._token_sizes = _token_sizes(json.loads(config_json))
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def _whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self._tokenizer.value.encode_batch_fast
        strings = [text.decode() for text in texts]
        batches = (
            strings[start : start + STRINGS_PER_CALL]
            for start in range(0, len(strings), STRINGS_PER_CALL)
        )
        ids = [
            np.array(encoding.ids, ID_TYPE)
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _by_fragments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        splits = _find_safe_split_points(texts)
        splits[texts.offsets] = True
        splits = np.flatnonzero(splits)
        fragments = Texts(texts.data, splits).to_arrow().dictionary_encode()
        distinct = Texts.of(fragments.dictionary)

        # Encode fragments that meet at a safe split point as one string, then recover their boundaries from token sizes.
        is_boundary = ~_find_safe_split_points(distinct)[distinct.offsets]
        is_boundary[::FRAGMENTS_PER_STRING] = True
        ids, _ = self._whole(Texts(distinct.data, distinct.offsets[is_boundary]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]), distinct.offsets
        )
        encoded = Texts.of(
            Texts(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)
            .to_arrow()
            .take(fragments.indices)
        )
        return (
            encoded.data.view(ID_TYPE),
            encoded.offsets[np.searchsorted(splits, texts.offsets)] // ID_TYPE.itemsize,
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text's IDs."""
        texts = _replace_invalid_utf8(texts)
        ids, offsets = (
            self._whole(texts)
            if self._token_sizes is None
            else self._by_fragments(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

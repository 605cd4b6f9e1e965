"""Small test corpora. All words, insults and low-quality text are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
WORDS = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mé", "nu", "ri", "sö", "ta", "vi"], repeat=3)
]
# Column names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = [
    *[
        "document",
        "Fields",
        "found",
        "earlier",
        "row",
        "hash",
        "start",
        "node",
        "root",
        "group",
        "count",
        "label",
    ],
    *[
        "source_partition",
        "sorted_partition",
        "before",
        "own_spans",
        "_salt",
        "a.b",
        "tie",
        "payload",
        "draw",
    ],
]


def words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=count)


def generate_text(seed: int, lines: int = 4) -> str:
    """Generate random text with two six-word sentences per line."""
    sampled_words = words(seed, 12 * lines)
    sentences = [
        " ".join(sampled_words[i : i + 6]).capitalize() + "."
        for i in range(0, len(sampled_words), 6)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


# Exceeds the block size that tasks use to process text.
VERY_LONG_TEXT = generate_text(0, lines=13_000)
EDGE_CASE_ROWS = [
    (None, generate_text(1)),
    (None, None),
    (-(2**63), ""),
    (2**63 - 1, " \n\t "),
    (1, None),
    (2, "x"),
    (3, generate_text(3)),
    (3, generate_text(3)),
    (4, generate_text(4)),
    (4, generate_text(5)),
    (5, "Ünï 日本語 😀\x00 it's  a  B\r\n\r\n<|endoftext|>!"),
    (6, VERY_LONG_TEXT),
]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *[
            F.create_map(F.lit("own"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ],
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    rows = result.drop("text").collect()
    assert rows and all(
        row[name] == {"own": name} for row in rows for name in CONFLICTING_COLUMNS
    )


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary(name))


@cache
def token_bytes(text: str | None, name: str = "byte_bpe_50k.json") -> bytes:
    """Encode the full text with the reference tokenizer and return its token IDs, plus the EOS ID, as bytes."""
    return np.array(
        [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()

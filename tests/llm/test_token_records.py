"""Token IDs match the library's full-text encoding and round-trip through record files."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import SparkSession

from reelwood.files import SharedPath
from reelwood.llm.crc32c import crc32c
from reelwood.llm.texts import Texts
from reelwood.llm.token_records import TokenRecords
from reelwood.llm.tokens import Encoder
from tests import sessions
from tests.building import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    token_bytes,
    vocabulary,
    with_conflicting_columns,
)

ROWS = [
    (doc_id, generate_text(doc_id)) for doc_id in range(200, 100, -1)
] + EDGE_CASE_ROWS
WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
EDGE_CASE_FRAGMENTS = [
    *" \n .,!?'1aéà語😀᠎​́\x00",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    *WHITE_SPACE,
]


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def reference_masked_crc32c(message: bytes) -> bytes:
    checksum = bitwise_crc32c(message)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def encode_to_bytes(encoder: Encoder, texts: list[bytes]) -> list[bytes]:
    ids, offsets = encoder.encode(Texts.of(texts))
    return [ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark)


def write_test_records(
    spark: SparkSession, encoder: Encoder, folder: Path, rows: list[tuple]
) -> TokenRecords:
    spark = sessions.with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    records = TokenRecords(SharedPath(spark, str(folder)))
    records.write(
        with_conflicting_columns(make_documents_df(spark, rows)),
        encoder,
        file_bytes=4000,
    )
    return records


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just(" "), max_size=30).map(
            "".join
        ),
        max_size=6,
    )
)
def test_fragment_encoding_matches_full_text_encoding(
    encoder: Encoder, texts: list[str]
) -> None:
    assert encode_to_bytes(encoder, [text.encode() for text in texts]) == [
        token_bytes(text) for text in texts
    ]


def test_encodes_with_custom_tokenizer_and_replaces_invalid_utf8(
    spark: SparkSession, encoder: Encoder
) -> None:
    custom_encoder = Encoder(spark, vocabulary("word_bpe_49k.json"))
    assert encode_to_bytes(custom_encoder, [generate_text(1).encode(), b""]) == [
        token_bytes(generate_text(1), "word_bpe_49k.json"),
        bytes(4),
    ]
    assert encode_to_bytes(encoder, [b"a \xff b"]) == [token_bytes("a � b")]


def test_crc32c_matches_bitwise_reference() -> None:
    messages = [
        random.Random(size).randbytes(size)
        for size in [*range(70), 1019, 1020, 1021, 17_000]
    ]
    assert crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


def test_all_rows_read_back_in_doc_id_order(
    spark: SparkSession, encoder: Encoder, tmp_path: Path
) -> None:
    rows = write_test_records(spark, encoder, tmp_path, ROWS).read().collect()
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
        None,
    ]
    assert {(row.doc_id, row.ids) for row in rows} == {
        (doc_id, token_bytes(text)) for doc_id, text in ROWS
    }
    assert [row.record_no for row in rows] == list(range(len(ROWS)))
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [len(row.ids) // 4 for row in rows]
    ).tolist()


def test_files_are_readable_without_index(
    spark: SparkSession, encoder: Encoder, tmp_path: Path
) -> None:
    write_test_records(spark, encoder, tmp_path, ROWS[:100])
    files = sorted((tmp_path / "files").iterdir())
    parsed_records = []
    data = b"".join(file.read_bytes() for file in files)
    while data:
        end = 12 + struct.unpack("<Q", data[:8])[0]
        assert (data[8:12], data[end : end + 4]) == (
            reference_masked_crc32c(data[:8]),
            reference_masked_crc32c(data[12:end]),
        )
        parsed_records.append(
            (
                struct.unpack("<q", data[12:20])[0],
                np.frombuffer(data[22:end], "<u2").astype("<u4").tobytes(),
            )
        )
        data = data[end + 4 :]
    assert len(files) > 4 and parsed_records == [
        (doc_id, token_bytes(text)) for doc_id, text in sorted(ROWS[:100])
    ]


def test_read_supports_seeded_shuffle_and_doc_id_filter(
    spark: SparkSession, encoder: Encoder, tmp_path: Path
) -> None:
    records = write_test_records(spark, encoder, tmp_path, ROWS[:100])
    shuffled_rows, same_seed_rows, other_seed_rows = (
        records.read(shuffle_seed=seed).select("doc_id", "ids").collect()
        for seed in (1, 1, 2)
    )
    assert (
        shuffled_rows == same_seed_rows != other_seed_rows
        and shuffled_rows != sorted(shuffled_rows)
    )
    assert sorted(shuffled_rows) == [
        (doc_id, token_bytes(text)) for doc_id, text in sorted(ROWS[:100])
    ]
    filtered_df = records.read(frame(spark, [(150,), (107,), (5,)], "doc_id bigint"))
    assert [row.ids for row in filtered_df.collect()] == [
        token_bytes(generate_text(107)),
        token_bytes(generate_text(150)),
    ]


def test_bit_flip_fails_checksum_validation(
    spark: SparkSession, encoder: Encoder, tmp_path: Path
) -> None:
    records = write_test_records(spark, encoder, tmp_path, ROWS[:1])
    # Simulate file corruption.
    [file] = (tmp_path / "files").iterdir()
    data = bytearray(file.read_bytes())
    data[40] ^= 1
    file.write_bytes(data)
    with pytest.raises(PythonException, match="checksums"):
        records.read().collect()


def test_round_trips_32_bit_token_ids_and_empty_input(
    spark: SparkSession, encoder: Encoder, tmp_path: Path
) -> None:
    uint32_records = write_test_records(
        spark, Encoder(spark, end_id=70_000), tmp_path / "wide", [(1, None)]
    )
    assert uint32_records.read().first().ids == struct.pack("<I", 70_000)
    assert (
        write_test_records(spark, encoder, tmp_path / "empty", []).read().collect()
        == []
    )

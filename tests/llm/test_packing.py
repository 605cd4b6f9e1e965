"""Tests that histogram-based packing matches per-piece best-fit packing and preserves every token."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from reelwood.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_pieces,
    plan_slots,
)
from reelwood.llm.tokens import Encoder
from tests.building import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    token_bytes,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length int"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    sequences = []
    for length in sorted(lengths, reverse=True):
        best_sequence = max(
            (sequence for sequence in sequences if sum(sequence) + length <= capacity),
            key=sum,
            default=None,
        )
        if best_sequence is None:
            sequences.append([length])
        else:
            best_sequence.append(length)
    return sequences


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_plan_matches_best_fit_decreasing(histogram: dict[int, int]) -> None:
    sequences = defaultdict(list)
    for slots in plan_slots(histogram, 24):
        for i in range(slots.end_rank - slots.first_rank):
            sequence = sequences[slots.first_sequence + i // slots.per_sequence]
            assert (
                sum(sequence)
                == slots.first_offset + i % slots.per_sequence * slots.length
            )
            sequence.append(slots.length)
    assert sequences == dict(
        enumerate(best_fit(list(Counter(histogram).elements()), 24))
    )


def test_plan_stays_small_for_trillions_of_pieces() -> None:
    plan = plan_slots({length: 10**9 + length**2 for length in range(1, 2049)}, 2048)
    assert len(plan) < 10 * 2048


def test_place_pieces_assigns_expected_sequences_and_offsets(
    spark: SparkSession,
) -> None:
    pieces = frame(
        spark, [(1, 0, 3), (2, 0, 7), (3, 0, 5), (4, 0, 3), (5, 0, 2)], PIECES_SCHEMA
    )
    packed_df = place_pieces(with_conflicting_columns(pieces), 10)
    placements = sorted(packed_df.select("doc_id", "sequence_id", "offset").collect())
    assert placements == [(1, 0, 7), (2, 0, 0), (3, 1, 0), (4, 1, 5), (5, 1, 8)]
    assert_conflicting_columns_preserved(packed_df)


def test_sequences_contain_every_token_exactly_once(
    cramped_spark: SparkSession,
) -> None:
    boundary_rows = [(i, " the" * (256 * i - 1)) for i in (7, 8)] + [
        (9, " the" * 255),
        (10, " the" * 256),
    ]
    rows = (
        [(i, generate_text(i, i % 7)) for i in range(100, 250)]
        + [(99, "copy")] * 80
        + boundary_rows
        + EDGE_CASE_ROWS
    )
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(cramped_spark, rows)),
        Encoder(cramped_spark),
        256,
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    expected = Counter()
    for doc_id, token_ids in ((doc_id, token_bytes(text)) for doc_id, text in rows):
        end_offsets = range(len(token_ids) // 4, 0, -256)[::-1]
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[
                doc_id, piece, start, end - start, token_ids[4 * start : 4 * end]
            ] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, row.ids) for row in pieces
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for row in pieces:
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 256
        )
        sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences
    partial_lengths = [row.length for row in pieces if row.length < 256]
    assert len(sequences) == len(pieces) - len(partial_lengths) + len(
        best_fit(partial_lengths, 256)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark: SparkSession, length: int | None) -> None:
    with pytest.raises(ValueError, match="from 1 to 10"):
        place_pieces(frame(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_empty_input(spark: SparkSession) -> None:
    assert pack_documents(make_documents_df(spark, []), Encoder(spark)).collect() == []

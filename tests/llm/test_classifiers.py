"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelwood.llm.learning import LabelledSample, sigmoid
from reelwood.llm.quality import QualityModel, fit_temperature, train_quality_model
from reelwood.llm.texts import Texts
from reelwood.llm.toxicity import ToxicityModel, train_toxicity_model
from reelwood.llm.word_vectors import RandomIndexing, WordVectors
from tests.building import frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# The insults and low-quality text below are synthetic test data.
INSULTS = ["grobnik", "Grobniks", "zorfhead", "ÖZZWIT"]


def make_toxic_text(seed: int) -> tuple[str, str]:
    """Return a generated text and the single toxic sentence it contains."""
    rng = random.Random(seed)
    lines = generate_text(seed, 6).split("\n")
    sentence = f"Kalomé {rng.choice(INSULTS)} tavinu"
    lines.insert(rng.randrange(7), f"{sentence}!")
    return "\n".join(lines), sentence


def make_low_quality_text(seed: int) -> str:
    corrupt_word = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} " * 9,
    ][seed % 3]
    return " ".join(map(corrupt_word, generate_text(seed, 1 + seed % 5).split()))


@pytest.fixture(scope="module")
def toxicity(spark: SparkSession) -> ToxicityModel:
    rows = [
        (
            i,
            (
                make_toxic_text(i)[0]
                if i % 4 == 0
                else f"{generate_text(i, 6)} Kalomé tavinu!"
            ),
        )
        for i in range(400)
    ]
    labels = frame(spark, [(i, int(i % 4 == 0)) for i in range(400)], LABELS_SCHEMA)
    return train_toxicity_model(
        with_conflicting_columns(make_documents_df(spark, rows)), labels, "label"
    )


@pytest.fixture(scope="module")
def quality(spark: SparkSession) -> QualityModel:
    rows = [
        (i, make_low_quality_text(i) if i % 4 == 0 else generate_text(i, 1 + i % 9))
        for i in range(400)
    ]
    labels = frame(spark, [(i, int(i % 4 > 0)) for i in range(400)], LABELS_SCHEMA)
    return train_quality_model(
        with_conflicting_columns(make_documents_df(spark, rows)), labels, "label"
    )


def test_locates_toxic_sentences_from_document_level_labels(
    spark: SparkSession, toxicity: ToxicityModel
) -> None:
    rows = [
        (i, make_toxic_text(i)[0] if i % 2 else generate_text(i, 6))
        for i in range(1000, 1100)
    ]
    for row in toxicity.score(make_documents_df(spark, rows)).collect():
        toxic_sentences = [
            row.text[span.start : span.end] for span in row.offending_spans
        ]
        assert (row.score >= 0.5, toxic_sentences) == (
            (True, [make_toxic_text(row.doc_id)[1]]) if row.doc_id % 2 else (False, [])
        )


def test_toxicity_prediction_is_robust_to_document_length(
    spark: SparkSession, toxicity: ToxicityModel
) -> None:
    scored_df = toxicity.score(
        make_documents_df(spark, [(0, VERY_LONG_TEXT), (1, f"{VERY_LONG_TEXT} Özzwit")])
    )
    assert [
        round(row.score)
        for row in scored_df.select("doc_id", "score").orderBy("doc_id").collect()
    ] == [0, 1]


def test_sentence_scores_combine_by_noisy_or(spark: SparkSession) -> None:
    constant_model = ToxicityModel(
        np.empty(0, np.uint64), np.empty(0), bias=0.0, leak=-np.inf
    )
    scored_df = constant_model.score(
        make_documents_df(
            spark, [(0, "?!"), (1, "a b"), (2, "a. b"), (3, "a... b!\n\nc d")]
        )
    )
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx([0, 0.5, 0.75, 0.875])


def test_quality_filter_drops_only_low_quality_documents(
    spark: SparkSession, quality: QualityModel
) -> None:
    rows = [
        (i, make_low_quality_text(i) if i % 2 else generate_text(i, 1 + i % 9))
        for i in range(1000, 1200)
    ]
    filtered_df = quality.keep_good(
        make_documents_df(spark, rows).withColumn("score", F.lit("own"))
    )
    assert sorted((row.doc_id, row.score) for row in filtered_df.collect()) == [
        (i, "own") for i in range(1000, 1200, 2)
    ]


@pytest.mark.parametrize("model", ["toxicity", "quality"])
def test_edge_case_scores_depend_only_on_text(
    request: pytest.FixtureRequest, spark: SparkSession, model: str
) -> None:
    score = request.getfixturevalue(model).score
    scored_df = score(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)).withColumn(
            "score", F.lit("old")
        )
    )
    rows = scored_df.select(
        F.xxhash64(F.coalesce("text", F.lit(""))), "score"
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len(set(rows)) == len({text or "" for _, text in EDGE_CASE_ROWS})
    assert_conflicting_columns_preserved(scored_df)
    assert score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "train, unlabelled_score", [(train_toxicity_model, 0.0), (train_quality_model, 0.5)]
)
def test_training_handles_empty_and_single_class_data(
    spark: SparkSession, train, unlabelled_score: float
) -> None:
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:-1])
    untrained_model = train(
        make_documents_df(spark, []), frame(spark, [], LABELS_SCHEMA), "label"
    )
    assert {row.score for row in untrained_model.score(docs).collect()} == {
        unlabelled_score
    }
    single_class_model = train(
        docs, frame(spark, [(1, 1), (3, 1), (4, 1)], LABELS_SCHEMA), "label"
    )
    assert single_class_model.score(docs).where("doc_id = 3").first().score > 0.7


def test_sample_is_bounded_and_ignores_invalid_labels(spark: SparkSession) -> None:
    docs = make_documents_df(
        spark, [(i, "b") for i in range(50)] + [(0, "a"), (None, "c")]
    )
    labels = [(i, int(i < 2)) for i in range(40)] + [
        (0, 1),
        (5, 1),
        (41, None),
        (42, 7),
        (None, 1),
        (99, 1),
    ]
    sample = LabelledSample.draw(
        docs, frame(spark, labels, LABELS_SCHEMA), "label", max_documents=10
    )
    assert sample.totals == (37, 2)
    assert sorted((row.label, row.text) for row in sample.rows.collect()) == [
        (0, "b")
    ] * 5 + [(1, "a"), (1, "b")]
    weights = sample.weights(np.array([0, 0, 0, 0, 0, 1, 1]))
    assert (weights.mean(), weights[5:].sum() / weights.sum()) == pytest.approx(
        (1, 2 / 39)
    )


def test_word_vectors_sum_neighbouring_index_vectors(spark: SparkSession) -> None:
    indexing = RandomIndexing(rows=97, dimensions=8)
    texts = [generate_text(i, 2) for i in range(20)] + ["", "lone"]
    (dimensions, signs), expected = indexing.index_vectors(), np.zeros((97, 8))
    for word_ids, _ in (indexing.words(Texts.of([text.encode()])) for text in texts):
        for i, word_id in enumerate(word_ids):
            for neighbour in [*word_ids[max(i - 2, 0) : i], *word_ids[i + 1 : i + 3]]:
                np.add.at(
                    expected[word_id], dimensions[:, neighbour], signs[:, neighbour]
                )
    assert (
        indexing.context_sums(make_documents_df(spark, list(enumerate(texts))))
        == expected
    ).all()


def test_rare_words_do_not_collide_with_common_words(spark: SparkSession) -> None:
    common, rare = (
        " ".join(map(str, numbers)) for numbers in (range(2000), range(2000, 100_000))
    )
    vectors = WordVectors.learn(
        make_documents_df(spark, [(0, common), (1, rare), (2, common)])
    )
    word_ids, text_ids = vectors.indexing.words(
        Texts.of([common.encode(), rare.encode(), b"unseen"])
    )
    assert len(set(word_ids[text_ids == 0])) == 2000 and set(
        word_ids[text_ids == 0]
    ).isdisjoint(word_ids[text_ids > 0])
    assert vectors.table[word_ids[text_ids < 2]].any(axis=1).all()


@pytest.mark.parametrize("repeats", [60, 65, 16_000, 16_385])
def test_large_context_sums_stay_exact(spark: SparkSession, repeats: int) -> None:
    docs = spark.range(3, numPartitions=3).select(F.lit("ka " * repeats).alias("text"))
    assert np.abs(
        RandomIndexing(marks=1, reach=1).context_sums(docs)
    ).sum() == 3 * 2 * (repeats - 1)


def test_pooling_covers_every_word_of_a_long_text() -> None:
    vectors = WordVectors(
        RandomIndexing(rows=97, dimensions=8),
        np.random.default_rng(0).normal(size=(97, 8)),
    )
    texts = Texts.of([VERY_LONG_TEXT.encode()])
    word_ids = vectors.indexing.words(texts)[0]
    embeddings = vectors.table[word_ids]
    mean = vectors.table[word_ids].mean(axis=0)
    stats = [
        np.linalg.norm(mean),
        (embeddings[1:] * embeddings[:-1]).sum() / len(embeddings),
        len(set(word_ids)) / len(embeddings),
        np.log(len(embeddings)),
    ]
    assert vectors.pool(texts)[0] == pytest.approx([*mean, *stats], rel=1e-5)


def test_temperature_scaling_corrects_overconfidence() -> None:
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(len(labels))) == pytest.approx(
        3, rel=0.06
    )

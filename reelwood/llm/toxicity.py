"""Detect toxic sentences with a model trained on document-level labels.

Each sentence's toxicity probability is a logistic function of its word features. A document is toxic
if any of its sentences is (noisy-OR). Fitting this to document labels lets the model infer which
sentences are toxic, and a single toxic sentence is enough regardless of document length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.files import short_lived_scratch, materialize
from reelwood.llm.corpus import utf8, with_struct_fields
from reelwood.llm.learning import LabelledSample, adam_steps, sigmoid
from reelwood.llm.texts import (
    Texts,
    Words,
    build_byte_class_table,
    group_into_lists,
    mix64,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from reelwood.runtime import create_local_df

MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_BYTES = 32 << 20
# Features are whole words plus stems (prefixes) of these byte lengths, which cover inflected and compound forms.
STEM_BYTES = range(3, 11)
# A feature must be MIN_LIFT times as frequent in toxic documents, with a log-likelihood ratio of at least MIN_EVIDENCE.
MIN_LIFT = 4
MIN_EVIDENCE = 5
STEPS = 1000
L2_PENALTY = 0.001

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xff]")
_SENTENCE_ENDS = build_byte_class_table(rb"[.!?\n]")
_SCORES_SCHEMA = "score double, offending_spans array<struct<start: bigint, end: bigint, score: double>>"


def _split_sentences(texts: Texts) -> tuple[Words, np.ndarray]:
    """Return the words and the sentence offsets into them. Sentences end at ``.``, ``!``, ``?`` or a newline."""
    words = texts.lowered().words(_WORD_BYTES)
    is_boundary = np.zeros(len(words.codes) + 1, bool)
    is_boundary[
        np.searchsorted(
            words.starts, np.flatnonzero(texts.translated(_SENTENCE_ENDS) != 0)
        )
    ] = True
    is_boundary[words.offsets] = True
    return words, np.flatnonzero(is_boundary)


def _extract_features(vocabulary: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return (word ID, feature) pairs, where a feature is the hash of the lowercased word or of a shorter stem."""
    lowered = Texts.of(
        [word.decode(errors="replace").lower().encode() for word in vocabulary]
    )
    indices = np.arange(len(lowered))
    lengths = np.diff(lowered.offsets)
    word_ids = [indices]
    features = [lowered.hashes()]
    stem_hashes = np.zeros(len(lowered), np.uint64)
    for size in range(1, STEM_BYTES.stop):
        is_longer = lengths[indices] > size
        indices = indices[is_longer]
        stem_hashes = mix64(
            stem_hashes[is_longer] + lowered.data[lowered.offsets[indices] + size - 1]
        )
        if size in STEM_BYTES:
            word_ids.append(indices)
            features.append(stem_hashes)
    return np.concatenate(word_ids), np.concatenate(features)


def _find_feature_occurrences(
    words: Words, offsets: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (segment index, index into ``features``) pairs for the word segments delimited by ``offsets``."""
    word_ids, hashes = _extract_features(words.vocabulary)
    feature_ids = np.searchsorted(features, hashes)
    matches = np.flatnonzero(np.append(features, np.uint64(0))[feature_ids] == hashes)
    feature_ids = feature_ids[matches[np.argsort(word_ids[matches])]]
    counts = np.bincount(word_ids[matches], minlength=len(words.vocabulary))

    positions = np.flatnonzero(counts[words.codes])
    codes = words.codes[positions]
    segment_ids = np.repeat(
        np.searchsorted(offsets, positions, "right") - 1, counts[codes]
    )
    pairs = np.sort(
        segment_ids * len(features)
        + feature_ids[concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])]
    )
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(len(features), 1))


def _select_toxic_features(toxic: Texts, clean: Texts) -> np.ndarray:
    """Return the sorted features that are significantly overrepresented in toxic documents."""
    block_features = [
        np.unique(_extract_features(_split_sentences(block)[0].vocabulary)[1])
        for block in toxic.blocks()
    ]
    features = np.unique(np.concatenate([np.empty(0, np.uint64), *block_features]))

    def count_documents(texts: Texts) -> np.ndarray:
        counts = np.zeros(len(features), np.int64)
        for words, _ in map(_split_sentences, texts.blocks()):
            counts += np.bincount(
                _find_feature_occurrences(words, words.offsets, features)[1],
                minlength=len(features),
            )
        return counts

    counts = np.stack([count_documents(toxic), count_documents(clean)])
    class_sizes = np.array([[len(toxic)], [len(clean)]]) + 1
    expected = counts.sum(axis=0) * class_sizes / class_sizes.sum()
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    toxic_rate, clean_rate = counts / class_sizes
    return features[
        (toxic_rate >= MIN_LIFT * clean_rate) & (log_likelihood_ratio >= MIN_EVIDENCE)
    ]


def _build_sentence_features(
    blocks: list[Texts], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sentence count per text and (sentence ID, feature ID) pairs, numbering sentences across all texts."""
    sentence_counts = []
    pairs = []
    sentence_offset = 0
    for words, offsets in map(_split_sentences, blocks):
        sentence_ids, feature_ids = _find_feature_occurrences(words, offsets, features)
        sentence_counts.append(np.diff(np.searchsorted(offsets, words.offsets)))
        pairs.append(np.stack([sentence_ids + sentence_offset, feature_ids]))
        sentence_offset += len(offsets) - 1
    return np.concatenate(sentence_counts), *np.concatenate(pairs, axis=1)


def _collect_texts(sample: DataFrame, label: int, max_bytes: int) -> Texts:
    """Collect full texts with ``label`` in sampling order, skipping any that would push the total over ``max_bytes``."""
    texts = sample.where(F.col("label") == label).select("draw", utf8().alias("text"))
    selected = []
    for draw, size in sorted(texts.select("draw", F.length("text")).collect()):
        if size <= max_bytes:
            selected.append({"draw": draw})
            max_bytes -= size
    texts = texts.join(
        F.broadcast(create_local_df(sample.sparkSession, selected, "draw bigint")),
        "draw",
    )
    return Texts.of(texts.toArrow().sort_by("draw")["text"].combine_chunks())


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with one weight per feature hash in ``cues`` (sorted) and a sentence-level ``bias``.

    Weights are non-negative, so benign words cannot offset toxic ones. ``leak`` is the logit that a text is
    toxic for a reason no sentence explains; without it, the model would attribute those cases to text length.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def _score_block(self, texts: Texts, threshold: float) -> pa.StructArray:
        words, offsets = _split_sentences(texts)
        sentence_ids, feature_ids = _find_feature_occurrences(words, offsets, self.cues)
        logits = self.bias + np.bincount(
            sentence_ids, self.weights[feature_ids], len(offsets) - 1
        )
        text_indices = np.searchsorted(words.offsets, offsets[:-1], "right") - 1
        hazards = np.logaddexp(0, self.leak) + np.bincount(
            text_indices, np.logaddexp(0, logits), len(texts)
        )
        scores = np.where(words.counts(), -np.expm1(-hazards), 0.0)

        probs = sigmoid(logits)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, text_indices, probs)
        flagged = np.flatnonzero(
            (scores[text_indices] >= threshold)
            & (probs >= np.minimum(max_probs[text_indices], threshold))
        )
        span_text_indices = text_indices[flagged]
        byte_offsets = [
            texts.offsets[span_text_indices],
            words.starts[offsets[flagged]],
            words.ends[offsets[flagged + 1] - 1],
        ]
        continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            positions - np.searchsorted(continuations, positions)
            for positions in byte_offsets
        )
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts, probs[flagged]],
            ["start", "end", "score"],
        )
        spans = group_into_lists(spans, span_text_indices, len(texts))
        return pa.StructArray.from_arrays([scores, spans], ["score", "offending_spans"])

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``offending_spans`` columns without a shuffle.

        Spans cover the sentences that score at least ``threshold``, from first word to last, as zero-based,
        end-exclusive character offsets. If a text reaches the threshold only in aggregate, its
        highest-scoring sentences are returned. A text with no words scores 0.
        """
        return with_struct_fields(
            docs,
            apply_text_udf(
                lambda texts: self._score_block(texts, threshold), _SCORES_SCHEMA
            ),
        )


def _maximise_likelihood(
    blocks: list[Texts],
    features: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> ToxicityModel:
    sentence_counts, sentence_ids, feature_ids = _build_sentence_features(
        blocks, features
    )
    # Sentences with no features share a score, so collapse them into one entry per document, weighted by their count.
    matched_ids, entry_ids = np.unique(sentence_ids, return_inverse=True)
    text_indices = (
        np.searchsorted(lengths_to_offsets(sentence_counts), matched_ids, "right") - 1
    )
    counts = np.concatenate(
        [
            np.ones(len(matched_ids)),
            sentence_counts - np.bincount(text_indices, minlength=len(sentence_counts)),
        ]
    )
    text_indices = np.concatenate([text_indices, np.arange(len(sentence_counts))])
    weights = np.zeros(len(features))
    bias = np.array([-6.0])
    leak = np.array([-4.0])

    def compute_gradients() -> list[np.ndarray]:
        logits = bias + np.bincount(entry_ids, weights[feature_ids], len(text_indices))
        # A document is clean with probability exp(-hazard).
        hazards = (
            np.logaddexp(0, leak)
            + np.bincount(text_indices, counts * np.logaddexp(0, logits))
        ).clip(1e-12, 50)
        hazard_grad = sample_weights * np.where(is_toxic, -1 / np.expm1(hazards), 1)
        logit_grad = hazard_grad[text_indices] * counts * sigmoid(logits)
        weight_grad = (
            np.bincount(feature_ids, logit_grad[entry_ids], len(features))
            + L2_PENALTY * weights
        )
        return [
            weight_grad,
            logit_grad.sum(keepdims=True),
            hazard_grad.sum() * sigmoid(leak),
        ]

    for _ in adam_steps([weights, bias, leak], compute_gradients, STEPS, rate=0.2):
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], bias.item(), leak.item()
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on the documents labelled 1 (toxic) or 0 (clean) in ``labels``, matched on doc_id.

    The model is fitted on a sample of full texts capped by ``max_documents`` and ``max_bytes``, with half
    the budget per class; see :meth:`LabelledSample.draw`. With no toxic examples, it always scores 0.
    """
    with short_lived_scratch():
        sample = LabelledSample.draw(docs, labels, label, max_documents)
        sample_df = materialize(sample.rows)
        clean, toxic = (
            _collect_texts(sample_df, class_label, max_bytes // 2)
            for class_label in (0, 1)
        )
    if not len(toxic):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf, -np.inf)
    is_toxic = np.repeat([1, 0], [len(toxic), len(clean)])
    blocks = [*toxic.blocks(), *clean.blocks()]
    return _maximise_likelihood(
        blocks, _select_toxic_features(toxic, clean), is_toxic, sample.weights(is_toxic)
    )

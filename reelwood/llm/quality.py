"""Document quality classification using pooled word vectors, a two-layer MLP and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from reelwood.files import short_lived_scratch
from reelwood.llm.learning import LabelledSample, adam_steps, sigmoid
from reelwood.llm.texts import Texts, apply_text_udf
from reelwood.llm.word_vectors import RandomIndexing, WordVectors
from reelwood.operators.batches import as_lists

MIN_QUALITY = 0.7
MAX_TRAINING_DOCUMENTS = 40_000
# Every nth sampled document is held out from training and used to calibrate the temperature.
CALIBRATION_STRIDE = 5
# Scale down the mean vector so that its many dimensions do not dominate the few other features.
MEAN_VECTOR_SPREAD = 0.5
HIDDEN_UNITS = 32
STEPS = 2000
ROWS_PER_STEP = 256
L2_PENALTY = 0.05
TEMPERATURES = np.geomspace(1 / 8, 8, 97)


class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        target_stds: np.ndarray,
        seed: int,
    ) -> None:
        """Fit with weighted cross-entropy, scaling features to ``target_stds``. With no rows, all logits are 0."""
        rng, (n_samples, n_features) = np.random.default_rng(seed), features.shape
        self._centre = features.mean(axis=0) if n_samples else np.zeros(n_features)
        self._scale = (features.std(axis=0) + 1e-3 if n_samples else 1) / target_stds
        w1 = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
        self._layers = [w1, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)]
        w2 = self._layers[2]

        def compute_gradients() -> list[np.ndarray]:
            batch_idx = rng.integers(n_samples, size=ROWS_PER_STEP)
            scaled, hidden, logits = self._forward(features[batch_idx])
            grad_logits = (
                weights[batch_idx]
                * (sigmoid(logits) - labels[batch_idx])
                / ROWS_PER_STEP
            )
            grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
            return [
                scaled.T @ grad_hidden + L2_PENALTY / n_samples * w1,
                grad_hidden.sum(axis=0),
                grad_logits @ hidden + L2_PENALTY / n_samples * w2,
                grad_logits.sum(keepdims=True),
            ]

        list(
            adam_steps(
                self._layers, compute_gradients, STEPS if n_samples else 0, rate=0.01
            )
        )

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self._layers
        scaled = (features - self._centre) / self._scale
        hidden = np.maximum(scaled @ w1 + b1, 0)
        return scaled, hidden, hidden @ w2 + b2

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[2]


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimises log loss on held-out labels, or 1 if there are none.

    Labels are smoothed with Laplace's rule of succession. Otherwise a small sample that happens to be
    classified perfectly would produce overconfident probabilities.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (np.bincount(labels, minlength=2) + 2)
    targets = np.where(labels, 1 - smoothing[1], smoothing[0])
    losses = [
        weights @ (np.logaddexp(0, logits / t) - targets * logits / t)
        for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document is labelled 1, using only its text."""

    vectors: WordVectors
    network: MLPClassifier
    temperature: float

    def _score_block(self, texts: Texts) -> pa.Array:
        # Round so that identical texts score the same: floating-point error in matmul varies with row position.
        return pa.array(
            sigmoid(
                self.network.logits(self.vectors.pool(texts)) / self.temperature
            ).round(9)
        )

    def _scores(self) -> Column:
        return apply_text_udf(self._score_block, "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1] without a shuffle. A text with no words pools to a zero vector."""
        return docs.withColumn("score", self._scores())

    def keep_good(self, docs: DataFrame, threshold: float = MIN_QUALITY) -> DataFrame:
        """Filter to documents that score at least ``threshold``, leaving the schema unchanged."""
        return docs.where(self._scores() >= threshold)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    indexing: RandomIndexing = RandomIndexing(),
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityModel:
    """Train word vectors on all documents, and the classifier on those matched to ``labels`` by doc_id.

    The classifier is fitted on the pooled vectors of at most ``max_documents`` documents; see
    :meth:`LabelledSample.draw`. No text is collected to the driver. With no labels, every score is 0.5.
    """
    vectors = WordVectors.learn(docs, indexing)
    with short_lived_scratch():
        sample = LabelledSample.draw(docs, labels, label, max_documents)
        pooled = apply_text_udf(
            lambda texts: as_lists(vectors.pool(texts)), "array<float>"
        ).alias("pooled")
        table = sample.rows.select("label", "draw", pooled).toArrow()
    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
    features = (
        pc.list_flatten(table["pooled"])
        .to_numpy()
        .reshape(len(table), vectors.pooled_width)
    )
    targets = table["label"].to_numpy()
    weights = sample.weights(targets)
    holdout = np.arange(1, len(table) + 1) % CALIBRATION_STRIDE == 0
    target_stds = np.where(
        np.arange(vectors.pooled_width) < indexing.dimensions, MEAN_VECTOR_SPREAD, 1
    )
    network = MLPClassifier(
        features[~holdout],
        targets[~holdout],
        weights[~holdout],
        target_stds,
        indexing.seed,
    )
    return QualityModel(
        vectors,
        network,
        fit_temperature(
            network.logits(features[holdout]), targets[holdout], weights[holdout]
        ),
    )

"""Shared classifier utilities: bounded sampling of labelled documents and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.files import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the doc_id string modulo ``num_folds`` is ``fold``. A null doc_id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``rows`` of (draw, label, text), with the per-label ``totals`` before sampling.

    The draw column is a hash of the doc_id, so sampling is deterministic and sorting by it gives a
    pseudorandom order.
    """

    rows: DataFrame
    totals: tuple[int, int]

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
    ) -> LabelledSample:
        """Draw a stratified sample of up to half of ``max_documents`` per label, to counter class imbalance.

        Labels other than 0 and 1 are ignored, as is a doc_id that is null or has conflicting labels.
        Documents that share a doc_id are deduplicated by keeping the text that sorts first.
        """
        label_value = F.col(label_col).cast("double")
        mean_labels = (
            labels.where(label_value.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(label_value).alias("label"))
        )
        consistent_labels = mean_labels.where(F.col("label").isin(0, 1)).withColumn(
            "label", F.col("label").cast("int")
        )
        labelled_ids = materialize(
            consistent_labels.join(
                docs.select("doc_id").distinct(), "doc_id"
            ).withColumn("draw", F.xxhash64("doc_id"))
        )
        totals = labelled_ids.select(
            *[F.count_if(F.col("label") == label) for label in (0, 1)]
        ).first()
        negatives, positives = (
            labelled_ids.where(F.col("label") == label)
            .orderBy("draw")
            .limit(max_documents // 2)
            for label in (0, 1)
        )
        sampled = docs.select("doc_id", "text").join(
            F.broadcast(negatives.union(positives)), "doc_id"
        )
        return cls(
            sampled.groupBy("draw", "label").agg(F.min("text").alias("text")),
            tuple(totals),
        )

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights that restore the original class distribution, normalized to a mean of 1."""
        weights = (
            np.array(self.totals)[labels] / np.bincount(labels, minlength=2)[labels]
        )
        return weights * len(labels) / max(weights.sum(), 1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def adam_steps(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> Iterator[None]:
    """Apply Adam updates in place with a learning rate that decays linearly to 0, yielding after each step."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, compute_gradients(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        yield

"""Validate regression, k-means and binning jobs against brute-force NumPy implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelwood.plans.clustering import (
    kmeans_embeddings,
    kmeans_refine_centers,
    kmeans_taste_segments,
    train_kmeans_and_publish,
)
from reelwood.plans.examples import feature_bin_thresholds
from reelwood.plans.inputs_sql import LIBSVM_EXAMPLES, POINTS
from reelwood.plans.regression import train_linear_and_publish, train_linear_per_movie
from reelwood.plans.training_sets_sql import MOVIE_TRAINING_VECTORS
from reelwood.streaming.final_state_sql import USER_TASTES
from tests.runs import Runs

JOBS = (
    kmeans_refine_centers,
    kmeans_taste_segments,
    train_kmeans_and_publish,
    kmeans_embeddings,
    train_linear_and_publish,
    train_linear_per_movie,
    feature_bin_thresholds,
)

DESCRIPTIVE_IDS = [*range(1700, 1703), *range(1800, 1820)]


def dense_matrix(
    ids: pd.Series, values: pd.Series, selected_ids: list[int]
) -> np.ndarray:
    rows = [dict(zip(*vector)) for vector in zip(ids, values)]
    return np.array(
        [[row.get(feature_id, 0.0) for feature_id in selected_ids] for row in rows]
    )


def elastic_net_loss(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Compute the elastic net loss. The first weight is the intercept."""
    scaled_weights = weights[1:] * features.std(axis=0)
    errors = weights[0] + features @ weights[1:] - labels
    return (
        (errors**2).mean() / 2
        + 0.24 * np.abs(scaled_weights).sum()
        + 0.03 / labels.std() * (scaled_weights**2).sum()
    )


def compute_min_loss(features: np.ndarray, labels: np.ndarray) -> float:
    """Compute the minimum elastic net loss using proximal gradient descent."""
    stddevs = np.where(features.std(axis=0) > 0, features.std(axis=0), 1.0)
    standardized = (features - features.mean(axis=0)) / stddevs
    gram = standardized.T @ standardized / len(labels) + 0.06 / labels.std() * np.eye(
        len(stddevs)
    )
    feature_label_cov = standardized.T @ labels / len(labels)
    step_size = 1 / np.linalg.norm(gram, 2)
    scaled_weights = np.zeros(len(stddevs))
    for _ in range(3000):
        updated_weights = scaled_weights + step_size * (
            feature_label_cov - gram @ scaled_weights
        )
        scaled_weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * 0.24, 0
        )
    weights = scaled_weights / stddevs
    return elastic_net_loss(
        features,
        labels,
        np.append(labels.mean() - features.mean(axis=0) @ weights, weights),
    )


def assert_near_optimum(
    fit: pd.DataFrame, features: np.ndarray, labels: np.ndarray, rel_tolerance: float
) -> None:
    weights = fit.sort_values("feature_id").weight.to_numpy()
    assert elastic_net_loss(features, labels, weights) <= compute_min_loss(
        features, labels
    ) * (1 + rel_tolerance)
    assert not weights[1:][np.ptp(features, axis=0) == 0].any()


def test_elastic_net_loss_is_near_optimal(runs: Runs) -> None:
    fit = runs.result(train_linear_and_publish)
    examples = runs.sql(f"FROM ({LIBSVM_EXAMPLES}) WHERE dataset = 'regress'")
    if examples.empty:
        assert fit.empty
        return
    ids = list(range(1, examples.width.max() + 1))
    assert sorted(fit.feature_id) == [0, *ids]
    assert_near_optimum(
        fit,
        dense_matrix(examples.ids, examples.vals, ids),
        examples.label.to_numpy(),
        0.01,
    )
    assert (
        runs.output(train_linear_and_publish).last_report("linear")["mismatches"] == 0
    )


def test_per_movie_elastic_net_loss_is_optimal(runs: Runs) -> None:
    fits = runs.result(train_linear_per_movie)
    examples = runs.sql(
        f"FROM ({MOVIE_TRAINING_VECTORS}) QUALIFY count(*) OVER (PARTITION BY movie_id) >= 100"
    )
    assert set(fits.movie_id) == set(examples.movie_id)
    for movie_id, movie_examples in examples.groupby("movie_id"):
        fit = fits[fits.movie_id == movie_id]
        assert sorted(fit.feature_id) == [0, *DESCRIPTIVE_IDS]
        features = dense_matrix(
            movie_examples.feature_ids, movie_examples.feature_values, DESCRIPTIVE_IDS
        )
        assert_near_optimum(fit, features, movie_examples.label.to_numpy(), 1e-6)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def nearest(
    points: np.ndarray, centers: np.ndarray, tolerance: float = 0.0
) -> np.ndarray:
    distances = squared_distances(points, centers)
    return (distances <= distances.min(axis=1, keepdims=True) + tolerance).argmax(
        axis=1
    )


def cluster_means(
    points: np.ndarray, assignments: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            points[assignments == i].mean(axis=0) if i in assignments else center
            for i, center in enumerate(centers)
        ]
    )


def cost(points: np.ndarray, assignments: np.ndarray, centers: np.ndarray) -> float:
    return ((points - centers[assignments]) ** 2).sum()


def assert_report_matches_clusters(
    report: pd.DataFrame, points: np.ndarray, assignments: np.ndarray
) -> None:
    distances = ((points - report[["x", "y", "z"]].to_numpy()[assignments]) ** 2).sum(
        axis=1
    )
    assert (
        report.points.tolist()
        == np.bincount(assignments, minlength=len(report)).tolist()
    )
    assert report.cost.tolist() == pytest.approx(
        np.bincount(assignments, distances, len(report)), abs=1e-6
    )


def assert_converged(
    points: np.ndarray,
    assignments: np.ndarray,
    centers: np.ndarray,
    gain: float,
    share: float,
) -> None:
    """Assert that points are assigned to their nearest centers and k-means has converged.

    Another iteration may reduce the cost by at most the fraction `gain`, and the cost must be
    below `share` times the total sum of squares.
    """
    means = cluster_means(points, assignments, centers)
    assert (assignments == nearest(points, centers)).all()
    assert set(assignments) == {0, 1, 2, 3}
    assert cost(points, nearest(points, means), means) >= (1 - gain) * cost(
        points, assignments, means
    )
    assert (
        cost(points, assignments, means)
        < share * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_refined_centers_match_twenty_lloyd_iterations(runs: Runs) -> None:
    report = runs.result(kmeans_refine_centers)
    stored_models = runs.sql("FROM model_catalog WHERE kind = 'kmeans' AND width = 3")
    points = np.array(runs.sql(POINTS).point.tolist())
    published_models = runs.published(kmeans_refine_centers)
    assert set(report.model_id) == set(stored_models.model_id)
    for model in stored_models.itertuples():
        centers = np.stack(model.centers)
        for _ in range(20):
            centers = cluster_means(points, nearest(points, centers, 1e-9), centers)
        model_report = report[report.model_id == model.model_id].sort_values(
            "center_no"
        )
        assert model_report[["x", "y", "z"]].to_numpy() == pytest.approx(centers)
        assert np.stack(published_models.centers[model.model_id]) == pytest.approx(
            centers
        )
        assert_report_matches_clusters(
            model_report, points, nearest(points, centers, 1e-9)
        )


def test_kmeans_report_is_consistent_with_centers(runs: Runs) -> None:
    report = runs.result(train_kmeans_and_publish).sort_values("center_no")
    points = np.array(runs.sql(POINTS).point.tolist())
    if not len(points):
        assert report.empty
        return
    centers = report[["x", "y", "z"]].to_numpy()
    assignments = nearest(points, centers)
    assert (report.mismatches == 0).all()
    assert_report_matches_clusters(report, points, assignments)
    assert (
        cost(points, assignments, cluster_means(points, assignments, centers))
        >= 0.98 * report.cost.sum()
    )
    assert_converged(points, assignments, centers, gain=0.02, share=0.6)


def test_taste_segments_converge(runs: Runs) -> None:
    segments = runs.result(kmeans_taste_segments)
    tastes = runs.sql(USER_TASTES)
    assert sorted(segments.user_id) == sorted(tastes.user_id)
    if len(users := segments.merge(tastes)):
        centers = np.stack(
            runs.published(kmeans_taste_segments).centers["taste-segments"]
        )
        assert_converged(
            np.stack(users.genre_averages),
            users.segment.to_numpy(),
            centers,
            gain=0.02,
            share=0.9,
        )


def test_clusters_embeddings_with_most_common_dimension(runs: Runs) -> None:
    assignments = runs.result(kmeans_embeddings)
    valid_embeddings = runs.sql("""
        WITH finite AS (
            FROM embeddings
            WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        )
        SELECT vec_id, embedding::DOUBLE[] AS point FROM finite
        WHERE len(embedding) = (SELECT len(embedding) FROM finite GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1)
    """)
    assert sorted(assignments.vec_id) == sorted(valid_embeddings.vec_id)
    if len(vectors := assignments.merge(valid_embeddings)):
        centers = np.stack(
            runs.published(kmeans_embeddings).centers["embedding-clusters"]
        )
        assert_converged(
            np.stack(vectors.point),
            vectors.center_no.to_numpy(),
            centers,
            gain=0.005,
            share=0.985,
        )


def test_thresholds_split_continuous_features_into_equal_frequency_bins(
    runs: Runs,
) -> None:
    thresholds = runs.result(feature_bin_thresholds).sort_values("cut_no")
    thresholds_by_feature = dict(list(thresholds.groupby(["dataset", "feature_index"])))
    for dataset, examples in runs.sql(LIBSVM_EXAMPLES).groupby("dataset"):
        features = dense_matrix(
            examples.ids, examples.vals, list(range(1, examples.width.max() + 1))
        )
        for feature_index, values in enumerate(features.T):
            if len(set(values)) <= 20:
                continue
            cuts = thresholds_by_feature.pop((dataset, feature_index))
            assert (
                cuts.cut_no.tolist() == list(range(1, 32))
                and cuts.threshold.is_monotonic_increasing
            )
            for cut in cuts.itertuples():
                assert cut.threshold in values
                assert (values < cut.threshold).mean() <= cut.cut_no / 32 + 0.005
                assert (values <= cut.threshold).mean() >= cut.cut_no / 32 - 0.005
    assert not thresholds_by_feature

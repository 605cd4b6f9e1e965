"""Training jobs handle degenerate inputs. All test data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelwood.plans.clustering import train_kmeans_and_publish
from reelwood.plans.file_forests import train_forest_from_file
from reelwood.plans.regression import train_linear_and_publish
from tests.building import write_text_files
from tests.comparison import to_sorted_rows


@pytest.mark.parametrize(
    ("lines", "clusters"),
    [
        (["1 2 3", "1.0 2 3"], [(1, 2, 3, 2)]),
        (
            [*["1 2 3"] * 500, "0 0 0", "-0 0 0", "5 5 5e6"],
            [(0, 0, 0, 2), (1, 2, 3, 500), (5, 5, 5e6, 1)],
        ),
    ],
    ids=["one", "three"],
)
def test_fewer_than_k_distinct_points_yield_one_center_per_point(
    spark: SparkSession, tmp_path: Path, lines: list[str], clusters: list[tuple]
) -> None:
    report_df = train_kmeans_and_publish(
        spark, files=write_text_files(tmp_path, part=lines)
    )
    assert to_sorted_rows(report_df.drop("center_no")) == [
        (*cluster, 0, 0) for cluster in clusters
    ]


@pytest.mark.parametrize(
    ("lines", "weights"),
    [
        ([f"0.1 1:{i} 2:3" for i in range(7)], [0.1, 0, 0]),
        (["0 2:1", "0 1:1"], [0, 0, 0]),
        (["3 2:1"], [3, 0, 0]),
        (["1", "2", "6"], [3]),
    ],
    ids=["constant label", "zero label", "one example", "no features"],
)
def test_intercept_equals_mean_label_with_uninformative_features(
    spark: SparkSession, tmp_path: Path, lines: list[str], weights: list[float]
) -> None:
    weights_df = train_linear_and_publish(
        spark, files=write_text_files(tmp_path, part=lines)
    )
    assert to_sorted_rows(weights_df) == list(
        enumerate([pytest.approx(weights[0]), *weights[1:]])
    )


@pytest.mark.parametrize(
    "lines", [["2.5 1:1", "2.5 2:2"], ["2.5"]], ids=["one class", "no features"]
)
def test_single_class_forest_predicts_training_label(
    spark: SparkSession, tmp_path: Path, lines: list[str]
) -> None:
    scored_df = train_forest_from_file(
        spark, files=write_text_files(tmp_path, part=lines)
    )
    assert to_sorted_rows(scored_df.select("predicted_label", "served_label")) == [
        (2.5, 2.5)
    ] * len(lines)

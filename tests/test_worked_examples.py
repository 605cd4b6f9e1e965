"""Tests for the most error-prone rules, using synthetic rows with hand-calculated expected results."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelwood.plans import exports, registry, scoring
from tests.building import write_tables
from tests.comparison import to_sorted_rows

NOW = datetime(2020, 1, 1, tzinfo=UTC)


def make_leaf_row(tree_no: int, node_id: int, *stats: float) -> tuple:
    return (
        "m",
        tree_no,
        node_id,
        "leaf",
        -1,
        [],
        -1,
        -1,
        stats.index(max(stats)),
        list(stats),
    )


@pytest.fixture
def forest_tables(tmp_path: Path) -> str:
    """Write a two-tree forest and its scoring requests.

    Class 0 is five stars and class 1 is two stars. Feature 1 has levels 0, 7 and 9; only 7 goes to the left child.
    """
    catalog = [
        (
            "m",
            "forest",
            None,
            2,
            [5, 2],
            [{"feature_index": 0, "levels": [0, 7, 9]}],
            0,
            [],
            [],
        )
    ]
    nodes = [
        ("m", 0, 0, "categoric", 0, [1], 1, 2, 0, [4, 4]),
        make_leaf_row(0, 1, 3, 1),
        make_leaf_row(0, 2, 1, 3),
        ("m", 1, 0, "numeric", 1, [2.5], 2, 1, 0, [7, 7]),
        make_leaf_row(1, 2, 1, 3),
        make_leaf_row(1, 1, 6, 4),
    ]
    requests = [
        (index, "m", None, payload, NOW)
        for index, payload in enumerate(["1:7,2:2.5", "1:8,2:3", "1:7,2:3", ""])
    ]
    return write_tables(
        tmp_path, model_catalog=catalog, tree_nodes=nodes, score_requests=requests
    )


def test_ties_go_to_the_lowest_class_and_unseen_levels_go_right(
    spark: SparkSession, forest_tables: str
) -> None:
    soft_df, hard_df = (
        job(spark, forest_tables)
        for job in (scoring.forest_score_soft, scoring.forest_score_hard)
    )
    # Class 0 probabilities summed over both trees: 3/4 + 1/4, 1/4 + 6/10, 3/4 + 6/10 and 1/4 + 1/4, out of 2.
    assert to_sorted_rows(soft_df.select("request_id", "label")) == [
        (0, 5),
        (1, 2),
        (2, 5),
        (3, 2),
    ]
    assert to_sorted_rows(hard_df.select("request_id", "label")) == [
        (0, 5),
        (1, 5),
        (2, 5),
        (3, 2),
    ]


def test_tree_outline_uses_preorder_and_class_indices(
    spark: SparkSession, forest_tables: str
) -> None:
    outline = (
        "If (feature 1 <= 2.5)\n Predict: 1.0\nElse (feature 1 > 2.5)\n Predict: 0.0"
    )
    assert to_sorted_rows(exports.describe_trees(spark, forest_tables))[1] == (
        "m",
        1,
        3,
        1,
        outline,
    )


def test_feature_importance_normalizes_gain_and_ignores_zero_gain_trees(
    spark: SparkSession, tmp_path: Path
) -> None:
    # The root split's gain is 4 * 4 / 8 * 2 * (3/4)^2 = 2.25, and the child split's is 1 * 3 / 4 * 2 = 1.5.
    tree_with_gain = [
        ("m", 0, 0, "numeric", 0, [1], 1, 2, 0, [5, 3]),
        ("m", 0, 2, "numeric", 1, [1], 3, 4, 1, [1, 3]),
    ]
    tree_with_gain += [
        make_leaf_row(0, 1, 4, 0),
        make_leaf_row(0, 3, 1, 0),
        make_leaf_row(0, 4, 0, 3),
    ]
    zero_gain_tree = [
        ("m", 1, 0, "numeric", 2, [1], 1, 2, 0, [3, 3]),
        make_leaf_row(1, 1, 1, 1),
        make_leaf_row(1, 2, 2, 2),
    ]
    importances_df = exports.forest_feature_importance(
        spark, write_tables(tmp_path, tree_nodes=tree_with_gain + zero_gain_tree)
    )
    assert to_sorted_rows(importances_df) == [
        ("m", 1, 1, 1, 0.6),
        ("m", 2, 1, 1, 0.4),
        ("m", 3, 1, 1, 0),
    ]


def test_publish_audit_reports_first_validation_failure(
    spark: SparkSession, tmp_path: Path
) -> None:
    begin, commit = ("begin", None), ("commit", None)
    tree = ("forest_add", "0,.,leaf,0.0,stats,1.0")
    malformed_tree = ("forest_add", "0,.,leaf")
    transactions = [
        [begin, tree, commit],
        [begin, tree, tree, malformed_tree],
        [begin, tree, tree, malformed_tree, commit],
    ]
    transactions += [[begin, tree, tree, commit], [begin, commit]]
    command_log = [
        (txn, "m", *command, NOW)
        for txn, commands in enumerate(transactions)
        for command in commands
    ]
    tables = write_tables(
        tmp_path,
        model_commands=[(seq, *command) for seq, command in enumerate(command_log)],
    )
    audit_rows = (
        registry.audit_model_publishes(spark, tables).orderBy("txn_id").collect()
    )
    assert [row.status for row in audit_rows] == [
        "accepted",
        "uncommitted",
        "malformed",
        "repeated_tree",
        "empty",
    ]

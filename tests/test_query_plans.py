"""Query plans scan only the data they need and avoid Cartesian products."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelwood.plans import evaluation, profiles


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_dataset_filter_is_pushed_down_to_scan(
    spark: SparkSession, small_tables: str
) -> None:
    assert "EqualTo(dataset,class_test)" in get_query_plan(
        evaluation.forest_score_examples(spark, small_tables)
    )

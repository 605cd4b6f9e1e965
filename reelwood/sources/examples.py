"""Read labeled examples and unlabeled points from text.

A parsed example has a label, a width, and a sparse vector of feature_ids (1-based, ascending) and
feature_values, with zeros omitted. Parsers keep every row and add a rejection ``reason``, which is
null for valid rows. Only rejected rows retain their raw text, for inspection in quarantine.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.files import SharedPath, materialize
from reelwood.functions import text_forms
from reelwood.functions.columns import (
    constant_key,
    first_rejection_reason,
    evaluate_once,
    flag_rejected_rows,
)
from reelwood.functions.vectors import drop_zeros
from reelwood.sources.tables import Tables
from reelwood.sources.text_files import read_lines

FORMAT_PARSERS = {
    "libsvm": text_forms.libsvm_example,
    "dense": text_forms.labeled_point_example,
}
EXAMPLE_COLUMNS = (
    "line_id",
    "dataset",
    "label",
    "width",
    "feature_ids",
    "feature_values",
)


def validate_format(text_format: str) -> None:
    if text_format not in FORMAT_PARSERS:
        raise ValueError(
            f"unknown format {text_format!r}: choose one of {', '.join(FORMAT_PARSERS)}"
        )


def _keep_line_if_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def _with_example_columns(lines: DataFrame, parse_expr: Column) -> DataFrame:
    example = F.col("example")
    reason = first_rejection_reason(
        skipped=text_forms.is_blank_or_comment(F.col("line")),
        malformed=~text_forms.is_valid_example(example),
    )
    columns = {
        "reason": reason,
        # Adding zero normalizes a label of -0.0 to 0.0.
        "label": example["label"] + 0.0,
        "width": text_forms.example_width(example),
        **drop_zeros(example["feature_ids"], example["feature_values"]),
    }
    return (
        lines.withColumn("example", evaluate_once(parse_expr))
        .withColumns(columns)
        .drop("example")
    )


def parse_lines(
    lines: DataFrame, text_format: str, width: int | None = None
) -> DataFrame:
    """Parse every line, flagging blank and comment lines as 'skipped' and invalid lines as 'malformed'.

    If ``width`` is given, examples that exceed it are flagged as 'too_wide'.
    """
    validate_format(text_format)
    parsed_df = _with_example_columns(lines, FORMAT_PARSERS[text_format](F.col("line")))
    return _keep_line_if_rejected(
        parsed_df
        if width is None
        else flag_rejected_rows(parsed_df, too_wide=F.col("width") > width)
    )


def parse_declared_formats(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_lines`, but parse each line according to its text_format column."""
    parse_exprs = [
        F.when(F.col("text_format") == name, parse(F.col("line")))
        for name, parse in FORMAT_PARSERS.items()
    ]
    return _with_example_columns(lines, F.coalesce(*parse_exprs))


def drop_skipped_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(~F.col("reason").eqNullSafe("skipped"))


def read_examples(
    tables: Tables,
    dataset: str | None,
    files: str | None = None,
    text_format: str = "libsvm",
    width: int | None = None,
    *,
    read_once: bool = False,
) -> DataFrame:
    """Read and parse examples, dropping blank and comment lines; ``read_once`` skips materializing table input.

    If ``files`` is given, that text file or folder is read as one dataset named after it. Otherwise, read
    ``dataset`` from the example_lines table, or all datasets in ``text_format`` if ``dataset`` is None.
    """
    validate_format(text_format)
    parse = partial(parse_lines, text_format=text_format, width=width)
    if files:
        parsed_df = drop_skipped_lines(read_lines(tables.spark, files, parse))
        return parsed_df.withColumn(
            "dataset", constant_key(F.lit(SharedPath(tables.spark, files).name))
        )
    lines = (
        tables.read_for_parsing("example_lines")
        .where(F.col("text_format") == text_format)
        .drop("text_format")
    )
    parsed_df = drop_skipped_lines(
        parse(lines if dataset is None else lines.where(F.col("dataset") == dataset))
    )
    return parsed_df if read_once else materialize(parsed_df)


def get_valid_examples(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.isnull("reason")).select(*EXAMPLE_COLUMNS)


def parse_points(lines: DataFrame, dimension: int | None) -> DataFrame:
    """Parse numbers delimited by single spaces into ``point``, validating its length if ``dimension`` is given."""
    point = F.col("point")
    reason = first_rejection_reason(
        malformed=~text_forms.all_finite(point),
        wrong_dimension=F.size(point) != dimension,
    )
    parsed_df = lines.withColumn(
        "point", evaluate_once(text_forms.parse_number_list(F.col("line"), " "))
    )
    return _keep_line_if_rejected(parsed_df.withColumn("reason", reason))


def read_points(
    tables: Tables,
    dimension: int | None,
    files: str | None = None,
    *,
    read_once: bool = False,
) -> DataFrame:
    """Parse points from ``files`` if given, otherwise point_lines; ``read_once`` skips materializing table input."""
    if files:
        return read_lines(
            tables.spark, files, partial(parse_points, dimension=dimension)
        )
    parsed_df = parse_points(tables.read_for_parsing("point_lines"), dimension)
    return parsed_df if read_once else materialize(parsed_df)


def get_valid_points(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.isnull("reason")).select("line_id", "point")

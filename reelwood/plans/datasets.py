"""Loading the examples and points that jobs train and test on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.runtime import run_concurrently
from reelwood.sources.examples import (
    read_examples,
    read_points,
    get_valid_examples,
    get_valid_points,
)
from reelwood.sources.tables import Tables
from reelwood.stores.output import Output

# Default datasets in the example_lines table, used when a job is given no input files.
TRAINING_DATASET = "class_train"
TEST_DATASET = "class_test"
DENSE_DATASET = "class_dense"
REGRESSION_DATASET = "regress"

# Columns written to quarantine for each rejected line.
QUARANTINE_COLUMNS = ("line_id", "dataset", "line", "reason")
# Default number of coordinates per point.
DIMENSION = 3


@dataclass(frozen=True)
class Dataset:
    """Parsed, valid examples, materialized for repeated reads."""

    examples: DataFrame
    count: int
    width: int

    @classmethod
    def sift(cls, parsed: DataFrame, out: Output, name: str) -> Dataset:
        """Build a dataset from materialized, parsed lines, quarantining the invalid ones under ``name``."""
        examples = get_valid_examples(parsed)
        (count, width), _ = run_concurrently(
            out.spark,
            lambda: examples.agg(F.count("*"), F.max("width")).collect()[0],
            lambda: out.quarantine(name, parsed.select(*QUARANTINE_COLUMNS)),
        )
        return cls(examples, count, width or 0)


def load_dataset(
    tables: Tables,
    out: Output,
    name: str,
    files: str | None,
    text_format: str = "libsvm",
    width: int | None = None,
) -> Dataset:
    """Load one dataset, quarantining lines that are malformed or exceed the declared width."""
    return Dataset.sift(
        read_examples(tables, name, files, text_format, width), out, name
    )


def load_points(
    tables: Tables,
    out: Output,
    files: str | None = None,
    dimension: int | None = DIMENSION,
) -> DataFrame:
    """Return the valid points, materialized, and quarantine the invalid lines."""
    parsed = read_points(tables, dimension, files)
    out.quarantine("points", parsed.drop("point"))
    return get_valid_points(parsed)

"""Jobs that load labelled example files and prepare them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.operators.features import indexing
from reelwood.operators.features.feature_statistics import MAX_BINS, bin_thresholds
from reelwood.operators.joins import lookup_join
from reelwood.plans.datasets import (
    QUARANTINE_COLUMNS,
    TEST_DATASET,
    TRAINING_DATASET,
    load_dataset,
)
from reelwood.runtime import run_concurrently
from reelwood.sources.examples import (
    FORMAT_PARSERS,
    parse_declared_formats,
    read_examples,
    get_valid_examples,
)
from reelwood.sources.tables import Tables
from reelwood.stores.output import Output


def _write_vectors(out: Output, examples: DataFrame) -> DataFrame:
    indexes = F.transform("feature_ids", lambda feature_id: feature_id - 1).alias(
        "feature_indexes"
    )
    vectors = examples.select(
        "line_id", "dataset", "label", "width", indexes, "feature_values"
    )
    return out.write("examples", vectors, partition_by="dataset")


def load_sparse_examples(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    width: int | None = None,
) -> DataFrame:
    """Load libsvm text as sparse vectors, using the declared width or inferring one per dataset.

    The inferred width is the dataset's highest feature id. Malformed and too-wide lines are quarantined.
    Returns the written examples, with zero-based indexes and zero values omitted.
    """
    out = Output(spark, output)
    parsed = read_examples(Tables(spark, tables), None, files, width=width)
    out.quarantine("examples", parsed.select(*QUARANTINE_COLUMNS))
    examples = get_valid_examples(parsed)
    if width is not None:
        return _write_vectors(
            out, examples.withColumn("width", F.lit(width).cast("bigint"))
        )
    widths = examples.groupBy("dataset").agg(F.max("width").alias("width"))
    return _write_vectors(out, lookup_join(examples.drop("width"), widths, ["dataset"]))


def load_labeled_points(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load labelled-point text, in dense or sparse notation, as sparse vectors.

    Malformed lines are quarantined. Returns the written examples, each with its own width, with
    zero-based indexes and zero values omitted.
    """
    out = Output(spark, output)
    parsed = read_examples(Tables(spark, tables), None, files, "dense")
    out.quarantine("examples", parsed.select(*QUARANTINE_COLUMNS))
    return _write_vectors(out, get_valid_examples(parsed))


def example_dataset_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report counts, width and data quality metrics for each labelled dataset, parsed in its declared format.

    Use this to validate incoming data before training. For a dataset in an unsupported format,
    only the line count is reported.
    """
    reason = F.col("reason")
    is_supported = F.col("text_format").isin(*FORMAT_PARSERS)
    metrics = {
        "skipped": F.count_if(reason == "skipped"),
        "malformed": F.count_if(reason == "malformed"),
        "examples": F.count_if(reason.isNull()),
        "width": F.max(F.when(reason.isNull(), F.col("width")).otherwise(0)),
        "labels": F.count_distinct(F.when(reason.isNull(), F.col("label"))),
    }
    parsed = parse_declared_formats(
        Tables(spark, tables).read_for_parsing("example_lines")
    )
    return parsed.groupBy("dataset", "text_format").agg(
        F.count("*").alias("lines"),
        is_supported.alias("supported"),
        *[F.when(is_supported, metric).alias(name) for name, metric in metrics.items()],
    )


def example_feature_codes(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Detect the categorical features of each libsvm dataset and write codes for their values.

    A feature is categorical if it has at most 20 distinct values. Zero gets code 0, and the others follow
    in ascending order. Returns every categorical value with its code and example count.
    """
    levels = indexing.compute_feature_levels(
        get_valid_examples(read_examples(Tables(spark, tables), None, files)), "dataset"
    )
    return Output(spark, output).write(
        "feature_codes", indexing.build_category_index(levels, "dataset")
    )


def index_test_examples(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    test_files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply the training set's label and category codes to the test set.

    With ``strict``, a label or value not seen in training fails the job. Otherwise an unseen label
    gets a null index and an unseen value gets the next unused code. Returns each test example as a dense
    vector, with its number of unseen values.
    """
    inputs = Tables(spark, tables)
    out = Output(spark, output)
    train = load_dataset(inputs, out, TRAINING_DATASET, files)
    test, levels = run_concurrently(
        spark,
        lambda: load_dataset(inputs, out, TEST_DATASET, test_files, width=train.width),
        lambda: materialize(indexing.compute_feature_levels(train.examples, "dataset")),
    )
    labels = indexing.build_label_index(train.examples, "dataset")
    indexed = indexing.index_examples(test.examples, labels, levels, train.width)
    if strict and (
        unseen := indexed.where(
            F.isnull("label_index") | (F.col("unseen_values") > 0)
        ).take(1)
    ):
        raise ValueError(
            f"line {unseen[0].line_id} has a label or a categorical value that training never saw"
        )
    return indexed


def feature_bin_thresholds(
    spark: SparkSession,
    tables: str | None = None,
    *,
    files: str | None = None,
    bins: int = MAX_BINS,
) -> DataFrame:
    """Compute the thresholds that divide each continuous feature into the bins that forests split on.

    Bins are approximately equal-frequency, zeros included. Returns the sorted thresholds for each
    dataset and feature; every threshold is an observed value.
    """
    return bin_thresholds(
        get_valid_examples(read_examples(Tables(spark, tables), None, files)),
        "dataset",
        bins,
    )

"""Jobs that evaluate the stored forests on current data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwood.operators.features.training_examples import training_vectors
from reelwood.operators.features.user_features import collect_movie_ids
from reelwood.operators.models.tables import Models
from reelwood.operators.scoring import evaluation
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.plans.datasets import TEST_DATASET
from reelwood.plans.inputs import Inputs
from reelwood.runtime import run_concurrently
from reelwood.sources.examples import read_examples, get_valid_examples


def _score_raters(
    inputs: Inputs, models: str | None, output_col: str
) -> tuple[DataFrame, Models]:
    """Score each movie's raters with that movie's forests; return the scored rows and the forests."""
    forests = inputs.models(models).movie_forests()
    movie_ids, scorer = run_concurrently(
        inputs.spark,
        lambda: collect_movie_ids(forests.catalog),
        lambda: ForestScorer(forests),
    )
    examples = training_vectors(inputs.raters_of(movie_ids), movie_ids)
    return scorer.score(examples, ["model_id", output_col], on="movie_id"), forests


def movie_forest_test_error(
    spark: SparkSession, tables: str, *, models: str | None = None
) -> DataFrame:
    """Evaluate every movie forest on the current ratings of its movie.

    Returns each forest's example count, correct prediction count and error rate, to identify forests
    that need retraining.
    """
    scored, forests = _score_raters(Inputs(spark, tables), models, "predicted_label")
    return evaluation.accuracy_by_model(scored, forests).select(
        "*", evaluation.error_rate()
    )


def forest_error_by_tree_count(
    spark: SparkSession, tables: str, *, models: str | None = None
) -> DataFrame:
    """Compute each movie forest's test error by number of trees, in a single traversal.

    Returns the error of the first 1, 2, ... trees of each forest, for choosing how many to train.
    """
    scored, _ = _score_raters(Inputs(spark, tables), models, "labels_by_tree_count")
    return evaluation.accuracy_by_tree_count(scored).select(
        "*", evaluation.error_rate()
    )


def forest_leaf_recount(
    spark: SparkSession, tables: str, *, models: str | None = None
) -> DataFrame:
    """Recompute the class counts in the movie forests' leaves from the current ratings.

    Splits are unchanged. Returns every leaf with its new counts and prediction, and the number of examples
    whose rating is not among the forest's labels. A leaf with all-zero counts keeps its prediction.
    """
    return evaluation.recount_leaves(
        *_score_raters(Inputs(spark, tables), models, "leaves")
    )


def forest_score_examples(
    spark: SparkSession,
    tables: str | None = None,
    *,
    files: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score each example in a labelled file with every general forest that is at least as wide.

    General forests are those not tied to a movie. Returns the true and predicted label for each example
    and forest.
    """
    inputs = Inputs(spark, tables)
    examples = get_valid_examples(
        read_examples(inputs, TEST_DATASET, files, read_once=True)
    )
    scored = evaluation.score_fitting_examples(
        examples, inputs.models(models).general_forests()
    )
    return scored.select("line_id", "model_id", "label", "predicted_label")


def forest_confusion(
    spark: SparkSession,
    tables: str | None = None,
    *,
    files: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Compute the confusion matrix of each general forest on the test set.

    Returns each observed (true, predicted) label pair with its example count and its share of the examples
    with that true label.
    """
    return evaluation.confusion(
        forest_score_examples(spark, tables, files=files, models=models)
    )

"""Jobs that train a forest on labelled example files and publish it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.functions.columns import TEST_FRACTION, random_split, flag_rejected_rows
from reelwood.functions.vectors import VECTOR_COLUMNS
from reelwood.operators.models.tables import Models
from reelwood.operators.scoring import evaluation
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.operators.training.forest import (
    SMALL_FOREST,
    THOROUGH_FOREST,
    ForestParams,
    TrainedForest,
)
from reelwood.plans.datasets import (
    DENSE_DATASET,
    TEST_DATASET,
    TRAINING_DATASET,
    Dataset,
    load_dataset,
)
from reelwood.plans.inputs import Inputs
from reelwood.plans.training_runs import split_train_and_publish
from reelwood.runtime import create_local_df, run_concurrently
from reelwood.sources.examples import read_examples, validate_format
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output

# Spark ML infers at most this many classes from labels that are not indexed.
MAX_RAW_CLASSES = 100

_SEARCH_RESULTS_SCHEMA = "trees int, strategy string, train_examples bigint, test_examples bigint, correct bigint"
_SELECTED_MODEL_SCHEMA = "trees int, model_id string, name string"


def _train_on_split(
    dataset: Dataset,
    out: Output,
    models: str | None,
    name: str,
    params: ForestParams,
    test_share: float,
) -> DataFrame:
    def fit(examples: DataFrame) -> TrainedForest:
        return TrainedForest.fit(
            examples.where(F.col("split") == "train"), dataset.width, params
        )

    split = random_split("line_id", test_share=test_share, seed=params.seed)
    return split_train_and_publish(
        dataset, fit, split, out, ModelStore(out.location("models", models)), name
    )


def train_forest_from_file(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    text_format: str = "libsvm",
    test_share: float = TEST_FRACTION,
    params: ForestParams = SMALL_FOREST,
    models: str | None = None,
    name: str = "forest",
) -> DataFrame:
    """Load and split a labelled file, train and publish a forest, and score every example.

    The indexers and forest are fitted on the training split only. Reports counts, training time, test
    error and the model. Returns every example with its split, the trained forest's predicted_label
    and the published model's served_label.
    """
    validate_format(text_format)
    out = Output(spark, output)
    dataset = load_dataset(
        Inputs(spark, tables), out, TRAINING_DATASET, files, text_format
    )
    return _train_on_split(dataset, out, models, name, params, test_share)


def train_forest_raw_labels(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    test_share: float = TEST_FRACTION,
    params: ForestParams = SMALL_FOREST,
    models: str | None = None,
    name: str = "forest",
) -> DataFrame:
    """Train and publish a forest on labelled-point text, using the raw labels as class indices.

    Points are quarantined if their vector size differs from the mode or their label is not an integer
    from 0 to 99. Returns every example with its split and the published forest's prediction.
    """
    out = Output(spark, output)
    parsed = read_examples(Inputs(spark, tables), DENSE_DATASET, files, "dense")
    # Negate the widths so that ties for the mode resolve to the largest width.
    expected_width = (
        parsed.where(F.isnull("reason"))
        .agg(-F.mode(-F.col("width"), deterministic=True))
        .collect()[0][0]
    )
    label = F.col("label")
    is_valid_label = (label == F.rint(label)) & label.between(0, MAX_RAW_CLASSES - 1)
    validated = flag_rejected_rows(
        parsed,
        other_size=F.col("width") != expected_width,
        unusable_label=~is_valid_label,
    )
    dataset = Dataset.sift(validated, out, DENSE_DATASET)
    scored = _train_on_split(
        dataset, out, models, name, replace(params, index_labels=False), test_share
    )
    return scored.select(
        "line_id", "split", "label", F.col("served_label").alias("predicted_label")
    )


def train_forest_with_test_file(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    test_files: str | None = None,
    text_format: str = "libsvm",
    params: ForestParams = SMALL_FOREST,
    models: str | None = None,
    name: str = "forest",
) -> DataFrame:
    """Train and publish a forest, then score a separate test file using the training feature width.

    Returns every test example with its predicted_label. Examples with a feature index beyond that width
    have status 'too_wide' and no prediction.
    """
    validate_format(text_format)
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    train = load_dataset(inputs, out, TRAINING_DATASET, files, text_format)

    def load_test() -> tuple[Dataset, DataFrame]:
        parsed = read_examples(
            inputs, TEST_DATASET, test_files, text_format, train.width
        )
        return Dataset.sift(parsed, out, TEST_DATASET), parsed.where(
            F.col("reason") == "too_wide"
        )

    def train_and_publish() -> TrainedForest:
        forest = TrainedForest.fit(train.examples, train.width, params)
        ModelStore(out.location("models", models)).publish(forest.export(spark, name))
        return forest

    (test, too_wide), model = run_concurrently(
        spark, load_test, lambda: train_and_publish() if train.count else None
    )
    out.report(
        name, training_examples=train.count, test_examples=test.count, width=train.width
    )
    valid_examples = test.examples.select(
        "line_id", F.lit("ok").alias("status"), "label", *VECTOR_COLUMNS
    )
    unscored = too_wide.selectExpr(
        "line_id", "reason AS status", "label", "double(NULL) AS predicted_label"
    )
    scored = model.predict(valid_examples) if model else valid_examples
    return unscored.unionByName(scored.drop(*VECTOR_COLUMNS), allowMissingColumns=True)


def cross_validate_forest(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    text_format: str = "libsvm",
    folds: int = 5,
    subsets: Sequence[str] = ("10", "0.3"),
    params: ForestParams = SMALL_FOREST,
) -> DataFrame:
    """Run k-fold cross-validation of a forest on a labelled file.

    Every feature subset strategy in ``subsets`` uses the same folds. Per-fold and overall test errors
    are written to ``fold_errors``; overall rows have a null fold. Returns one row per subset and example
    with its fold and out-of-fold predicted_label, which is null if the other folds are empty.
    """
    validate_format(text_format)
    param_grid = {subset: replace(params, feature_subset=subset) for subset in subsets}
    if folds < 2 or not param_grid:
        raise ValueError("cross-validation needs two folds and a feature subset")
    out = Output(spark, output)
    dataset = load_dataset(
        Inputs(spark, tables), out, TRAINING_DATASET, files, text_format
    )
    fold_col = F.pmod(F.xxhash64(F.lit(params.seed), "line_id"), F.lit(folds)).cast(
        "int"
    )
    examples = dataset.examples.select(
        "line_id", fold_col.alias("fold"), "label", *VECTOR_COLUMNS
    )
    nonempty_folds = [row.fold for row in examples.select("fold").distinct().collect()]

    def predict_fold(config: ForestParams, fold: int) -> DataFrame:
        held_out = examples.where(F.col("fold") == fold)
        train_examples = examples.where(F.col("fold") != fold)
        if len(nonempty_folds) > 1:
            scored = TrainedForest.fit(train_examples, dataset.width, config).predict(
                held_out
            )
        else:
            scored = held_out.withColumn("predicted_label", F.lit(None).cast("double"))
        subset = F.lit(config.feature_subset).alias("subset")
        features_per_node = (
            F.lit(config.features_per_node(dataset.width))
            .cast("bigint")
            .alias("features_per_node")
        )
        return scored.select(
            subset, "line_id", "fold", features_per_node, "label", "predicted_label"
        )

    tasks = [
        partial(predict_fold, config, fold)
        for config in param_grid.values()
        for fold in nonempty_folds or [0]
    ]
    predictions = out.write(
        "predictions", reduce(DataFrame.union, run_concurrently(spark, *tasks))
    )
    error = F.avg((F.col("predicted_label") != F.col("label")).cast("double")).alias(
        "test_error"
    )
    out.write(
        "fold_errors",
        predictions.groupingSets(
            [["subset", "fold"], ["subset"]], "subset", "fold"
        ).agg(error),
    )
    return predictions


def _train_forest(
    examples: DataFrame, width: int, params: ForestParams, model_id: str
) -> Models:
    return TrainedForest.fit(examples, width, params).export(
        examples.sparkSession, model_id
    )


def _count_correct_by_tree_count(
    forests: Models, test: Dataset, tree_counts: Sequence[int]
) -> dict[tuple[int, str], int]:
    """Count correct test predictions using each forest's first N trees, keyed by (N, model_id)."""
    scored = ForestScorer(forests).score(
        test.examples, ["model_id", "labels_by_tree_count"], on=None
    )
    metrics = evaluation.accuracy_by_tree_count(scored).where(
        F.col("trees").isin(*tree_counts)
    )
    return {(row.trees, row.model_id): row.correct for row in metrics.collect()}


def forest_parameter_search(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    test_files: str | None = None,
    tree_counts: Sequence[int] = (5, 20, 30),
    strategies: Sequence[str] = ("all", "sqrt"),
    models: str | None = None,
    name: str = "forest",
) -> DataFrame:
    """Run a grid search over tree counts and feature subset strategies, and publish the most accurate forest.

    Ties are broken by fewest trees, then by strategy order. Each strategy is trained once with the maximum
    tree count, and smaller forests reuse its first N trees. Returns test results for every combination.
    """
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    train = load_dataset(inputs, out, TRAINING_DATASET, files)
    tasks = [
        partial(
            _train_forest,
            train.examples,
            train.width,
            ForestParams(max(tree_counts), strategy),
            strategy,
        )
        for strategy in (strategies if train.count else [])
    ]
    test, *forests = run_concurrently(
        spark,
        lambda: load_dataset(inputs, out, TEST_DATASET, test_files, width=train.width),
        *tasks,
    )
    param_grid = [
        (trees, strategy) for trees in sorted(tree_counts) for strategy in strategies
    ]
    correct_counts = (
        _count_correct_by_tree_count(Models.combined(forests), test, tree_counts)
        if forests
        else {}
    )
    best_trees, best_strategy = max(
        param_grid, key=lambda config: correct_counts.get(config, 0)
    )
    if forests:
        selection = create_local_df(
            spark,
            [{"trees": best_trees, "model_id": best_strategy, "name": name}],
            _SELECTED_MODEL_SCHEMA,
        )
        ModelStore(out.location("models", models)).publish(
            Models.combined(forests).first_trees(selection)
        )

    example_counts = {"train_examples": train.count, "test_examples": test.count}
    rows = [
        {
            "trees": trees,
            "strategy": strategy,
            **example_counts,
            "correct": correct_counts.get((trees, strategy), 0),
        }
        for trees, strategy in param_grid
    ]
    is_best = (F.col("trees") == best_trees) & (F.col("strategy") == best_strategy)
    result_cols = [
        evaluation.error_rate(examples="test_examples"),
        is_best.alias("best"),
    ]
    return out.write(
        "search_results",
        create_local_df(spark, rows, _SEARCH_RESULTS_SCHEMA).select("*", *result_cols),
    )


def _train_challengers(champions: Models, train: Dataset) -> Models:
    """Train a challenger for each champion forest, with the same name, feature width and tree count.

    One forest is fitted per width, and each challenger uses its first N trees. No challenger is
    trained for a width if all training examples exceed it.
    """
    tree_counts = champions.nodes.groupBy("model_id").agg(
        F.count_distinct("tree_no").alias("trees")
    )
    specs = champions.catalog.join(tree_counts, "model_id")
    specs = materialize(
        specs.selectExpr(
            "string(width) AS model_id", "model_id AS name", "width", "trees"
        )
    )
    trainable = specs.where(
        F.col("width") >= train.examples.agg(F.min("width")).scalar()
    )

    def train_for_width(width: int, num_trees: int) -> Models:
        compatible_examples = train.examples.where(F.col("width") <= width)
        return _train_forest(
            compatible_examples,
            width,
            replace(THOROUGH_FOREST, trees=num_trees),
            str(width),
        )

    tasks = [
        partial(train_for_width, *row)
        for row in trainable.groupBy("width").agg(F.max("trees")).collect()
    ]
    forests = run_concurrently(specs.sparkSession, *tasks)
    return (
        Models.combined(forests).first_trees(specs)
        if forests
        else Models.none(specs.sparkSession)
    )


def retrain_and_promote(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    files: str | None = None,
    test_files: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Retrain each general forest in a model store, and promote the new model if test accuracy improves.

    A new store is first seeded with the fitted models from the input tables. Returns the number of correct
    predictions for each stored forest (the champion) and its challenger on the same test set. Ties keep
    the champion.
    """
    inputs = Inputs(spark, tables)
    out = Output(spark, output)
    store = ModelStore(out.location("models", models))
    is_new_store = not store.exists()
    current_models = inputs.models() if is_new_store else store.models()
    champions = current_models.general_forests()

    def evaluate(forests: Models, test: Dataset) -> DataFrame:
        return materialize(
            evaluation.accuracy_by_model(
                evaluation.score_fitting_examples(test.examples, forests), champions
            )
        )

    challengers, test, _ = run_concurrently(
        spark,
        lambda: _train_challengers(
            champions, load_dataset(inputs, out, TRAINING_DATASET, files)
        ),
        lambda: load_dataset(inputs, out, TEST_DATASET, test_files),
        lambda: is_new_store and store.publish(current_models),
    )
    old_metrics, new_metrics = run_concurrently(
        spark, lambda: evaluate(champions, test), lambda: evaluate(challengers, test)
    )
    results = old_metrics.join(
        new_metrics.select("model_id", F.col("correct").alias("challenger_correct")),
        "model_id",
    ).select(
        "model_id",
        F.col("examples").alias("test_examples"),
        F.col("correct").alias("stored_correct"),
        "challenger_correct",
        (F.col("challenger_correct") > F.col("correct")).alias("promoted"),
    )
    results = out.write("promotions", results)
    store.publish(challengers.among(results.where("promoted")))
    return results

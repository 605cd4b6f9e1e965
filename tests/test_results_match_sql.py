"""Every job with an exactly specifiable result matches its reference SQL query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from reelwood.plans import (
    clustering,
    clustering_sql,
    evaluation,
    evaluation_sql,
    examples,
    examples_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
    registry,
    registry_sql,
    regression,
    regression_sql,
    scoring,
    scoring_sql,
    text_import,
    text_import_sql,
)
from reelwood.streaming import final_state_sql
from reelwood.streaming.profiles import stream_profile_store, stream_recommendations
from reelwood.streaming.ratings import stream_rating_files, stream_user_features
from reelwood.streaming.registry import stream_model_registry
from reelwood.streaming.requests import stream_prediction_counts, stream_serve_requests
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.runs import MAX_CONCURRENT_JOBS, Job

EXPECTED_SQL = {
    text_import.import_text_files: text_import_sql.IMPORTED_LINE_COUNTS,
    ingest.ingest_rating_files: ingest_sql.INGEST_RATING_FILES,
    ingest.ingest_viewer_files: ingest_sql.INGEST_VIEWER_FILES,
    ingest.ingest_occupation_files: ingest_sql.INGEST_OCCUPATION_FILES,
    ingest.ingest_movie_files: ingest_sql.INGEST_MOVIE_FILES,
    ingest.merge_rating_delivery: ingest_sql.MERGE_RATING_DELIVERY,
    ingest.merge_viewer_delivery: ingest_sql.MERGE_VIEWER_DELIVERY,
    features.validate_training_inputs: features_sql.VALIDATE_TRAINING_INPUTS,
    features.latest_ratings: features_sql.LATEST_RATINGS,
    features.viewer_side_features: features_sql.VIEWER_SIDE_FEATURES,
    features.user_genre_profile: features_sql.USER_GENRE_PROFILE,
    features.user_features_long: features_sql.USER_FEATURES_LONG,
    features.user_features_grown_catalog: features_sql.USER_FEATURES_GROWN_CATALOG,
    features.feature_arity_approx: features_sql.FEATURE_ARITY,
    examples.load_sparse_examples: examples_sql.SPARSE_EXAMPLES,
    examples.load_labeled_points: examples_sql.LABELED_POINTS,
    examples.example_dataset_report: examples_sql.EXAMPLE_DATASET_REPORT,
    examples.example_feature_codes: examples_sql.EXAMPLE_FEATURE_CODES,
    examples.index_test_examples: examples_sql.INDEXED_TEST_EXAMPLES,
    profiles.upsert_profiles: profiles_sql.STORED_PROFILES,
    profiles.publish_user_profiles: profiles_sql.PUBLISHED_USER_PROFILES,
    profiles.decode_profiles: profiles_sql.DECODED_PROFILES,
    profiles.lookup_request_profiles: profiles_sql.REQUEST_PROFILES,
    regression.linear_score: regression_sql.LINEAR_PREDICTIONS,
    regression.linear_model_error: regression_sql.LINEAR_MODEL_ERROR,
    clustering.kmeans_assign: clustering_sql.KMEANS_ASSIGNMENTS,
    clustering.kmeans_cluster_report: clustering_sql.KMEANS_CLUSTER_REPORT,
    exports.publish_forests: exports_sql.TREE_LINES,
    exports.publish_flat_models: exports_sql.FLAT_MODEL_ARGS,
    exports.forest_node_paths: exports_sql.FOREST_NODE_PATHS,
    exports.forest_summary: exports_sql.FOREST_SUMMARY,
    exports.forest_leaf_rules: exports_sql.FOREST_LEAF_RULES,
    registry.audit_model_publishes: registry_sql.PUBLISH_AUDIT,
    registry.replay_model_registry: registry_sql.MODEL_REGISTRY,
    registry.import_forest_nodes: registry_sql.IMPORTED_FOREST_NODES,
    registry.import_flat_models: registry_sql.IMPORTED_FLAT_MODELS,
    registry.serve_requests_as_of: registry_sql.REPLIES_AS_OF,
    scoring.forest_score_soft: scoring_sql.FOREST_SCORE_SOFT,
    scoring.forest_score_hard: scoring_sql.FOREST_SCORE_HARD,
    scoring.forest_leaf_assignment: scoring_sql.FOREST_LEAF_ASSIGNMENT,
    scoring.forest_vote_parity: scoring_sql.FOREST_VOTE_PARITY,
    scoring.prediction_preview: scoring_sql.PREDICTION_PREVIEW,
    scoring.encode_requests_for_forest: scoring_sql.ENCODED_REQUESTS,
    scoring.serve_requests: scoring_sql.REPLIES,
    evaluation.movie_forest_test_error: evaluation_sql.MOVIE_FOREST_TEST_ERROR,
    evaluation.forest_error_by_tree_count: evaluation_sql.FOREST_ERROR_BY_TREE_COUNT,
    evaluation.forest_leaf_recount: evaluation_sql.FOREST_LEAF_RECOUNT,
    evaluation.forest_score_examples: evaluation_sql.EXAMPLE_PREDICTIONS,
    evaluation.forest_confusion: evaluation_sql.FOREST_CONFUSION,
    exports.export_publish_commands: exports_sql.PUBLISH_COMMANDS,
    exports.describe_trees: exports_sql.TREE_OUTLINES,
    exports.forest_feature_importance: exports_sql.FEATURE_IMPORTANCES,
    stream_profile_store: final_state_sql.PROFILES_WITH_WRITE_COUNTS,
    stream_recommendations: final_state_sql.RECOMMENDED_MOVIES,
    stream_user_features: final_state_sql.USER_TASTES,
    stream_rating_files: final_state_sql.LABEL_COUNTS,
    stream_model_registry: final_state_sql.CURRENT_VERSIONS,
    stream_serve_requests: final_state_sql.STREAMED_REPLIES,
    stream_prediction_counts: final_state_sql.DAILY_PREDICTION_COUNTS,
}

# Test case -> (Spark session fixture, input tables fixture).
CASES = {
    "awkward": ("spark", "awkward_tables"),
    "small": ("spark", "small_tables"),
    "empty": ("spark", "empty_tables"),
    "awkward_without_broadcasts": ("cramped_spark", "awkward_tables"),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[Job, Future]]:
    """Run a case's selected comparisons concurrently, since query planning dominates runtime on small inputs."""
    spark, tables = map(request.getfixturevalue, CASES[request.param])
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def assert_matches_sql(job: Job) -> None:
        assert_same_rows(
            job(spark, tables), run_duckdb_query(tables, EXPECTED_SQL[job])
        )

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {job: pool.submit(assert_matches_sql, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_result_matches_sql(comparisons: dict[Job, Future], job: Job) -> None:
    comparisons[job].result()

"""Registry of jobs that can be run by name, listed in pipeline order."""

from reelwood.plans import (
    clustering,
    evaluation,
    examples,
    exports,
    features,
    file_forests,
    ingest,
    movie_forests,
    profiles,
    recommendations,
    registry,
    regression,
    scoring,
    speed,
    text_import,
    training_sets,
)
from reelwood.streaming.examples import stream_trained_model_scores
from reelwood.streaming.profiles import stream_profile_store, stream_recommendations
from reelwood.streaming.ratings import stream_rating_files, stream_user_features
from reelwood.streaming.registry import stream_model_registry
from reelwood.streaming.requests import stream_prediction_counts, stream_serve_requests

JOBS = (
    text_import.import_text_files,
    ingest.ingest_rating_files,
    ingest.ingest_viewer_files,
    ingest.ingest_occupation_files,
    ingest.ingest_movie_files,
    ingest.merge_rating_delivery,
    ingest.merge_viewer_delivery,
    features.validate_training_inputs,
    features.latest_ratings,
    features.viewer_side_features,
    features.user_genre_profile,
    features.user_features_long,
    features.user_features_grown_catalog,
    features.feature_arity_approx,
    training_sets.build_movie_training_sets,
    training_sets.refresh_training_sets,
    training_sets.movie_training_vectors,
    training_sets.movie_training_leave_one_out,
    training_sets.movie_training_shrinking,
    training_sets.movie_rater_order,
    training_sets.movie_label_index,
    training_sets.movie_feature_arity,
    training_sets.split_movie_examples,
    examples.load_sparse_examples,
    examples.load_labeled_points,
    examples.example_dataset_report,
    examples.example_feature_codes,
    examples.index_test_examples,
    examples.feature_bin_thresholds,
    profiles.upsert_profiles,
    profiles.publish_user_profiles,
    profiles.decode_profiles,
    profiles.lookup_request_profiles,
    movie_forests.train_movie_forest,
    movie_forests.train_forests_per_movie,
    movie_forests.ratings_to_recommendations,
    file_forests.train_forest_from_file,
    file_forests.train_forest_raw_labels,
    file_forests.train_forest_with_test_file,
    file_forests.forest_parameter_search,
    file_forests.cross_validate_forest,
    file_forests.retrain_and_promote,
    regression.linear_score,
    regression.linear_model_error,
    regression.train_linear_and_publish,
    regression.train_linear_per_movie,
    clustering.kmeans_assign,
    clustering.kmeans_cluster_report,
    clustering.kmeans_refine_centers,
    clustering.train_kmeans_and_publish,
    clustering.kmeans_taste_segments,
    clustering.kmeans_embeddings,
    clustering.train_kmeans_any_dimension,
    exports.publish_forests,
    exports.publish_flat_models,
    exports.publish_saved_model,
    exports.export_publish_commands,
    exports.forest_node_paths,
    exports.forest_summary,
    exports.forest_leaf_rules,
    exports.describe_trees,
    exports.forest_feature_importance,
    registry.audit_model_publishes,
    registry.replay_model_registry,
    registry.import_forest_nodes,
    registry.import_flat_models,
    registry.serve_requests_as_of,
    registry.forest_version_parity,
    scoring.forest_score_soft,
    scoring.forest_score_hard,
    scoring.forest_leaf_assignment,
    scoring.forest_vote_parity,
    scoring.prediction_preview,
    scoring.encode_requests_for_forest,
    scoring.serve_requests,
    recommendations.recommend_movies,
    recommendations.recommend_unseen_movies,
    recommendations.movie_top_audience,
    recommendations.backtest_recommendations,
    evaluation.movie_forest_test_error,
    evaluation.forest_error_by_tree_count,
    evaluation.forest_leaf_recount,
    evaluation.forest_score_examples,
    evaluation.forest_confusion,
    speed.scorer_speed_comparison,
    stream_trained_model_scores,
    stream_profile_store,
    stream_recommendations,
    stream_user_features,
    stream_rating_files,
    stream_model_registry,
    stream_serve_requests,
    stream_prediction_counts,
)

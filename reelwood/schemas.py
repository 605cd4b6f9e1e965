"""Schema definitions for the input tables."""

from pyspark.sql.types import StructType

SCHEMAS = {
    "ratings": "rating_seq bigint, user_id bigint, movie_id bigint, rating int, rated_at timestamp",
    "viewers": "viewer_seq bigint, user_id bigint, age string, gender string, occupation string, zip_code string",
    "movies": (
        "movie_id bigint, title string, release_date string, video_date string, url string, genre_flags array<int>"
    ),
    "occupations": "line_no bigint, occupation string",
    "delivery_lines": "line_id bigint, file_kind string, file_name string, line string",
    "example_lines": "line_id bigint, dataset string, text_format string, line string",
    "point_lines": "line_id bigint, line string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "profile_writes": "write_seq bigint, user_key string, profile string, written_at timestamp",
    "score_requests": "request_id bigint, model_id string, user_key string, payload string, requested_at timestamp",
    "model_catalog": (
        "model_id string, kind string, movie_id bigint, width int, labels array<double>, "
        "categories array<struct<feature_index: int, levels: array<double>>>, "
        "intercept double, coefficients array<double>, centers array<array<double>>"
    ),
    "tree_nodes": (
        "model_id string, tree_no int, node_no int, kind string, feature_index int, split_values array<double>, "
        "left_no int, right_no int, prediction double, stats array<double>"
    ),
    "model_commands": "command_seq bigint, txn_id bigint, model_id string, verb string, args string, sent_at timestamp",
}


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return the schema with the given columns appended and all fields made nullable."""
    return StructType(
        schema.fields + StructType.fromDDL(columns_ddl).fields
    ).toNullable()

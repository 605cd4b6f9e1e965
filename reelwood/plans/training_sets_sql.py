"""Reference SQL (DuckDB) for the training set jobs."""

from reelwood.plans.ingest_sql import MERGE_RATING_DELIVERY, MERGE_VIEWER_DELIVERY
from reelwood.plans.inputs_sql import (
    COUNTED_RATINGS,
    USER_FEATURES,
    FORMATTED_VALUE,
    user_features,
)


def _example_features(
    ratings_sql: str = COUNTED_RATINGS, features_sql: str = USER_FEATURES
) -> str:
    return f"""
        SELECT movie_id, user_id, rating, rating::DOUBLE AS label, feature_id, kind, value
        FROM ({ratings_sql}) JOIN ({features_sql}) USING (user_id) WHERE feature_id <> movie_id
    """


def _to_libsvm_lines(example_features_sql: str) -> str:
    return f"""
        SELECT movie_id, user_id,
               rating || ' ' || string_agg(feature_id || ':' || {FORMATTED_VALUE}, ' ' ORDER BY feature_id) AS line
        FROM ({example_features_sql}) GROUP BY movie_id, user_id, rating
    """


def _to_sparse_vectors(example_features_sql: str) -> str:
    return f"""
        SELECT movie_id, user_id, label,
               coalesce(list(feature_id ORDER BY feature_id) FILTER (value <> 0), []) AS feature_ids,
               coalesce(list(value ORDER BY feature_id) FILTER (value <> 0), []) AS feature_values
        FROM ({example_features_sql}) GROUP BY movie_id, user_id, label
    """


MOVIE_TRAINING_LINES = _to_libsvm_lines(_example_features())

_MERGED_FEATURES = user_features(MERGE_RATING_DELIVERY, MERGE_VIEWER_DELIVERY)
REFRESHED_TRAINING_LINES = f"""
    SELECT movie_id, user_id, fresh.line, if(held.line IS NULL, 'inserted', 'updated') AS change
    FROM ({_to_libsvm_lines(_example_features(MERGE_RATING_DELIVERY, _MERGED_FEATURES))}) AS fresh
    LEFT JOIN ({MOVIE_TRAINING_LINES}) AS held USING (movie_id, user_id)
    WHERE fresh.line IS DISTINCT FROM held.line
"""

MOVIE_TRAINING_VECTORS = _to_sparse_vectors(_example_features())

MOVIE_TRAINING_LEAVE_ONE_OUT = _to_sparse_vectors(f"""
    WITH pairs AS ({_example_features()}), others AS (SELECT * FROM pairs WHERE kind = 'rating')
    SELECT movie_id, user_id, label, feature_id, if(kind IN ('count', 'genre'), 0, value) AS value FROM pairs
    UNION ALL SELECT movie_id, user_id, label, 1800, count(*) FROM others GROUP BY ALL
    UNION ALL SELECT movie_id, user_id, label, genre_id, sum(flag * value) / count(*)
    FROM others JOIN (
        SELECT movie_id AS feature_id, unnest(genre_flags) AS flag, unnest(range(1801, 1820)) AS genre_id FROM movies
    ) USING (feature_id) GROUP BY ALL
""")

MOVIE_TRAINING_SHRINKING = f"""
    SELECT movie_id, user_id, feature_id, label, value
    FROM ({_example_features()}) WHERE value <> 0 AND feature_id > movie_id
"""

MOVIE_RATER_ORDER = f"""
    SELECT movie_id, user_id, row_number() OVER (PARTITION BY movie_id ORDER BY rating_seq) AS position,
           count(*) OVER (PARTITION BY movie_id) AS raters, raters - position + 1 AS weight
    FROM ({COUNTED_RATINGS})
"""

MOVIE_LABEL_INDEX = f"""
    SELECT movie_id, rating::DOUBLE AS label, count(*) AS examples,
           row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, rating || '.0')::INTEGER - 1 AS label_index
    FROM ({COUNTED_RATINGS}) GROUP BY movie_id, rating
"""

MOVIE_FEATURE_ARITY = f"""
    SELECT movie_id, feature_id, count(*) AS nonzero_examples,
           count(DISTINCT written) + (count(*) < raters)::BIGINT AS distinct_values,
           distinct_values <= 20 AS categorical
    FROM (SELECT *, ({FORMATTED_VALUE})::DOUBLE AS written FROM ({_example_features()}))
    JOIN (SELECT movie_id, count(*) AS raters FROM ({COUNTED_RATINGS}) GROUP BY ALL) USING (movie_id)
    WHERE written <> 0 GROUP BY movie_id, feature_id, raters
"""

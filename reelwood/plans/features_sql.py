"""DuckDB reference queries for the user feature jobs."""

from reelwood.plans import inputs_sql
from reelwood.plans.ingest_sql import INGEST_MOVIE_FILES
from reelwood.plans.inputs_sql import (
    VALIDATED_VIEWERS,
    COUNTED_RATINGS,
    MOVIES,
    USER_FEATURES,
    VIEWER_ATTRIBUTES,
)

VALIDATE_TRAINING_INPUTS = f"""
    SELECT * FROM (
        SELECT DISTINCT 'ratings' AS source, rating_seq AS seq,
               CASE WHEN user_id IS NULL THEN 'no_user' WHEN genre_flags IS NULL THEN 'unknown_movie'
                    WHEN rating IS NULL THEN 'no_rating' END AS reason
        FROM ratings LEFT JOIN movies USING (movie_id)
        UNION ALL SELECT 'viewers', viewer_seq, reason FROM ({VALIDATED_VIEWERS})
    ) WHERE reason IS NOT NULL
"""

LATEST_RATINGS = f"""
    SELECT user_id, movie_id, rating, rating_seq, rated_at, versions
    FROM ({COUNTED_RATINGS}) JOIN (
        SELECT user_id, movie_id, count(DISTINCT rating_seq) AS versions
        FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
    ) USING (user_id, movie_id)
"""

VIEWER_SIDE_FEATURES = VIEWER_ATTRIBUTES

USER_GENRE_PROFILE = inputs_sql.genre_profile(COUNTED_RATINGS, MOVIES)

USER_FEATURES_LONG = f"SELECT user_id, feature_id, value FROM ({USER_FEATURES})"

_EXTENDED_CATALOG_FEATURES = inputs_sql.user_features(
    inputs_sql.counted_ratings("FROM grown"),
    movies="FROM grown",
    base="(SELECT greatest(1700, max(movie_id) + 1) FROM grown)",
)
USER_FEATURES_GROWN_CATALOG = (
    f"WITH grown AS ({INGEST_MOVIE_FILES}) SELECT * FROM ({_EXTENDED_CATALOG_FEATURES})"
)

FEATURE_ARITY = f"""
    WITH features AS ({USER_FEATURES})
    SELECT feature_id, nonzero_users, distinct_values <= 20 AS categorical, distinct_values AS distinct_estimate
    FROM (
        SELECT feature_id, count(*) FILTER (value <> 0) AS nonzero_users,
               count(DISTINCT value) FILTER (value <> 0)
               + (nonzero_users < (SELECT count(DISTINCT user_id) FROM features))::BIGINT AS distinct_values
        FROM features GROUP BY feature_id
    )
"""

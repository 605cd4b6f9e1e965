"""DuckDB SQL equivalents of the recommendation jobs."""

from reelwood.plans.ingest_sql import DELIVERED_RATINGS
from reelwood.plans.inputs_sql import (
    COUNTED_RATINGS,
    MOVIE_FORESTS,
    PROFILES,
    USER_FEATURES,
    soft_vote,
    dot_product,
    traverse_trees,
)


def _predictions(users: str) -> str:
    """Build a query that scores each (row_key, ids, vals) row with every movie forest."""
    pairs = f"SELECT *, unnest((SELECT list(model_id) FROM ({MOVIE_FORESTS}))) AS model_id FROM ({users})"
    return f"SELECT * FROM ({soft_vote(traverse_trees(pairs))}) JOIN ({MOVIE_FORESTS}) USING (model_id)"


_PROFILE_PREDICTIONS = _predictions(
    f"SELECT user_key AS row_key, ids, vals FROM ({PROFILES})"
)

_RATER_PREDICTIONS = _predictions(f"""
    SELECT user_id AS row_key, list(feature_id ORDER BY feature_id) AS ids, list(value ORDER BY feature_id) AS vals
    FROM ({USER_FEATURES}) GROUP BY user_id
""")

MOVIE_RANKING = f"""
    SELECT row_key AS user_key, movie_id, label AS predicted_rating,
           row_number() OVER (PARTITION BY row_key ORDER BY label DESC, movie_id)::INTEGER AS rank,
           rank = 1 AS recommended
    FROM ({_PROFILE_PREDICTIONS})
"""

_UNSEEN_MOVIES = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY label DESC, movie_id)::INTEGER AS rank,
           movie_id, label AS predicted_rating
    FROM (SELECT row_key AS user_id, * FROM ({_RATER_PREDICTIONS}))
    ANTI JOIN ({COUNTED_RATINGS}) USING (user_id, movie_id)
"""

BEST_UNSEEN_MOVIES = f"SELECT * FROM ({_UNSEEN_MOVIES}) WHERE rank <= 3"

OUTCOMES_BY_RANK = f"""
    SELECT rank, count(*) AS offered, count(rating) AS rated, count(*) FILTER (rating = predicted_rating) AS correct,
           avg(rating) AS mean_rating, avg(abs(rating - predicted_rating)) AS mae
    FROM ({_UNSEEN_MOVIES}) LEFT JOIN ({DELIVERED_RATINGS}) USING (user_id, movie_id) GROUP BY rank
"""

MOVIE_TOP_AUDIENCE = f"""
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY expected_rating DESC, user_key)::INTEGER AS rank,
           user_key, expected_rating
    FROM (
        SELECT movie_id, user_key, round({dot_product("probabilities", "labels")}, 9) AS expected_rating
        FROM ({_PROFILE_PREDICTIONS}) JOIN ({PROFILES}) ON user_key = row_key
        WHERE coalesce(vals[list_position(ids, movie_id)], 0) = 0
    ) QUALIFY rank <= 100
"""

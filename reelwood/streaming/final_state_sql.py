"""Reference SQL (DuckDB) for each stream's final state after all input has been processed."""

from reelwood.plans.features_sql import USER_GENRE_PROFILE
from reelwood.plans.ingest_sql import DELIVERED_RATINGS
from reelwood.plans.inputs_sql import PROFILES, REQUESTS, VALID_WRITES
from reelwood.plans.recommendations_sql import MOVIE_RANKING
from reelwood.plans.registry_sql import ACCEPTED_PUBLISHES
from reelwood.plans.scoring_sql import FOREST_SCORE_SOFT, REPLIES

STREAMED_REPLIES = REPLIES

PROFILES_WITH_WRITE_COUNTS = f"""
    SELECT user_key, max(write_seq) AS write_seq, arg_max(profile, write_seq) AS profile, count(*) AS writes
    FROM ({VALID_WRITES}) GROUP BY user_key
"""

RECOMMENDED_MOVIES = f"""
    SELECT user_key, write_seq, movie_id, predicted_rating
    FROM ({MOVIE_RANKING}) JOIN ({PROFILES}) USING (user_key) WHERE recommended
"""

USER_TASTES = f"""
    SELECT user_id, ratings, list(genre_average ORDER BY genre_no) AS genre_averages
    FROM ({USER_GENRE_PROFILE}) GROUP BY ALL
"""

LABEL_COUNTS = f"SELECT movie_id, rating, count(*) AS raters FROM ({DELIVERED_RATINGS}) GROUP BY ALL"

CURRENT_VERSIONS = f"""
    SELECT model_id, kind, version, trees, node_total AS nodes FROM ({ACCEPTED_PUBLISHES})
    QUALIFY version = max(version) OVER (PARTITION BY model_id)
"""

DAILY_PREDICTION_COUNTS = f"""
    SELECT model_id, make_timestamp(epoch_us(requested_at))::DATE AS day, label, count(*) AS requests
    FROM ({FOREST_SCORE_SOFT}) JOIN ({REQUESTS}) USING (request_id, model_id)
    WHERE requested_at IS NOT NULL GROUP BY ALL
"""

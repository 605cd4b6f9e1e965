"""DuckDB SQL equivalents of the profile store jobs."""

from reelwood.plans.inputs_sql import PROFILES, REQUESTS, USER_FEATURES, FORMATTED_VALUE

STORED_PROFILES = f"SELECT user_key, write_seq, profile, len(ids)::INTEGER AS entries FROM ({PROFILES})"

PUBLISHED_USER_PROFILES = f"""
    SELECT user_key, coalesce(computed, profile) AS profile, if(computed IS NULL, 'app', 'ratings') AS origin
    FROM ({PROFILES}) FULL JOIN (
        SELECT 'user-' || user_id || '-profile' AS user_key,
               string_agg(feature_id || ':' || {FORMATTED_VALUE}, ',' ORDER BY feature_id) AS computed
        FROM ({USER_FEATURES}) GROUP BY user_id
    ) USING (user_key)
"""

DECODED_PROFILES = f"SELECT user_key, unnest(ids) AS feature_id, unnest(vals) AS value FROM ({PROFILES})"

REQUEST_PROFILES = f"""
    SELECT request_id, user_key, write_seq IS NOT NULL AS found, write_seq, profile
    FROM ({REQUESTS}) LEFT JOIN ({PROFILES}) USING (user_key) WHERE user_key IS NOT NULL
"""

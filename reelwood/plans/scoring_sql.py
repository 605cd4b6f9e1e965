"""Reference SQL (DuckDB) for the request scoring jobs."""

from reelwood.plans import inputs_sql
from reelwood.plans.inputs_sql import (
    PROFILES,
    REQUESTS,
    SPARSE_REQUESTS,
    soft_vote,
    traverse_trees,
)

_LEAVES = traverse_trees(
    f"SELECT request_id AS row_key, model_id, ids, vals FROM ({SPARSE_REQUESTS})"
)

FOREST_LEAF_ASSIGNMENT = f"SELECT row_key AS request_id, tree_no, model_id, node_no, route AS path FROM ({_LEAVES})"

FOREST_SCORE_SOFT = f"""
    SELECT row_key AS request_id, model_id, class_index, label, probabilities FROM ({soft_vote(_LEAVES)})
"""

FOREST_SCORE_HARD = f"""
    SELECT row_key AS request_id, model_id, prediction::INTEGER AS class_index, labels[class_index + 1] AS label,
           count(*)::INTEGER AS votes, (sum(count(*)) OVER (PARTITION BY row_key))::INTEGER AS trees
    FROM ({_LEAVES}) JOIN model_catalog USING (model_id) GROUP BY row_key, model_id, prediction, labels
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY count(*) DESC, prediction) = 1
"""

FOREST_VOTE_PARITY = f"""
    SELECT model_id, count(request_id) AS requests, count(*) FILTER (differs) AS diffs,
           diffs / nullif(requests, 0) AS diff_rate, min(request_id) FILTER (differs) AS first_diff
    FROM model_catalog LEFT JOIN (
        SELECT request_id, model_id, soft.class_index <> hard.class_index AS differs
        FROM ({FOREST_SCORE_SOFT}) AS soft JOIN ({FOREST_SCORE_HARD}) AS hard USING (request_id, model_id)
    ) USING (model_id) WHERE kind = 'forest' GROUP BY model_id
"""

PREDICTION_PREVIEW = f"""
    SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY request_id) - 1 AS position,
           request_id, label, payload
    FROM ({FOREST_SCORE_SOFT}) JOIN ({REQUESTS}) USING (request_id, model_id) QUALIFY position < 5
"""

ENCODED_REQUESTS = f"""
    WITH features AS (
        SELECT * FROM (SELECT model_id, unnest(range(width)) AS feature_index FROM model_catalog)
        LEFT JOIN (SELECT model_id, unnest(categories, max_depth := 2) FROM model_catalog)
        USING (model_id, feature_index)
    ),
    requests AS (SELECT * FROM ({SPARSE_REQUESTS}) JOIN model_catalog USING (model_id) WHERE kind = 'forest'),
    coded AS (
        SELECT request_id, feature_index, coalesce(vals[list_position(ids, feature_index + 1)], 0) AS raw,
               coalesce(list_position(levels, raw) - 1, len(levels), raw) AS code
        FROM requests JOIN features USING (model_id)
    )
    SELECT request_id, model_id,
           coalesce(string_agg(feature_index || ':' || text, ',' ORDER BY feature_index), '') AS encoded
    FROM requests
    LEFT JOIN (SELECT *, {inputs_sql.format_double("code")} AS text FROM coded WHERE code <> 0) USING (request_id)
    GROUP BY request_id, model_id
"""

_PARSED_FOREST_REQUESTS = inputs_sql.parse_sparse_entries(
    "SELECT request_id AS row_key, model_id, text FROM routed", "text"
)

REPLIES = f"""
    WITH routed AS MATERIALIZED (
        SELECT request_id, model_id, kind, width, intercept, coefficients, centers,
               coalesce(payload, profile) AS text, {inputs_sql.parse_number_list("payload")} AS point
        FROM ({REQUESTS}) LEFT JOIN model_catalog USING (model_id) LEFT JOIN ({PROFILES}) USING (user_key)
    )
    SELECT request_id, routed.model_id,
           CASE WHEN kind IS NULL THEN 'unknown_model'
                WHEN kind = 'forest' AND text IS NULL THEN 'no_profile'
                WHEN if(kind = 'forest', label IS NULL, point IS NULL) THEN 'malformed'
                WHEN kind <> 'forest' AND len(point) <> width THEN 'wrong_width' ELSE 'ok' END AS status,
           CASE WHEN status <> 'ok' THEN NULL WHEN kind = 'forest' THEN label
                WHEN kind = 'linear' THEN intercept + {inputs_sql.dot_product("point", "coefficients")}
                ELSE {inputs_sql.nearest("distances")} END AS reply
    FROM (SELECT *, {inputs_sql.squared_distances("point", "centers")} AS distances FROM routed) AS routed
    LEFT JOIN ({soft_vote(traverse_trees(_PARSED_FOREST_REQUESTS))}) ON row_key = request_id
"""

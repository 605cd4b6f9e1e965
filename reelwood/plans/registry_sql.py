"""DuckDB SQL equivalents of the publish log jobs."""

from reelwood.plans import inputs_sql
from reelwood.plans.inputs_sql import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    REQUESTS,
    SPARSE_REQUESTS,
    all_finite,
    parse_number_list,
)

_COMMANDS = "SELECT DISTINCT * FROM model_commands"
_NUMBER_LIST_PATTERN = f"{NUMBER_PATTERN}(:{NUMBER_PATTERN})*"
_NODE_PATTERN = rf",\.[lr]*,(numeric,{INTEGER_PATTERN},{NUMBER_PATTERN}|categoric,{INTEGER_PATTERN},{_NUMBER_LIST_PATTERN}|leaf,{NUMBER_PATTERN},stats,{_NUMBER_LIST_PATTERN})"

_PARSED_NODES = f"""
    SELECT command_seq, txn_id, model_id, tree_no, node_no::INTEGER AS node_no, fields[2] AS path, fields[3] AS kind,
           fields[4] AS head, TRY_CAST(string_split(fields[-1], ':') AS DOUBLE[]) AS numbers
    FROM (
        SELECT * EXCLUDE (texts), string_split(unnest(texts), ',') AS fields, unnest(range(len(texts))) AS node_no
        FROM (
            SELECT command_seq, txn_id, model_id, TRY_CAST(split_part(args, ',', 1) AS BIGINT) AS tree_no,
                   regexp_extract_all(args, '{_NODE_PATTERN}') AS texts
            FROM ({_COMMANDS}) WHERE verb = 'forest_add' AND regexp_full_match(args, '{INTEGER_PATTERN}({_NODE_PATTERN})+')
        )
    )
"""

# A tree is well-formed and in pre-order if its paths equal the sorted paths of the root and each split's two children.
_VALID_TREES = f"""
    SELECT command_seq, tree_no, count(*) AS nodes FROM ({_PARSED_NODES}) GROUP BY ALL
    HAVING list(path ORDER BY node_no)
           = list_sort(['.'] || flatten(list(if(kind = 'leaf', [], [path || 'l', path || 'r']))))
       AND bool_and({all_finite("list_append(numbers, TRY_CAST(head AS DOUBLE))")})
       AND bool_and(kind <> 'leaf' OR list_min(numbers) >= 0 AND list_max(numbers) > 0)
"""

PUBLISHES = f"""
    SELECT txn_id, model_id,
           if(count(*) = 1 AND min(verb) IN ('linear_set', 'kmeans_set'), min(verb)[:6], 'forest') AS kind,
           (count(*) FILTER (verb = 'forest_add'))::INTEGER AS trees,
           CASE WHEN kind = 'linear' THEN if(coalesce(len(min(numbers)) >= 2, false), 'accepted', 'malformed')
                WHEN kind = 'kmeans' THEN if(coalesce(bool_and(is_kmeans), false), 'accepted', 'malformed')
                WHEN count(*) FILTER (verb = 'commit') = 0 THEN 'uncommitted'
                WHEN trees = 0 THEN 'empty'
                WHEN count(tree_no) < trees THEN 'malformed'
                WHEN count(DISTINCT tree_no) < trees THEN 'repeated_tree'
                ELSE 'accepted' END AS status,
           max(command_seq) AS version, arg_max(sent_at, command_seq) AS effective_at,
           coalesce(sum(nodes), 0)::BIGINT AS node_total, min(numbers) AS flat_args
    FROM (
        SELECT *, {parse_number_list("args")} AS numbers,
               regexp_matches(args, '^{INTEGER_PATTERN},{INTEGER_PATTERN},') AND numbers[1] * numbers[2] = len(numbers) - 2 AS is_kmeans
        FROM ({_COMMANDS}) LEFT JOIN ({_VALID_TREES}) USING (command_seq)
    ) GROUP BY txn_id, model_id
"""

ACCEPTED_PUBLISHES = f"SELECT * FROM ({PUBLISHES}) WHERE status = 'accepted'"

PUBLISH_AUDIT = f"SELECT txn_id, model_id, kind, status, trees, version, effective_at FROM ({PUBLISHES})"

MODEL_REGISTRY = f"""
    SELECT model_id, txn_id, kind, version, trees,
           count(*) FILTER (status = 'accepted') OVER name AS accepted,
           count(*) FILTER (status <> 'accepted') OVER name AS rejected
    FROM ({PUBLISHES}) WINDOW name AS (PARTITION BY model_id)
    QUALIFY version = max(version) FILTER (status = 'accepted') OVER name
"""

IMPORTED_FOREST_NODES = f"""
    WITH written AS MATERIALIZED ({_PARSED_NODES})
    SELECT version, node.tree_no, node.node_no, node.model_id, node.path, node.kind,
           if(node.kind = 'leaf', NULL, node.head)::BIGINT AS feature_index,
           if(node.kind = 'leaf', NULL, node.numbers) AS split_values,
           left_child.node_no AS left_no, right_child.node_no AS right_no,
           if(node.kind = 'leaf', node.head, NULL)::DOUBLE AS prediction,
           if(node.kind = 'leaf', node.numbers, NULL) AS stats
    FROM written AS node JOIN (SELECT txn_id, model_id, version FROM ({ACCEPTED_PUBLISHES})) USING (txn_id, model_id)
    LEFT JOIN written AS left_child ON left_child.command_seq = node.command_seq AND left_child.path = node.path || 'l'
    LEFT JOIN written AS right_child
        ON right_child.command_seq = node.command_seq AND right_child.path = node.path || 'r'
"""

_CENTERS = """
    list_transform(range(flat_args[1]::BIGINT),
                   lambda no: flat_args[3 + no * flat_args[2]::BIGINT : 2 + (no + 1) * flat_args[2]::BIGINT])
"""

IMPORTED_FLAT_MODELS = f"""
    WITH accepted AS MATERIALIZED ({ACCEPTED_PUBLISHES})
    SELECT version, 0 AS vector_no, model_id, kind, flat_args[1] AS intercept, flat_args[2:] AS vector
    FROM accepted WHERE kind = 'linear'
    UNION ALL SELECT version, unnest(range(flat_args[1]::BIGINT))::INTEGER, model_id, kind, NULL, unnest({_CENTERS})
    FROM accepted WHERE kind = 'kmeans'
"""


def _predict_class_indexes(requests: str) -> str:
    """Build a query that predicts a class index for each (request_id, version, ids, vals) row using that version."""
    leaves = inputs_sql.traverse_trees(
        f"SELECT request_id AS row_key, version::VARCHAR AS model_id, ids, vals FROM ({requests})",
        f"SELECT * REPLACE (version::VARCHAR AS model_id), NULL::DOUBLE[] AS levels FROM ({IMPORTED_FOREST_NODES})",
    )
    votes = inputs_sql.soft_vote(leaves)
    return f"SELECT row_key AS request_id, model_id::BIGINT AS version, class_index FROM ({votes})"


REPLIES_AS_OF = f"""
    WITH routed AS MATERIALIZED (
        SELECT request_id, model_id, version, kind, flat_args, payload, {parse_number_list("payload")} AS point
        FROM ({REQUESTS}) JOIN ({ACCEPTED_PUBLISHES}) USING (model_id) WHERE effective_at <= requested_at
        QUALIFY version = max(version) OVER (PARTITION BY request_id)
    )
    SELECT request_id, model_id, version, flat_args[1] + {inputs_sql.dot_product("point", "flat_args[2:]")} AS reply
    FROM routed WHERE kind = 'linear' AND len(point) = len(flat_args) - 1
    UNION ALL SELECT request_id, model_id, version, {inputs_sql.nearest("distances")}
    FROM (
        SELECT *, {inputs_sql.squared_distances("point", _CENTERS)} AS distances
        FROM routed WHERE kind = 'kmeans' AND len(point) = flat_args[2]
    )
    UNION ALL SELECT request_id, model_id, version, class_index
    FROM routed JOIN ({_predict_class_indexes(inputs_sql.parse_sparse_entries("FROM routed", "payload"))}) USING (request_id, version)
"""

_REQUESTS_FOR_BOTH_VERSIONS = f"""
    SELECT request_id, unnest([old_version, new_version]) AS version, ids, vals
    FROM ({SPARSE_REQUESTS}) JOIN pairs USING (model_id)
"""

FOREST_VERSION_PARITY = f"""
    WITH pairs AS MATERIALIZED (
        SELECT model_id, list(version ORDER BY version)[-2] AS old_version, max(version) AS new_version
        FROM ({ACCEPTED_PUBLISHES}) WHERE kind = 'forest' GROUP BY model_id HAVING count(*) >= 2
    ),
    answers AS MATERIALIZED ({_predict_class_indexes(_REQUESTS_FOR_BOTH_VERSIONS)})
    SELECT model_id, old_version, new_version, count(earlier.request_id) AS requests,
           count(*) FILTER (earlier.class_index <> later.class_index) AS diffs
    FROM pairs LEFT JOIN answers AS earlier ON earlier.version = old_version
    LEFT JOIN answers AS later ON later.version = new_version AND later.request_id = earlier.request_id
    GROUP BY ALL
"""

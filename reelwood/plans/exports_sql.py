"""DuckDB reference queries for the model export jobs."""

from reelwood.plans.inputs_sql import format_double, format_double_list

_NODES_WITH_PATHS = f"""
    WITH RECURSIVE links AS (
        SELECT model_id, tree_no, node_no, unnest([left_no, right_no]) AS child_no, unnest(['l', 'r']) AS turn,
               'feature ' || feature_index || unnest(if(kind = 'numeric', [' <= ', ' > '], [' in {{', ' not in {{']))
               || {format_double_list("split_values", ",")} || if(kind = 'numeric', '', '}}') AS test
        FROM tree_nodes WHERE kind <> 'leaf'
    ),
    routes AS (
        SELECT model_id, tree_no, node_no, '.' AS path, '' AS rule FROM tree_nodes WHERE node_no = 0
        UNION ALL
        SELECT model_id, tree_no, child_no, path || turn, concat_ws(' and ', nullif(rule, ''), test)
        FROM routes JOIN links USING (model_id, tree_no, node_no)
    )
    SELECT tree_nodes.*, path, rule, (len(path) - 1)::INTEGER AS depth, tree_nodes.kind = 'leaf' AS is_leaf,
           if(is_leaf, labels[prediction::INTEGER + 1], NULL) AS label
    FROM tree_nodes JOIN routes USING (model_id, tree_no, node_no) JOIN model_catalog USING (model_id)
"""

TREE_LINES = f"""
    SELECT model_id, tree_no,
           tree_no || ',' || string_agg(path || ',' || kind || ',' || details, ',' ORDER BY path) AS line
    FROM (
        SELECT *, if(is_leaf, {format_double("prediction")} || ',stats,' || {format_double_list("stats", ":")},
                     feature_index || ',' || {format_double_list("split_values", ":")}) AS details
        FROM ({_NODES_WITH_PATHS})
    ) GROUP BY model_id, tree_no
"""

FLAT_MODEL_ARGS = f"""
    SELECT model_id, kind,
           if(kind = 'linear', {format_double_list("list_prepend(intercept, coefficients)", ",")},
              len(centers) || ',' || width || ',' || {format_double_list("flatten(centers)", ",")}) AS args
    FROM model_catalog WHERE kind IN ('linear', 'kmeans')
"""

FOREST_NODE_PATHS = f"""
    SELECT model_id, tree_no, node_no, path, depth,
           row_number() OVER (PARTITION BY model_id, tree_no ORDER BY path)::INTEGER - 1 AS position, is_leaf, label
    FROM ({_NODES_WITH_PATHS})
"""

FOREST_SUMMARY = f"""
    SELECT model_id, count(DISTINCT tree_no)::INTEGER AS trees, count(*) AS nodes, count(*) FILTER (is_leaf) AS leaves,
           count(*) FILTER (kind = 'categoric') AS categoric_splits, max(depth) AS max_depth,
           (count(DISTINCT feature_index) FILTER (NOT is_leaf))::INTEGER AS features_used,
           if(count(*) < 30, 'full', 'summary') AS print_mode
    FROM ({_NODES_WITH_PATHS}) GROUP BY model_id
"""

FOREST_LEAF_RULES = f"""
    SELECT model_id, tree_no, node_no, rule, label, list_sum(stats) AS training_rows
    FROM ({_NODES_WITH_PATHS}) WHERE is_leaf
"""

PUBLISH_COMMANDS = f"""
    SELECT model_id, tree_no + 1 AS command_no, 'forest_add' AS verb, line AS args FROM ({TREE_LINES})
    UNION ALL SELECT DISTINCT model_id, 0, 'begin', NULL FROM tree_nodes
    UNION ALL SELECT model_id, max(tree_no) + 2, 'commit', NULL FROM tree_nodes GROUP BY model_id
    UNION ALL SELECT model_id, 0, kind || '_set', args FROM ({FLAT_MODEL_ARGS})
"""

TREE_OUTLINES = f"""
    WITH nodes AS ({_NODES_WITH_PATHS}), lines AS (
        SELECT model_id, tree_no, depth, path, repeat(' ', depth - 1) || if(path LIKE '%l', 'If (', 'Else (')
               || string_split(rule, ' and ')[-1] || ')' AS line, 1 AS branches
        FROM nodes WHERE depth > 0
        UNION ALL
        SELECT model_id, tree_no, depth, path, repeat(' ', depth) || 'Predict: ' || {format_double("prediction")}, 0
        FROM nodes WHERE is_leaf
    )
    SELECT model_id, tree_no, sum(branches)::INTEGER + 1 AS nodes, max(depth) AS depth,
           string_agg(line, chr(10) ORDER BY path, branches DESC) AS outline
    FROM lines GROUP BY model_id, tree_no
"""

FEATURE_IMPORTANCES = """
    WITH classes AS (
        SELECT n.model_id, n.tree_no, n.node_no, n.feature_index, list_sum(l.stats) AS a, list_sum(r.stats) AS b,
               unnest(l.stats) AS in_left, unnest(r.stats) AS in_right
        FROM tree_nodes n
        JOIN tree_nodes l ON l.model_id = n.model_id AND l.tree_no = n.tree_no AND l.node_no = n.left_no
        JOIN tree_nodes r ON r.model_id = n.model_id AND r.tree_no = n.tree_no AND r.node_no = n.right_no
    ), gains AS (
        SELECT model_id, tree_no, feature_index, sum(a * b / (a + b) * pow(in_left / a - in_right / b, 2)) AS gain
        FROM classes GROUP BY model_id, tree_no, node_no, feature_index
    ), trees AS (SELECT model_id, tree_no, nullif(sum(gain), 0) AS tree_gain FROM gains GROUP BY ALL),
    forests AS (SELECT model_id, count(tree_gain) AS gaining FROM trees GROUP BY ALL)
    SELECT model_id, feature_index::BIGINT + 1 AS feature_id, count(*) AS splits,
           count(DISTINCT tree_no)::INTEGER AS trees, coalesce(sum(gain / tree_gain / gaining), 0) AS importance
    FROM gains JOIN trees USING (model_id, tree_no) JOIN forests USING (model_id) GROUP BY model_id, feature_index
"""

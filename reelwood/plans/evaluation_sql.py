"""Reference SQL (DuckDB) for the jobs that evaluate stored forests."""

from reelwood.plans.inputs_sql import (
    LIBSVM_EXAMPLES,
    MOVIE_FORESTS,
    soft_vote,
    traverse_trees,
)
from reelwood.plans.training_sets_sql import MOVIE_TRAINING_VECTORS

_RATER_LEAVES = traverse_trees(f"""
    SELECT struct_pack(user_id, rating := label) AS row_key, model_id, feature_ids AS ids, feature_values AS vals
    FROM ({MOVIE_TRAINING_VECTORS}) JOIN ({MOVIE_FORESTS}) USING (movie_id)
""")

MOVIE_FOREST_TEST_ERROR = f"""
    SELECT model_id, movie_id, count(label) AS examples, count(*) FILTER (label = row_key.rating) AS correct,
           1 - correct / nullif(examples, 0) AS test_error
    FROM ({MOVIE_FORESTS}) LEFT JOIN ({soft_vote(_RATER_LEAVES)}) USING (model_id) GROUP BY model_id, movie_id
"""

_LEAVES_BY_TREE_COUNT = f"""
    SELECT struct_pack(rater := row_key, trees := unnest(range(tree_no + 1, all_trees + 1))) AS row_key, model_id, stats
    FROM ({_RATER_LEAVES})
    JOIN (SELECT model_id, max(tree_no) + 1 AS all_trees FROM tree_nodes GROUP BY ALL) USING (model_id)
"""

FOREST_ERROR_BY_TREE_COUNT = f"""
    SELECT model_id, trees, count(*) AS examples, count(*) FILTER (label = rating) AS correct,
           1 - correct / examples AS test_error
    FROM (
        SELECT *, row_key.trees::INTEGER AS trees, row_key.rater.rating AS rating
        FROM ({soft_vote(_LEAVES_BY_TREE_COUNT)})
    ) GROUP BY model_id, trees
"""

FOREST_LEAF_RECOUNT = f"""
    SELECT model_id, tree_no, node_no, counts AS stats, (len(arrived) - list_sum(counts))::BIGINT AS unknown_labels,
           if(list_max(counts) = 0, prediction, list_position(counts, list_max(counts)) - 1)::INTEGER AS prediction
    FROM (
        SELECT model_id, tree_no, node_no, prediction, coalesce(seen, []) AS arrived,
               list_transform(labels, lambda known: len(list_filter(coalesce(seen, []), lambda r: r = known))) AS counts
        FROM tree_nodes JOIN model_catalog USING (model_id)
        LEFT JOIN (
            SELECT model_id, tree_no, node_no, list(row_key.rating) AS seen FROM ({_RATER_LEAVES}) GROUP BY ALL
        ) USING (model_id, tree_no, node_no)
        WHERE tree_nodes.kind = 'leaf' AND movie_id IS NOT NULL
    )
"""

_TEST_LEAVES = traverse_trees(f"""
    SELECT struct_pack(line_id, truth := label) AS row_key, model_id, ids, vals
    FROM ({LIBSVM_EXAMPLES}) AS examples JOIN model_catalog ON examples.width <= model_catalog.width
    WHERE dataset = 'class_test' AND kind = 'forest' AND movie_id IS NULL
""")

EXAMPLE_PREDICTIONS = f"""
    SELECT row_key.line_id, model_id, row_key.truth AS label, votes.label AS predicted_label
    FROM ({soft_vote(_TEST_LEAVES)}) AS votes
"""

FOREST_CONFUSION = f"""
    SELECT *, examples / sum(examples) OVER (PARTITION BY model_id, label) AS share
    FROM (SELECT model_id, label, predicted_label, count(*) AS examples FROM ({EXAMPLE_PREDICTIONS}) GROUP BY ALL)
"""

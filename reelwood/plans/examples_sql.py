"""DuckDB reference queries for the jobs that process labelled example files."""

from reelwood.plans.inputs_sql import (
    INTEGER_PATTERN,
    LIBSVM_EXAMPLES,
    NUMBER_PATTERN,
    format_double,
    all_finite,
)

_NONZERO_FEATURES = """
    list_transform(list_filter(ids, lambda id, place: vals[place] <> 0), lambda id: id - 1) AS feature_indexes,
    list_filter(vals, lambda v: v <> 0) AS feature_values
"""

_NUMBER_LIST_PATTERN = f"{NUMBER_PATTERN}(,{NUMBER_PATTERN})*"
_DENSE_POINT_PATTERN = rf"\({NUMBER_PATTERN},\[{_NUMBER_LIST_PATTERN}\]\)"
_SPARSE_POINT_PATTERN = rf"\({NUMBER_PATTERN},\({INTEGER_PATTERN},\[({INTEGER_PATTERN}(,{INTEGER_PATTERN})*)?\],\[({_NUMBER_LIST_PATTERN})?\]\)\)"

DENSE_EXAMPLES = rf"""
    SELECT line_id, dataset, label, ids, vals, width FROM (
        SELECT *, TRY_CAST(regexp_extract(line, '[^(,]+') AS DOUBLE) + 0 AS label,
               TRY_CAST(lists[-1] AS DOUBLE[]) AS vals,
               if(len(lists) = 1, len(vals), TRY_CAST(regexp_extract(line, ',\(([0-9]+)', 1) AS BIGINT)) AS width,
               if(len(lists) = 1, range(len(vals)), TRY_CAST(lists[1] AS BIGINT[])) AS indexes,
               list_transform(indexes, lambda i: i + 1) AS ids
        FROM (SELECT *, regexp_extract_all(line, '\[[^\]]*\]') AS lists FROM example_lines)
        WHERE text_format = 'dense' AND regexp_full_match(line, '{_DENSE_POINT_PATTERN}|{_SPARSE_POINT_PATTERN}')
    ) WHERE isfinite(label) AND {all_finite("vals")} AND len(ids) = len(vals)
        AND ids = list_sort(list_distinct(ids)) AND coalesce(list_max(ids), 0) <= width
"""

SPARSE_EXAMPLES = f"""
    SELECT line_id, dataset, label, max(width) OVER (PARTITION BY dataset) AS width, {_NONZERO_FEATURES} FROM ({LIBSVM_EXAMPLES})
"""

LABELED_POINTS = f"SELECT line_id, dataset, label, width, {_NONZERO_FEATURES} FROM ({DENSE_EXAMPLES})"

EXAMPLE_DATASET_REPORT = f"""
    SELECT dataset, text_format, count(*) AS lines, text_format IN ('libsvm', 'dense') AS supported,
           if(supported, count(*) FILTER (ltrim(line, ' ')[:1] IN ('', '#')), NULL) AS skipped,
           lines - skipped - count(label) AS malformed,
           if(supported, count(label), NULL) AS examples,
           if(supported, coalesce(max(parsed.width), 0), NULL) AS width,
           if(supported, count(DISTINCT label), NULL) AS labels
    FROM example_lines LEFT JOIN ({LIBSVM_EXAMPLES} UNION ALL {DENSE_EXAMPLES}) AS parsed USING (line_id, dataset)
    GROUP BY dataset, text_format
"""

EXAMPLE_FEATURE_CODES = f"""
    SELECT dataset, feature_index, value,
           row_number() OVER (PARTITION BY dataset, feature_index ORDER BY value <> 0, value)::INTEGER - 1 AS code,
           count(*) AS examples
    FROM (
        SELECT *, coalesce(feature_values[list_position(feature_indexes, feature_index)], 0) AS value
        FROM (SELECT *, unnest(range(width)) AS feature_index FROM ({SPARSE_EXAMPLES}))
    ) GROUP BY dataset, feature_index, value
    QUALIFY count(*) OVER (PARTITION BY dataset, feature_index) <= 20
"""

INDEXED_TEST_EXAMPLES = f"""
    WITH examples AS ({LIBSVM_EXAMPLES}), train AS (SELECT * FROM examples WHERE dataset = 'class_train'),
    test AS (
        SELECT *, (SELECT coalesce(max(width), 0) FROM train) AS train_width
        FROM examples WHERE dataset = 'class_test' AND width <= (SELECT coalesce(max(width), 0) FROM train)
    ),
    labels AS (
        SELECT label, row_number() OVER (ORDER BY count(*) DESC, {format_double("label")})::INTEGER - 1 AS label_index
        FROM train GROUP BY label
    ),
    codes AS (SELECT feature_index, value, code FROM ({EXAMPLE_FEATURE_CODES}) WHERE dataset = 'class_train'),
    coded AS (
        SELECT line_id, list(coalesce(code, known, value) ORDER BY feature_index) AS features,
               count(known) - count(code) AS unseen
        FROM (
            SELECT line_id, feature_index, coalesce(vals[list_position(ids, feature_index + 1)], 0) AS value
            FROM (SELECT *, unnest(range(train_width)) AS feature_index FROM test)
        )
        LEFT JOIN codes USING (feature_index, value)
        LEFT JOIN (SELECT feature_index, count(*) AS known FROM codes GROUP BY ALL) USING (feature_index)
        GROUP BY line_id
    )
    SELECT line_id, label_index, coalesce(features, []) AS features, coalesce(unseen, 0)::INTEGER AS unseen_values
    FROM test LEFT JOIN labels USING (label) LEFT JOIN coded USING (line_id)
"""

"""DuckDB SQL for inputs shared by several jobs, over views named after the input tables."""

INTEGER_PATTERN = "[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
SPARSE_ENTRY_PATTERN = f"{INTEGER_PATTERN}:{NUMBER_PATTERN}"


def all_finite(numbers: str) -> str:
    return f"len(list_filter({numbers}, lambda x: NOT isfinite(x) OR x IS NULL)) = 0"


def parse_number_list(text: str, separator: str = ",") -> str:
    """Build an expression that parses a delimited list of numbers, or yields NULL if it is malformed."""
    numbers = f"TRY_CAST(string_split({text}, '{separator}') AS DOUBLE[])"
    is_well_formed = (
        f"regexp_full_match({text}, '{NUMBER_PATTERN}({separator}{NUMBER_PATTERN})*')"
    )
    return f"CASE WHEN {is_well_formed} AND {all_finite(numbers)} THEN {numbers} END"


def parse_sparse_entries(rows: str, text_col: str) -> str:
    """Build a query that parses sparse vector text into ids and vals, dropping malformed rows."""
    return f"""
        SELECT * FROM (
            SELECT *, TRY_CAST(regexp_extract_all({text_col}, '([0-9]+):', 1) AS BIGINT[]) AS ids,
                   TRY_CAST(regexp_extract_all({text_col}, ':([^,]+)', 1) AS DOUBLE[]) AS vals
            FROM ({rows}) WHERE regexp_full_match({text_col}, '({SPARSE_ENTRY_PATTERN}(,{SPARSE_ENTRY_PATTERN})*)?')
        ) WHERE len(list_distinct(ids)) = len(ids) AND {all_finite("vals")}
    """


def format_double(value: str) -> str:
    candidates = f"list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', {value}))"
    shortest = f"list_filter({candidates}, lambda attempt: TRY_CAST(attempt AS DOUBLE) = {value})[1]"
    return rf"""
        CASE WHEN {value} = 0 OR abs({value}) >= 0.001 AND abs({value}) < 1e7 THEN {value}::VARCHAR
             ELSE regexp_replace({shortest}, 'e\+?(-?)0*', 'E\1') END
    """


def format_double_list(values: str, separator: str) -> str:
    return f"array_to_string(list_transform({values}, lambda v: {format_double('v')}), '{separator}')"


def counted_ratings(movies: str) -> str:
    return f"""
        SELECT * FROM (SELECT DISTINCT * FROM ratings)
        WHERE user_id IS NOT NULL AND rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM ({movies}))
        QUALIFY rating_seq = max(rating_seq) OVER (PARTITION BY user_id, movie_id)
    """


MOVIES = "SELECT movie_id, genre_flags FROM movies"
COUNTED_RATINGS = counted_ratings(MOVIES)

OCCUPATION_CODES = "SELECT occupation, max(line_no) AS occupation_code FROM occupations GROUP BY occupation"

ATTRIBUTE_ERROR_CASES = """
    WHEN age IS NULL OR NOT regexp_full_match(age, '[0-9]{1,3}') THEN 'bad_age'
    WHEN gender IS NULL OR gender NOT IN ('M', 'F') THEN 'bad_gender'
    WHEN occupation_code IS NULL THEN 'unknown_occupation'
"""

VALIDATED_VIEWERS = f"""
    SELECT *, CASE WHEN user_id IS NULL THEN 'no_user' {ATTRIBUTE_ERROR_CASES} END AS reason
    FROM viewers LEFT JOIN ({OCCUPATION_CODES}) USING (occupation)
"""

VIEWER_ATTRIBUTES = f"""
    SELECT user_id, age::INTEGER AS age, (gender = 'F')::INTEGER AS gender_code, occupation_code
    FROM ({VALIDATED_VIEWERS}) WHERE reason IS NULL
    QUALIFY viewer_seq = max(viewer_seq) OVER (PARTITION BY user_id)
"""


def genre_profile(ratings: str, movies: str) -> str:
    return f"""
        SELECT user_id, genre_no::INTEGER AS genre_no, count(*) AS ratings, sum(flag * rating)::BIGINT AS genre_sum,
               sum(flag * rating)::DOUBLE / count(*) AS genre_average
        FROM ({ratings}) JOIN (
            SELECT movie_id, unnest(genre_flags) AS flag, unnest(range(1, 20)) AS genre_no FROM ({movies})
        ) USING (movie_id)
        GROUP BY ALL
    """


def user_features(
    ratings: str = COUNTED_RATINGS,
    attributes: str = VIEWER_ATTRIBUTES,
    movies: str = MOVIES,
    base: str = "1700",
) -> str:
    return f"""
        WITH counted AS ({ratings}), tastes AS ({genre_profile("FROM counted", movies)}),
             attributes AS (SELECT * FROM ({attributes}) WHERE user_id IN (SELECT user_id FROM counted))
        SELECT user_id, movie_id AS feature_id, 'rating' AS kind, rating::DOUBLE AS value FROM counted
        UNION ALL SELECT user_id, {base}, 'age', age FROM attributes
        UNION ALL SELECT user_id, {base} + 1, 'gender', gender_code FROM attributes
        UNION ALL SELECT user_id, {base} + 2, 'occupation', occupation_code FROM attributes
        UNION ALL SELECT user_id, {base} + 100, 'count', ratings FROM tastes WHERE genre_no = 1
        UNION ALL SELECT user_id, {base} + 100 + genre_no, 'genre', genre_average FROM tastes
    """


USER_FEATURES = user_features()
FORMATTED_VALUE = "CASE WHEN kind = 'genre' THEN printf('%.2f', value) ELSE value::BIGINT::VARCHAR END"

LIBSVM_EXAMPLES = f"""
    SELECT line_id, dataset, label, ids, vals, coalesce(list_max(ids), 0) AS width FROM (
        SELECT *, TRY_CAST(regexp_extract(line, '[^ ]+') AS DOUBLE) + 0 AS label,
               TRY_CAST(regexp_extract_all(line, ' ([0-9]+):', 1) AS BIGINT[]) AS ids,
               TRY_CAST(regexp_extract_all(line, ':([^ ]+)', 1) AS DOUBLE[]) AS vals
        FROM example_lines WHERE text_format = 'libsvm' AND regexp_full_match(line, ' *{NUMBER_PATTERN}( +{SPARSE_ENTRY_PATTERN})* *')
    ) WHERE isfinite(label) AND {all_finite("vals")} AND ids = list_sort(list_distinct(ids)) AND NOT list_contains(ids, 0)
"""

POINTS = f"SELECT * FROM (SELECT line_id, {parse_number_list('line', ' ')} AS point FROM point_lines) WHERE len(point) = 3"

VALID_WRITES = parse_sparse_entries(
    "SELECT DISTINCT * FROM profile_writes WHERE user_key IS NOT NULL", "profile"
)
PROFILES = f"SELECT * FROM ({VALID_WRITES}) QUALIFY write_seq = max(write_seq) OVER (PARTITION BY user_key)"

REQUESTS = "SELECT DISTINCT * FROM score_requests"
SPARSE_REQUESTS = parse_sparse_entries(REQUESTS, "payload")

MOVIE_FORESTS = "SELECT model_id, movie_id FROM model_catalog WHERE kind = 'forest' AND movie_id IS NOT NULL"

STORED_NODES = """
    SELECT nodes.*, levels FROM tree_nodes AS nodes
    LEFT JOIN (SELECT model_id, unnest(categories, max_depth := 2) FROM model_catalog) USING (model_id, feature_index)
"""


def traverse_trees(rows: str, nodes: str = STORED_NODES) -> str:
    """Build a query for the leaf that each (row_key, model_id, ids, vals) row reaches in each tree."""
    return f"""
        WITH RECURSIVE vectors AS MATERIALIZED ({rows}), nodes AS MATERIALIZED ({nodes}),
        walk AS (
            SELECT row_key, model_id, tree_no, node_no, '.' AS route
            FROM vectors JOIN nodes USING (model_id) WHERE node_no = 0
            UNION ALL
            SELECT row_key, model_id, tree_no, if(goes_left, left_no, right_no), route || if(goes_left, 'l', 'r')
            FROM (
                SELECT walk.*, left_no, right_no,
                       coalesce(vals[list_position(ids, feature_index + 1)], 0) AS raw,
                       CASE WHEN nodes.kind = 'numeric' THEN raw <= split_values[1]
                            WHEN levels IS NULL THEN list_contains(split_values, raw)
                            ELSE list_contains(split_values, coalesce(list_position(levels, raw), -0.5) - 1)
                       END AS goes_left
                FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN vectors USING (row_key, model_id)
                WHERE nodes.kind <> 'leaf'
            )
        )
        SELECT walk.*, prediction, stats FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE kind = 'leaf'
    """


def soft_vote(leaves: str) -> str:
    """Build a soft-voting query returning class_index, probabilities and label (if stored) per row_key and model_id."""
    return f"""
        SELECT votes.*, labels[class_index + 1] AS label, labels FROM (
            SELECT row_key, model_id, (min(class_index) FILTER (total >= highest - 1e-9))::INTEGER AS class_index,
                   list(total / trees ORDER BY class_index) AS probabilities
            FROM (
                SELECT row_key, model_id, class_index, sum(share) AS total, count(*) AS trees,
                       max(sum(share)) OVER (PARTITION BY row_key, model_id) AS highest
                FROM (
                    SELECT row_key, model_id, unnest(range(len(stats))) AS class_index,
                           unnest(stats) / list_sum(stats) AS share
                    FROM ({leaves})
                ) GROUP BY row_key, model_id, class_index
            ) GROUP BY row_key, model_id
        ) AS votes LEFT JOIN model_catalog USING (model_id)
    """


def squared_distances(point: str, centers: str) -> str:
    squared_diffs = f"list_transform(center, lambda c, axis: ({point}[axis] - c) * ({point}[axis] - c))"
    return f"list_transform({centers}, lambda center: list_sum({squared_diffs}))"


def nearest(distances: str) -> str:
    is_nearest = (
        f"list_transform({distances}, lambda d: d <= list_min({distances}) + 1e-9)"
    )
    return f"(list_position({is_nearest}, true) - 1)::INTEGER"


def dot_product(vector: str, coefficients: str) -> str:
    return f"list_sum(list_transform({vector}, lambda x, place: x * {coefficients}[place]))"

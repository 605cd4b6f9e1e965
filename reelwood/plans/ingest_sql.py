"""DuckDB reference queries for the ingestion jobs."""

from reelwood.plans.inputs_sql import (
    ATTRIBUTE_ERROR_CASES,
    COUNTED_RATINGS,
    INTEGER_PATTERN,
    OCCUPATION_CODES,
    VIEWER_ATTRIBUTES,
)

INGEST_RATING_FILES = f"""
    SELECT line_id, status,
           if(status = 'ok', fields[1], NULL)::BIGINT AS user_id,
           if(status = 'ok', fields[2], NULL)::BIGINT AS movie_id,
           if(status = 'ok', fields[3], NULL)::BIGINT AS rating
    FROM (
        SELECT line_id, string_split(line, chr(9)) AS fields,
               CASE WHEN len(fields) < 3 THEN 'too_few_fields'
                    WHEN len(list_filter(fields[:3], lambda f: regexp_full_match(f, '{INTEGER_PATTERN}'))) < 3 THEN 'bad_number'
                    ELSE 'ok' END AS status
        FROM delivery_lines WHERE file_kind = 'ratings'
    )
"""

INGEST_VIEWER_FILES = f"""
    SELECT line_id, status,
           if(status = 'ok', fields[1], NULL)::BIGINT AS user_id,
           if(status = 'ok', age, NULL)::INTEGER AS age,
           if(status = 'ok', gender = 'F', NULL)::INTEGER AS gender_code,
           if(status = 'ok', occupation_code, NULL) AS occupation_code
    FROM (
        SELECT *, CASE WHEN len(fields) < 4 THEN 'too_few_fields'
                       WHEN NOT regexp_full_match(fields[1], '{INTEGER_PATTERN}') THEN 'bad_id'
                       {ATTRIBUTE_ERROR_CASES} ELSE 'ok' END AS status
        FROM (
            SELECT line_id, string_split(line, '|') AS fields,
                   fields[2] AS age, fields[3] AS gender, fields[4] AS occupation
            FROM delivery_lines WHERE file_kind = 'viewers'
        ) LEFT JOIN ({OCCUPATION_CODES}) USING (occupation)
    )
"""

INGEST_OCCUPATION_FILES = """
    SELECT file_name, line AS occupation, max(line_no) AS code
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
        FROM delivery_lines WHERE file_kind = 'occupations'
    ) GROUP BY ALL
"""

VALID_MOVIE_LINES = rf"""
    SELECT * FROM (SELECT *, TRY_CAST(split_part(line, '|', 1) AS BIGINT) AS movie_id FROM delivery_lines)
    WHERE file_kind = 'movies' AND movie_id > 0 AND regexp_full_match(line, '{INTEGER_PATTERN}(\|[^|]*){{4}}(\|[01]){{19}}')
"""

INGEST_MOVIE_FILES = f"""
    SELECT movie_id, coalesce(flags, genre_flags) AS genre_flags,
           CASE WHEN movies.genre_flags IS NULL THEN 'inserted'
                WHEN flags <> movies.genre_flags THEN 'updated' ELSE 'unchanged' END AS change
    FROM movies FULL JOIN (
        SELECT movie_id, arg_max(string_split(line, '|')[6:], line_id)::INTEGER[] AS flags
        FROM ({VALID_MOVIE_LINES}) GROUP BY movie_id
    ) USING (movie_id)
"""

DELIVERED_RATINGS = f"""
    SELECT user_id, movie_id, arg_max(rating, line_id) AS rating
    FROM ({INGEST_RATING_FILES}) WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL
"""

MERGE_RATING_DELIVERY = f"""
    SELECT user_id, movie_id, coalesce(delivered.rating, held.rating) AS rating,
           held.rating::BIGINT AS previous_rating,
           CASE WHEN held.rating IS NULL THEN 'inserted'
                WHEN delivered.rating <> held.rating THEN 'updated' ELSE 'unchanged' END AS change
    FROM ({COUNTED_RATINGS}) AS held FULL JOIN ({DELIVERED_RATINGS}) AS delivered USING (user_id, movie_id)
"""

MERGE_VIEWER_DELIVERY = f"""
    SELECT user_id, unnest(coalesce(delivered, held)),
           CASE WHEN held IS NULL THEN 'inserted' WHEN delivered <> held THEN 'updated' ELSE 'unchanged' END AS change
    FROM (SELECT user_id, struct_pack(age, gender_code, occupation_code) AS held FROM ({VIEWER_ATTRIBUTES}))
    FULL JOIN (
        SELECT user_id, arg_max(struct_pack(age, gender_code, occupation_code), line_id) AS delivered
        FROM ({INGEST_VIEWER_FILES}) WHERE status = 'ok' GROUP BY user_id
    ) USING (user_id)
"""

"""Reference SQL (DuckDB) for the line counts reported by the text import job."""

from reelwood.plans.ingest_sql import INGEST_RATING_FILES, VALID_MOVIE_LINES
from reelwood.plans.inputs_sql import INTEGER_PATTERN

IMPORTED_LINE_COUNTS = rf"""
    WITH accepted AS (
        SELECT 'ratings' AS table_name, line_id AS row_key FROM ({INGEST_RATING_FILES}) WHERE rating <= 2147483647
        UNION ALL SELECT 'viewers', line_id FROM delivery_lines
        WHERE file_kind = 'viewers' AND regexp_full_match(line, '{INTEGER_PATTERN}(\|[^|]*){{3,}}')
        UNION ALL SELECT 'movies', movie_id FROM ({VALID_MOVIE_LINES})
        UNION ALL SELECT 'occupations', line_id FROM delivery_lines
        WHERE file_kind = 'occupations' QUALIFY file_name = arg_max(file_name, line_id) OVER ()
    )
    SELECT table_name, lines, lines - count(row_key) AS refused, count(DISTINCT row_key) AS "stored"
    FROM (
        SELECT table_name, count(line_id) AS lines
        FROM (SELECT unnest(['ratings', 'viewers', 'movies', 'occupations']) AS table_name)
        LEFT JOIN delivery_lines ON file_kind = table_name GROUP BY table_name
    ) LEFT JOIN accepted USING (table_name) GROUP BY table_name, lines
"""

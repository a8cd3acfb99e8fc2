"""DuckDB reference queries for the ingestion jobs."""

from starmill.plans.inputs_sql import EVENTS, VALID_RATINGS, latest

_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _split_fields_sql(source: str) -> str:
    """Build a CTE that splits each CSV line into unquoted ``fields``, or null if malformed."""
    return f"""records AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '({_FIELD},)*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(raw_line || ',', '{_FIELD},', 1)
    ] END AS fields
    FROM {source}
)"""


def _integer_field_sql(position: int) -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, '-?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END"


def _text_field_sql(position: int) -> str:
    return f"nullif(fields[{position}], '')"


_RATING_FIELD = r"""CASE WHEN regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(fields[3] AS DOUBLE) BETWEEN 0.5 AND 5 THEN fields[3]::DOUBLE::FLOAT END"""


def _parsed(source: str, header: str, **columns: str) -> str:
    typed_cols = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    output_cols = ", ".join(
        f"CASE WHEN accepted THEN {name} END AS {name}" for name in columns
    )
    return f"""{_split_fields_sql(source)},
typed AS (SELECT *, {typed_cols} FROM records),
judged AS (SELECT *, {all_not_null} AND len(fields) = {len(columns)} AS accepted FROM typed),
parsed AS (
    SELECT file_name, raw_line IN ('', '{header}') AS skipped, line_id, accepted, {output_cols}
    FROM judged
)"""


PARSED_RATINGS = _parsed(
    "rating_lines",
    "userId,movieId,rating,timestamp",
    user_id=_integer_field_sql(1),
    movie_id=_integer_field_sql(2),
    rating=_RATING_FIELD,
    rated_at=_integer_field_sql(4),
)
_PARSED_MOVIES = _parsed(
    "movie_lines",
    "movieId,title,genres",
    movie_id=_integer_field_sql(1),
    title=_text_field_sql(2),
    genres=_text_field_sql(3),
)
_PARSED_TAGS = _parsed(
    "tag_lines",
    "userId,movieId,tag,timestamp",
    user_id=_integer_field_sql(1),
    movie_id=_integer_field_sql(2),
    tag=_text_field_sql(3),
    tagged_at=_integer_field_sql(4),
)
_INGESTED = "SELECT * EXCLUDE (file_name, skipped) FROM parsed WHERE NOT skipped"

INGEST_RATING_FILES = f"WITH {PARSED_RATINGS} {_INGESTED}"
INGEST_MOVIE_FILES = f"WITH {_PARSED_MOVIES} {_INGESTED}"
INGEST_TAG_FILES = f"WITH {_PARSED_TAGS} {_INGESTED}"

INFER_FILE_SCHEMAS = rf"""
WITH lines AS (
    SELECT 'rating_lines' AS source_table, * FROM rating_lines
    UNION ALL SELECT 'movie_lines', * FROM movie_lines
),
{_split_fields_sql('lines')},
firsts AS (
    SELECT source_table, file_name, raw_line AS header, fields AS names FROM records
    QUALIFY row_number() OVER (PARTITION BY source_table, file_name ORDER BY line_id) = 1
),
header_fields AS (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS field_position
    FROM firsts WHERE header <> ''
),
cells AS (
    SELECT source_table, file_name, field_position, column_name,
        CASE WHEN raw_line NOT IN ('', header) AND len(fields) = len(names)
            THEN nullif(fields[field_position], '') END AS cell,
        regexp_full_match(cell, '-?[0-9]+') AS whole
    FROM header_fields JOIN records USING (source_table, file_name)
)
SELECT source_table, file_name, field_position, column_name, count(cell) AS n_values,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(cell AS INT)) FILTER (whole) THEN 'int'
        WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, 'NaN|-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells GROUP BY source_table, file_name, field_position, column_name
"""

VALIDATE_RATINGS = """
SELECT *, CASE
    WHEN user_id IS NULL THEN 'missing_user'
    WHEN movie_id IS NULL THEN 'missing_movie'
    WHEN rating IS NULL THEN 'missing_rating'
    WHEN rated_at IS NULL THEN 'missing_time'
    WHEN rating < 0.5 OR rating > 5 OR isnan(rating) THEN 'off_scale'
END AS reason
FROM ratings WHERE reason IS NOT NULL
"""

DATASET_INTEGRITY_REPORT = """
SELECT 'rating_copies' AS check_name,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n FROM ratings
UNION ALL SELECT 'repeated_pairs', count(*) FROM (
    SELECT 1 FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'ratings_of_unlisted_movies', count(movie_id)
    FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'tags_of_unlisted_movies', count(movie_id)
    FROM movie_tags ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'unrated_movies', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
UNION ALL SELECT 'shared_titles', count(*) FROM (
    SELECT 1 FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1)
UNION ALL SELECT 'tags_without_rating', count(*)
    FROM movie_tags ANTI JOIN ratings USING (user_id, movie_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""

LATEST_RATINGS = f"""
WITH {VALID_RATINGS}, {latest('valid')},
versions AS (
    SELECT user_id, movie_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * FROM valid) GROUP BY ALL
)
SELECT * FROM latest JOIN versions USING (user_id, movie_id)
"""

MERGE_RATING_FEED = f"""
WITH {VALID_RATINGS}, {EVENTS}, {latest('valid', 'stored')},
everything AS (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM events),
{latest('everything', 'merged')}
SELECT merged.*, CASE
    WHEN stored.rating IS NULL THEN 'inserted'
    WHEN stored.rating = merged.rating AND stored.rated_at = merged.rated_at THEN 'kept'
    ELSE 'updated'
END AS outcome
FROM merged LEFT JOIN stored USING (user_id, movie_id)
"""

MERGE_MOVIE_CATALOG = f"""
WITH {_PARSED_MOVIES},
delivered AS (
    SELECT * FROM parsed WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
)
SELECT movie_id, coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres, CASE
    WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN d.movie_id IS NULL OR (d.title = m.title AND d.genres = m.genres) THEN 'kept'
    ELSE 'updated'
END AS outcome
FROM movies m FULL JOIN delivered d USING (movie_id)
"""

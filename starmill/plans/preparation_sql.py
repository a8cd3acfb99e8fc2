"""DuckDB reference queries for the deterministic preparation jobs."""

from starmill.plans.inputs_sql import ACTIVE_TIME_SPLIT, CUTOFF, VALID_RATINGS, latest

BUCKET = (
    "((user_id::HUGEINT * 7919 + movie_id::HUGEINT * 104729 + 42) % 1000 + 1000) % 1000"
)

COLD_START_FILTER = """
SELECT * FROM ratings WHERE user_id IS NOT NULL
QUALIFY count(rating) OVER (PARTITION BY user_id) >= 20
"""

TIME_SPLIT = f"""
SELECT *, CASE WHEN rated_at < {CUTOFF} THEN 'train' ELSE 'test' END AS side
FROM ratings WHERE rated_at IS NOT NULL
"""

HASH_SPLIT = f"""
SELECT *, CASE WHEN {BUCKET} < 700 THEN 'train' WHEN {BUCKET} < 800 THEN 'validation'
    ELSE 'test' END AS side
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""

COLD_ROW_STATUS = f"""
WITH {ACTIVE_TIME_SPLIT}
SELECT *, CASE
    WHEN user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
        THEN 'known'
    WHEN movie_id IN (SELECT movie_id FROM train) THEN 'new_user'
    WHEN user_id IN (SELECT user_id FROM train) THEN 'new_movie'
    ELSE 'new_both'
END AS status
FROM test
"""

RELEVANT_SETS = f"""
WITH {ACTIVE_TIME_SPLIT}
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS relevant_movies,
    count(DISTINCT movie_id) AS n_relevant
FROM test WHERE rating >= 4 GROUP BY user_id
"""

USER_MOVIE_MATRIX = f"""
WITH {VALID_RATINGS}, {latest('valid')}
SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
    dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index, rating
FROM latest
"""

MATRIX_DENSITY = f"""
WITH {ACTIVE_TIME_SPLIT}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(*) AS n_cells, 100 * n_cells / nullif(n_users * n_movies, 0) AS density_percent
FROM (SELECT DISTINCT user_id, movie_id FROM train)
"""

DENSE_CORE_FILTER = f"""
WITH RECURSIVE {VALID_RATINGS},
passes AS (
    SELECT DISTINCT user_id, movie_id, 20::BIGINT AS user_movies, 5::BIGINT AS movie_users,
        false AS settled
    FROM valid
    UNION ALL
    SELECT *, bool_and(user_movies >= 20 AND movie_users >= 5) OVER ()
    FROM (
        SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS user_movies,
            count(*) OVER (PARTITION BY movie_id) AS movie_users
        FROM passes WHERE NOT settled AND passes.user_movies >= 20 AND passes.movie_users >= 5
    )
)
SELECT * EXCLUDE (settled) FROM passes WHERE settled
"""

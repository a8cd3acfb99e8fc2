"""DuckDB common table expressions (CTEs) shared by the jobs' reference queries.

The reference queries use the default settings. They define each job's expected output as simply
as possible, including full cross joins, and are meant for validating results on small inputs.
"""

CUTOFF = 1514764800
IS_VALID = """user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
    AND rating BETWEEN 0.5 AND 5"""
ERROR_METRICS = """sqrt(avg(pow(prediction - rating::DOUBLE, 2))) AS rmse,
    avg(abs(prediction - rating::DOUBLE)) AS mae"""

VALID_RATINGS = f"valid AS (SELECT * FROM ratings WHERE {IS_VALID})"

ACTIVE_USER_RATINGS = f"""{VALID_RATINGS},
active AS (SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)"""

EVENTS = f"events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID})"

MOVIE_GENRES = """genres AS (
    SELECT DISTINCT movie_id, lower(trim(piece, ' ')) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''
)"""

SCORES = """scores AS (
    SELECT user_id, movie_id,
        list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS score
    FROM user_factors u, movie_factors m
)"""


def time_split_sql(source: str) -> str:
    return f"""train AS (SELECT * FROM {source} WHERE rated_at < {CUTOFF}),
test AS (SELECT * FROM {source} WHERE rated_at >= {CUTOFF})"""


def latest(source: str, cte_name: str = "latest") -> str:
    return f"""{cte_name} AS (
    SELECT user_id, movie_id, rating, rated_at FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
)"""


def top_k_sql(source: str = "scores", k: int = 10) -> str:
    return f"""lists AS (
    SELECT user_id, movie_id, score,
        (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS place
    FROM {source} QUALIFY place <= {k}
)"""


def user_scores(users_table: str) -> str:
    """Build CTEs for ranking metrics of ``lists`` against ``test``, limited to ``users_table``."""
    return f"""gains AS (
    SELECT user_id, movie_id, max(rating)::DOUBLE AS gain,
        row_number() OVER (PARTITION BY user_id ORDER BY max(rating) DESC) AS ideal_place
    FROM test SEMI JOIN {users_table} USING (user_id) GROUP BY user_id, movie_id
),
user_sums AS (
    SELECT user_id,
        count(*) FILTER (gain >= 4) AS n_relevant,
        count(place) FILTER (gain >= 4) AS hits,
        coalesce(sum(gain / log2(place + 1)), 0) AS dcg,
        sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ideal_dcg
    FROM gains LEFT JOIN lists USING (user_id, movie_id) GROUP BY user_id
),
user_scores AS (
    SELECT user_id, n_relevant, hits,
        CASE WHEN n_relevant > 0 THEN hits / 10 END AS precision_at_k,
        hits / nullif(n_relevant, 0) AS recall_at_k,
        dcg, ideal_dcg, dcg / ideal_dcg AS ndcg_at_k
    FROM user_sums
),
ranking AS (
    SELECT count(precision_at_k) AS relevant_users,
        coalesce(avg(precision_at_k), 0) AS precision_at_k,
        coalesce(avg(recall_at_k), 0) AS recall_at_k,
        count(*) AS ndcg_users,
        coalesce(avg(ndcg_at_k), 0) AS ndcg_at_k
    FROM user_scores
)"""


ACTIVE_TIME_SPLIT = f"{ACTIVE_USER_RATINGS},\n{time_split_sql('active')}"

PREDICTIONS = f"""{VALID_RATINGS},
{time_split_sql('valid')},
predicted AS (
    SELECT test.*, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS prediction
    FROM test LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)"""

"""DuckDB reference queries for the exact serving jobs."""

from starmill.plans.inputs_sql import PREDICTIONS, SCORES, VALID_RATINGS, top_k_sql

SAVED_MODEL_PREDICTIONS = f"WITH {PREDICTIONS} SELECT * FROM predicted"

SAVED_MODEL_RECOMMENDATIONS = f"""
WITH {SCORES}, {top_k_sql()}
SELECT user_id, coalesce(
    list(struct_pack(movie_id, score) ORDER BY place) FILTER (place > 0), []) AS recommendations
FROM user_factors LEFT JOIN lists USING (user_id) GROUP BY user_id
"""

UNSEEN_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {SCORES},
unseen AS (
    SELECT * FROM scores SEMI JOIN movies USING (movie_id) ANTI JOIN valid USING (user_id, movie_id)
),
{top_k_sql('unseen')}
SELECT user_id, place, movie_id, score FROM lists
"""

USER_SUBSET_RECOMMENDATIONS = f"""
WITH {SCORES}, asked AS (SELECT * FROM scores SEMI JOIN rating_feed USING (user_id)),
{top_k_sql('asked', 5)}
SELECT user_id, place, movie_id, title, score FROM lists LEFT JOIN movies USING (movie_id)
"""

FACTOR_SIMILAR_MOVIES = """
WITH vectors AS (
    SELECT movie_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM movie_factors WHERE norm > 0
),
pairs AS NOT MATERIALIZED (
    SELECT a.movie_id, b.movie_id AS neighbor_id,
        list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
    FROM vectors a, vectors b WHERE a.movie_id <> b.movie_id
),
floors AS (SELECT movie_id, list_min(max(similarity, 10)) - 2e-9 AS lowest FROM pairs GROUP BY 1)
SELECT movie_id, (row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id))::INT AS place,
    neighbor_id, similarity
FROM pairs JOIN floors USING (movie_id) WHERE similarity >= lowest QUALIFY place <= 10
"""

"""DuckDB reference queries for the final results of the streaming inference jobs."""

from starmill.plans.inputs_sql import (
    ERROR_METRICS,
    EVENTS,
    SCORES,
    VALID_RATINGS,
    top_k_sql,
)

STREAM_MODEL_ERROR = f"""
WITH {EVENTS},
predicted AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, rating,
        list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS prediction
    FROM events LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)
SELECT received_day, count(prediction) AS n_scored, count(*) - count(prediction) AS n_cold,
    {ERROR_METRICS}, rmse < 0.85 AS meets_target
FROM predicted GROUP BY received_day
"""

STREAM_RECOMMENDATION_REFRESH = f"""
WITH {VALID_RATINGS}, {EVENTS}, {SCORES},
unseen AS (
    SELECT * FROM scores SEMI JOIN events USING (user_id)
    ANTI JOIN valid USING (user_id, movie_id) ANTI JOIN events seen USING (user_id, movie_id)
),
{top_k_sql('unseen')}
SELECT user_id,
    coalesce(list(movie_id ORDER BY place) FILTER (place > 0), []) AS movie_ids,
    coalesce(list(score ORDER BY place) FILTER (place > 0), []) AS scores
FROM (SELECT user_id FROM user_factors SEMI JOIN events USING (user_id))
LEFT JOIN lists USING (user_id) GROUP BY user_id
"""

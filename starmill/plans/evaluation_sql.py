"""DuckDB reference queries for the evaluation jobs."""

from starmill.plans.inputs_sql import (
    ERROR_METRICS,
    PREDICTIONS,
    SCORES,
    VALID_RATINGS,
    top_k_sql,
    user_scores,
)

_EVALUATION_CTES = (
    f"{PREDICTIONS}, {SCORES}, {top_k_sql()}, {user_scores('user_factors')}"
)

SAVED_MODEL_EVALUATION = f"""
WITH {_EVALUATION_CTES}
SELECT * FROM (SELECT count(prediction) AS scored_rows, {ERROR_METRICS} FROM predicted), ranking
"""

USER_RANKING_METRICS = f"WITH {_EVALUATION_CTES} SELECT * FROM user_scores"

PREDICTION_CLIPPING_REPORT = f"""
WITH {PREDICTIONS}
SELECT count(*) AS scored_rows, count(*) FILTER (prediction < 0.5) AS n_below,
    count(*) FILTER (prediction > 5) AS n_above,
    min(prediction) AS min_prediction, max(prediction) AS max_prediction, {ERROR_METRICS},
    sqrt(avg(miss * miss)) AS clipped_rmse, avg(abs(miss)) AS clipped_mae
FROM (SELECT *, least(greatest(prediction, 0.5), 5) - rating AS miss FROM predicted)
WHERE prediction IS NOT NULL
"""

COLD_START_FALLBACK_ERROR = f"""
WITH {PREDICTIONS},
warm AS (SELECT rating, prediction FROM predicted WHERE prediction IS NOT NULL),
cold AS (
    SELECT rating, (SELECT avg(rating) FROM train) AS prediction
    FROM predicted WHERE predicted.prediction IS NULL
),
policies AS (
    SELECT 'drop' AS policy, count(*) AS n_rows, count(prediction) AS n, {ERROR_METRICS} FROM warm
    UNION ALL SELECT 'cold_only', count(*), count(prediction), {ERROR_METRICS} FROM cold
    UNION ALL SELECT 'mean_fallback', count(*), count(prediction), {ERROR_METRICS}
    FROM (SELECT * FROM warm UNION ALL SELECT * FROM cold)
)
SELECT policy, n_rows, CASE WHEN n = n_rows THEN rmse END AS rmse,
    CASE WHEN n = n_rows THEN mae END AS mae
FROM policies
"""

ERROR_BY_ACTIVITY = f"""
WITH {PREDICTIONS},
by_user AS (SELECT user_id, length(count(*)::TEXT) AS user_digits FROM train GROUP BY 1),
by_movie AS (SELECT movie_id, length(count(*)::TEXT) AS movie_digits FROM train GROUP BY 1)
SELECT coalesce(user_digits, 0)::INT AS user_band, coalesce(movie_digits, 0)::INT AS movie_band,
    count(*) AS n_rows, avg(rating) AS avg_rating, avg(prediction) AS avg_prediction, {ERROR_METRICS},
    count(*) FILTER (prediction < 0.5 OR prediction > 5) AS n_off_scale
FROM predicted LEFT JOIN by_user USING (user_id) LEFT JOIN by_movie USING (movie_id)
WHERE prediction IS NOT NULL GROUP BY 1, 2
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {VALID_RATINGS}, {SCORES}, {top_k_sql()},
listed AS (
    SELECT movie_id, count(place) AS n_lists, avg(place) AS avg_place
    FROM movie_factors LEFT JOIN lists USING (movie_id) GROUP BY movie_id
),
rated AS (
    SELECT movie_id, count(rating) AS num_ratings
    FROM movie_factors LEFT JOIN valid USING (movie_id) GROUP BY movie_id
)
SELECT movie_id, n_lists, avg_place, n_lists / nullif(sum(n_lists) OVER (), 0) AS list_share,
    num_ratings, num_ratings / nullif(sum(num_ratings) OVER (), 0) AS rating_share
FROM listed JOIN rated USING (movie_id)
"""

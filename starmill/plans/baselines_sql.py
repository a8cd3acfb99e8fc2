"""DuckDB reference queries for the baseline model jobs."""

from starmill.plans.inputs_sql import (
    ACTIVE_TIME_SPLIT,
    CUTOFF,
    ERROR_METRICS,
    MOVIE_GENRES,
    VALID_RATINGS,
    top_k_sql,
    user_scores,
)

_POPULARITY_RECOMMENDATION_CTES = f"""{ACTIVE_TIME_SPLIT},
chart AS (SELECT movie_id, count(*) AS score FROM train GROUP BY movie_id),
unseen AS (
    SELECT * FROM (SELECT * FROM (SELECT DISTINCT user_id FROM train), chart)
    ANTI JOIN train USING (user_id, movie_id)
),
{top_k_sql('unseen')}"""

_GENRE_SETS = f"{MOVIE_GENRES}, sets AS (SELECT movie_id, list(genre) AS names FROM genres GROUP BY 1)"
_JACCARD = (
    "len(list_intersect(a.names, b.names)) / len(list_distinct(a.names || b.names))"
)

NAIVE_BASELINE = f"""
WITH {ACTIVE_TIME_SPLIT}
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows,
    (SELECT avg(rating) FROM train) AS global_mean, {ERROR_METRICS}
FROM (SELECT rating, (SELECT avg(rating) FROM train) AS prediction FROM test)
"""

BIAS_BASELINE_PREDICTIONS = f"""
WITH {ACTIVE_TIME_SPLIT},
centred AS (SELECT *, rating - avg(rating) OVER () AS surplus FROM train),
by_movie AS (SELECT movie_id, sum(surplus) / (25 + count(*)) AS lift FROM centred GROUP BY 1),
by_user AS (
    SELECT user_id, sum(surplus - lift) / (10 + count(*)) AS lean
    FROM centred JOIN by_movie USING (movie_id) GROUP BY 1
),
estimated AS (
    SELECT test.*,
        (SELECT avg(rating) FROM train) + coalesce(lift, 0) + coalesce(lean, 0) AS estimate
    FROM test LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id)
)
SELECT * EXCLUDE (estimate),
    CASE WHEN estimate < 0.5 THEN 0.5 WHEN estimate > 5 THEN 5 ELSE estimate END AS prediction
FROM estimated
"""

POPULARITY_RECOMMENDATIONS = f"""
WITH {_POPULARITY_RECOMMENDATION_CTES} SELECT user_id, place, movie_id, score AS num_ratings FROM lists
"""

POPULARITY_RANKING_METRICS = f"WITH {_POPULARITY_RECOMMENDATION_CTES}, {user_scores('train')} SELECT * FROM ranking"

DECAYED_POPULARITY = f"""
WITH {VALID_RATINGS}
SELECT movie_id, count(*) AS num_ratings,
    sum(pow(0.5, (1577836800 - rated_at::DOUBLE) / 31536000)) AS decayed_count,
    row_number() OVER (ORDER BY num_ratings DESC, movie_id) AS plain_place,
    row_number() OVER (ORDER BY round(decayed_count, 6) DESC, movie_id) AS decayed_place
FROM valid WHERE rated_at <= 1577836800 GROUP BY movie_id
"""

GENRE_SIMILAR_MOVIES = f"""
WITH {VALID_RATINGS}, {MOVIE_GENRES},
counts AS (SELECT movie_id, count(*) AS n FROM valid WHERE rated_at < {CUTOFF} GROUP BY 1),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM genres LEFT JOIN counts USING (movie_id)
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, b.n,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (genre) WHERE a.n IS NULL AND b.n IS NOT NULL
    GROUP BY a.movie_id, b.movie_id, b.n, a.size, b.size
)
SELECT movie_id, (row_number() OVER (
        PARTITION BY movie_id ORDER BY jaccard DESC, n DESC, similar_id))::INT AS place,
    similar_id, jaccard
FROM pairs QUALIFY place <= 10
"""

GENRE_FALLBACK_PREDICTIONS = f"""
WITH {ACTIVE_TIME_SPLIT}, {_GENRE_SETS},
cold AS (SELECT * FROM test ANTI JOIN train USING (movie_id)),
estimates AS (
    SELECT user_id, asked.movie_id,
        sum({_JACCARD} * train.rating) / nullif(sum({_JACCARD}), 0) AS estimate
    FROM (SELECT DISTINCT user_id, movie_id FROM cold) asked JOIN train USING (user_id)
    JOIN sets a ON a.movie_id = asked.movie_id JOIN sets b ON b.movie_id = train.movie_id
    GROUP BY 1, 2
)
SELECT cold.*, coalesce(estimate, (SELECT avg(rating) FROM train)) AS prediction,
    CASE WHEN estimate IS NULL THEN 'global_mean' ELSE 'genre' END AS basis
FROM cold LEFT JOIN estimates USING (user_id, movie_id)
"""

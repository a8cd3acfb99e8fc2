"""DuckDB reference queries for the final results of the streaming statistics jobs."""

from starmill.plans.inputs_sql import EVENTS, VALID_RATINGS, latest

_DAY_START = "rated_at - (rated_at % 86400 + 86400) % 86400"

STREAM_DAILY_DISTRIBUTION = f"""
WITH {EVENTS}
SELECT {_DAY_START} AS day_start, rating, count(*) AS n_ratings,
    count(*) FILTER (epoch_us(received_at) > (rated_at::HUGEINT + 86400) * 1000000) AS n_late
FROM events GROUP BY 1, 2
"""

STREAM_TRENDING_MOVIES = f"""
WITH {EVENTS},
periods AS (SELECT *, {_DAY_START} - 86400 * unnest(range(7)) AS period_start FROM events)
SELECT period_start,
    (row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, movie_id))::INT AS place,
    movie_id, title, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM periods JOIN movies USING (movie_id) GROUP BY period_start, movie_id, title
QUALIFY place <= 10
"""

STREAM_MOVIE_STATS = f"""
WITH {VALID_RATINGS}, {EVENTS}, {latest('valid', 'stored')},
everything AS (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM events),
{latest('everything', 'merged')}
SELECT movie_id, count(*) AS num_users, avg(merged.rating) AS avg_rating,
    count(*) FILTER (stored.rating IS NULL) AS new_users
FROM merged LEFT JOIN stored USING (user_id, movie_id) GROUP BY movie_id
"""

STREAM_COLD_START_EXITS = f"""
WITH {VALID_RATINGS}, {EVENTS},
history AS (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id)
SELECT user_id, coalesce(n, 0) AS n_before,
    n_before + count(*) OVER (PARTITION BY user_id) AS n_after, event_id, rated_at
FROM events LEFT JOIN history USING (user_id)
QUALIFY n_before + row_number() OVER (PARTITION BY user_id ORDER BY received_at, event_id) = 20
"""

"""DuckDB reference queries for the exact profiling jobs."""

from starmill.plans.inputs_sql import MOVIE_GENRES, VALID_RATINGS, latest

DATASET_STATS = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, (SELECT count(*) FROM movies) AS n_titles,
    min(stars) AS min_rating, max(stars) AS max_rating, avg(stars) AS avg_rating
FROM (SELECT *, CASE WHEN NOT isnan(rating) THEN rating::DOUBLE END AS stars FROM ratings)
"""

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS n_ratings FROM ratings WHERE NOT isnan(rating)
GROUP BY rating ORDER BY rating
"""

USER_ACTIVITY = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS avg_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid GROUP BY user_id
"""

USER_ACTIVITY_SUMMARY = """
SELECT min(n) AS min_ratings_per_user, max(n) AS max_ratings_per_user,
    floor(median(n))::BIGINT AS median_ratings_per_user, avg(n) AS mean_ratings_per_user
FROM (SELECT count(rating) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
"""

MOVIE_RATING_STATS = f"""
WITH {VALID_RATINGS}
SELECT movie_id, title, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
    avg(rating) AS avg_rating
FROM valid JOIN movies USING (movie_id) GROUP BY movie_id, title
"""

MOST_RATED_MOVIES = f"""
SELECT (row_number() OVER (ORDER BY num_ratings DESC, movie_id))::INT AS place,
    movie_id, title, num_ratings, avg_rating
FROM ({MOVIE_RATING_STATS}) WHERE num_ratings >= 50 QUALIFY place <= 10
"""

RATINGS_WITH_MOVIES = "SELECT * FROM ratings JOIN movies USING (movie_id)"

RELEASE_DECADE_BIAS = rf"""
WITH {VALID_RATINGS},
dated AS (
    SELECT movie_id, TRY_CAST(regexp_extract(title, '\(([0-9]{{4}})\) *\z', 1) AS INT) AS released
    FROM movies
)
SELECT coalesce(released // 10 * 10, -1) AS decade, count(DISTINCT movie_id) AS n_titles,
    count(DISTINCT valid.movie_id) AS n_rated_titles, count(rating) AS n_ratings,
    avg(rating) AS avg_rating, n_ratings / n_titles AS ratings_per_title,
    n_ratings / nullif(sum(n_ratings) OVER (), 0) AS rating_share
FROM dated LEFT JOIN valid USING (movie_id) GROUP BY 1
"""

GENRE_RATING_PROFILE = f"""
WITH {VALID_RATINGS}, {MOVIE_GENRES}
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
    avg((rating >= 4)::INT) AS relevant_share
FROM valid JOIN genres USING (movie_id) GROUP BY genre
"""

MOVIE_TOP_TAGS = rf"""
WITH {VALID_RATINGS}, {latest('valid')},
given AS (
    SELECT DISTINCT user_id, movie_id, lower(trim(tag, e' \t\r\n')) AS tag FROM movie_tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)
SELECT movie_id,
    (row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, tag))::INT AS place,
    tag, count(*) AS n_users, avg(rating) AS avg_tagger_rating
FROM given LEFT JOIN latest USING (user_id, movie_id) WHERE tag <> ''
GROUP BY movie_id, tag QUALIFY place <= 5
"""

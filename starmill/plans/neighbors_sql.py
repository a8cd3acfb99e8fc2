"""DuckDB reference queries for the exact nearest-neighbor jobs."""

from starmill.plans.inputs_sql import (
    ACTIVE_USER_RATINGS,
    VALID_RATINGS,
    time_split_sql,
    latest,
)


def _links(source: str) -> str:
    """Build CTEs for the cosine similarity of co-rated movies and each movie's top 20 neighbors.

    Each movie pair appears in both directions.
    """
    return f"""cells AS (
    SELECT user_id, movie_id, rating::DOUBLE AS stars,
        sqrt(sum(stars * stars) OVER (PARTITION BY movie_id)) AS norm
    FROM {source}
),
links AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
        sum(a.stars * b.stars) / (min(a.norm) * min(b.norm)) AS similarity
    FROM cells a JOIN cells b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2
),
neighbors AS (
    SELECT movie_id, (row_number() OVER (
            PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id))::INT AS place,
        neighbor_id, similarity
    FROM links QUALIFY place <= 20
)"""


MOVIE_SIMILARITY_MATRIX = f"""
WITH {VALID_RATINGS}, {latest('valid')}, {_links('latest')}
SELECT movie_id AS movie_a, neighbor_id AS movie_b, n_common, similarity
FROM links WHERE movie_id < neighbor_id
"""

MOVIE_NEIGHBORS = f"WITH {VALID_RATINGS}, {latest('valid')}, {_links('latest')} SELECT * FROM neighbors"

KNN_PREDICTIONS = f"""
WITH {ACTIVE_USER_RATINGS}, {latest('active')}, {time_split_sql('latest')}, {_links('train')},
asked AS (
    SELECT user_id, movie_id, rating FROM test
    WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
),
nearest AS (
    SELECT user_id, asked.movie_id, similarity, stars
    FROM asked JOIN cells USING (user_id)
    JOIN links ON links.movie_id = asked.movie_id AND neighbor_id = cells.movie_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id, asked.movie_id ORDER BY round(similarity, 9) DESC, neighbor_id) <= 20
)
SELECT user_id, movie_id, rating, count(stars)::INT AS n_neighbors,
    coalesce(sum(similarity * stars) / sum(similarity), 3.5) AS prediction
FROM asked LEFT JOIN nearest USING (user_id, movie_id) GROUP BY user_id, movie_id, rating
"""

KNN_RECOMMENDATIONS = f"""
WITH {ACTIVE_USER_RATINGS}, {latest('active')}, {_links('latest')},
contributions AS (
    SELECT user_id, neighbor_id AS movie_id, cells.movie_id AS source_id, similarity * stars AS part
    FROM cells JOIN neighbors USING (movie_id)
),
candidates AS (
    SELECT user_id, movie_id, sum(part) AS score,
        first(source_id ORDER BY round(part, 9) DESC, source_id) AS because_movie_id
    FROM contributions ANTI JOIN cells USING (user_id, movie_id) GROUP BY user_id, movie_id
)
SELECT user_id, (row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS place,
    movie_id, score, because_movie_id
FROM candidates QUALIFY place <= 10
"""

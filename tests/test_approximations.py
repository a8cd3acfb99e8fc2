"""Validate approximate jobs against exact results."""

from collections import defaultdict

import numpy as np
import pytest
from starmill.plans import profiling, serving
from starmill.plans.inputs_sql import VALID_RATINGS
from tests.brute_force import vectors_from_rows
from tests.support import sql_rows


def group_recommendations_by(key_column, df):
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.place):
        groups[row[key_column]].append(row)
    assert all(
        [row.place for row in rows] == [*range(1, len(rows) + 1)]
        for rows in groups.values()
    )
    return groups


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_approx_audience_counts_are_within_tolerance(spark, request, tables):
    base = request.getfixturevalue(tables)
    expected = sql_rows(
        base,
        f"""WITH {VALID_RATINGS}
        SELECT if(grouping(movie_id), 'all', 'movie') AS scope, coalesce(movie_id, 0) AS id,
            count(*) AS n, count(DISTINCT user_id) AS users
        FROM valid GROUP BY ROLLUP (movie_id) ORDER BY scope, id""",
    )
    actual = sorted(profiling.approx_audience_counts(spark, base).collect())
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:3] == (expected_row["scope"], expected_row["id"], expected_row["n"])
        assert abs(row.approx_users - expected_row["users"]) <= max(
            2, 0.05 * expected_row["users"]
        )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_activity_quantiles_have_rank_error_within_one_percent(
    spark, request, tables
):
    base = request.getfixturevalue(tables)
    actual = profiling.approx_activity_quantiles(spark, base).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 12
    for entity, percentile, n_ids, estimate in actual:
        count_rows = sql_rows(
            base,
            f"WITH {VALID_RATINGS} SELECT count(*) AS n FROM valid GROUP BY {entity}_id",
        )
        counts = np.array([row["n"] for row in count_rows])
        assert n_ids == len(counts) and estimate in counts
        assert 100 * np.mean(counts < estimate) <= percentile + 1
        assert 100 * np.mean(counts <= estimate) >= percentile - 1


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_recommendations_meet_recall_and_score_targets(spark, request, tables):
    base = request.getfixturevalue(tables)
    users = vectors_from_rows(sql_rows(base, "FROM user_factors"), "user_id")
    movies = vectors_from_rows(sql_rows(base, "FROM movie_factors"), "movie_id")
    movie_matrix = np.array([*movies.values()])
    recs_by_user = group_recommendations_by(
        "user_id", serving.approx_recommendations(spark, base)
    )
    hits = 0
    assert set(recs_by_user) == set(users)
    for user, rows in recs_by_user.items():
        top_scores, scores = np.sort(movie_matrix @ users[user])[-10:], [
            row.score for row in rows
        ]
        assert len({row.movie_id for row in rows}) == 10
        assert rows == sorted(rows, key=lambda row: (-row.score, row.movie_id))
        assert scores == pytest.approx(
            [movies[row.movie_id] @ users[user] for row in rows]
        )
        assert sum(scores) >= 0.9 * top_scores.sum()
        hits += sum(score >= top_scores[0] - 1e-6 for score in scores)
    assert hits >= 0.95 * 10 * len(users)

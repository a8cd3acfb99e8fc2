"""Compare executor-side kernels with dense brute-force results on generated inputs with many ties."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.kernels import least_squares, search
from starmill.kernels.arrays import matrix_to_list_array
from tests.brute_force import coordinate_descent

random_generators = st.integers(0, 2**32).map(np.random.default_rng)
deterministic_settings = settings(
    deadline=None, max_examples=30, derandomize=True, database=None
)


def find_top_matches(users, movies, search_params, exclusion_mask=None):
    ids = np.arange(len(users))
    queries = pa.table({"id": ids, "features": matrix_to_list_array(users)})
    user, movie = np.nonzero(
        np.zeros((0, 0)) if exclusion_mask is None else exclusion_mask
    )
    exclusions = pa.table({"id": user, "barred_id": movie})
    (result,) = search.highest_products(
        pa.concat_tables([queries, exclusions], promote_options="default"),
        pa.table(
            {
                "movie_id": np.arange(len(movies)),
                "features": matrix_to_list_array(movies),
            }
        ),
        users.shape[1],
        search_params,
    )
    return result["matches"].to_pylist()


@deterministic_settings
@given(
    random_generators,
    st.integers(0, 1500),
    st.integers(1, 12),
    st.sampled_from([0, 0.5, 0.999]),
)
def test_exact_search_matches_brute_force_top_k(rng, n_movies, k, excluded_fraction):
    users, movies = (rng.integers(-1, 4, (n, 3)).astype(float) for n in (40, n_movies))
    exclusion_mask = rng.random((len(users), n_movies)) < excluded_fraction
    actual = find_top_matches(users, movies, search.SearchParams(k), exclusion_mask)
    for scores, excluded, matches in zip(
        users @ movies.T, exclusion_mask, actual, strict=True
    ):
        top_k = [
            movie for movie in np.argsort(-scores, kind="stable") if not excluded[movie]
        ][:k]
        assert matches == [
            {"movie_id": movie, "score": scores[movie]} for movie in top_k
        ]


@deterministic_settings
@given(random_generators, st.sampled_from([0.01, 0.3, 5.0]))
def test_approx_search_meets_recall_and_score_targets(rng, spread):
    users, movies = (1 + spread * rng.random((n, 4)) for n in (60, 3000))
    actual = find_top_matches(
        users, movies, search.SearchParams(10, hit_share=0.6, score_share=0.9)
    )
    scores = np.array([[match["score"] for match in matches] for matches in actual])
    top_scores = np.sort(users @ movies.T)[:, -10:]
    assert np.mean(scores >= top_scores[:, :1] - 1e-9) >= 0.6
    assert (scores.sum(axis=1) >= 0.9 * top_scores.sum(axis=1)).all()


@deterministic_settings
@given(random_generators, st.integers(1, 12))
def test_nonnegative_solver_matches_coordinate_descent(rng, rank):
    factors = rng.normal(size=(20, 5, rank))
    systems = factors.transpose(0, 2, 1) @ factors / 5 + 0.1 * np.eye(rank)
    targets = rng.normal(size=(20, rank)) * rng.integers(2, size=(20, rank))
    actual = least_squares.solve_nonnegative(systems, targets)
    assert actual == pytest.approx(coordinate_descent(systems, targets), abs=1e-8)


@pytest.mark.parametrize("rank", [1, 10, 30])
def test_batched_solve_matches_individual_solves(rank):
    rng = np.random.default_rng(rank)
    factors = rng.normal(size=(300, 5, rank))
    targets = rng.normal(size=(300, rank))
    systems = factors.transpose(0, 2, 1) @ factors / 5 + 0.1 * np.eye(rank)
    individual = [
        least_squares.solve_nonnegative(systems[[i]], targets[[i]]) for i in range(300)
    ]
    batched = least_squares.solve_nonnegative(systems, targets)
    assert batched == pytest.approx(np.vstack(individual), abs=1e-10)


def test_packed_histories_are_compact_and_yield_least_squares_factors():
    rng = np.random.default_rng(0)
    ratings = rng.integers(1, 11, (400, 50)) / 2
    weights = 1.0 + (rng.random((400, 50)) < 0.05)
    user, movie = np.divmod(rng.permutation(ratings.size), 50)
    values = {
        "rating": ratings,
        "weight": weights,
        "n_ratings": weights,
        "scatter": 0 * ratings,
    }
    pairs = {"user_id": user, "movie_id": movie} | {
        k: v[user, movie] for k, v in values.items()
    }
    (packed_batch,) = map(
        pa.record_batch, least_squares.pack_histories([pa.record_batch(pairs)])
    )
    assert packed_batch.nbytes < 5 * ratings.size

    factors = rng.normal(size=(50, 4))
    problem = least_squares.LeastSquaresProblem(4, 0.1, False)
    movies = pa.table(
        {"movie_id": np.arange(50), "features": matrix_to_list_array(factors)}
    )
    fitted = pa.concat_tables(
        map(pa.table, least_squares.fit_users([packed_batch], movies, problem))
    )
    expected = [
        np.linalg.solve(
            factors.T * w @ factors + 0.1 * w.sum() * np.eye(4), factors.T @ (w * r)
        )
        for r, w in zip(ratings, weights, strict=True)
    ]
    np.testing.assert_allclose(
        fitted.sort_by("id")["features"].to_pylist(), expected, atol=1e-10
    )


def make_skewed_ratings(rng, n_rows: int, weighted: bool) -> pa.Table:
    """Generate ratings for 30 users and 20 movies, with skew on both keys."""
    user, movie = (
        (count * rng.random(n_rows) ** 3).astype(np.int64) for count in (30, 20)
    )
    columns = {
        "user_id": user,
        "movie_id": movie,
        "rating": rng.integers(1, 11, n_rows) / 2,
    }
    weights = rng.random(n_rows) * (movie != 3)
    return pa.table(columns | {"weight": weights} if weighted else columns)


def pack_rating_batches(ratings: pa.Table, held_rows: int) -> list[pa.RecordBatch]:
    return [
        *map(
            pa.record_batch,
            least_squares.packed_ratings(ratings.to_batches(250), held_rows),
        )
    ]


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize(
    "held_rows", [100, 10_000], ids=["repeats merged", "repeats kept"]
)
def test_als_iteration_counts_duplicate_user_movie_pairs(weighted, held_rows):
    rng = np.random.default_rng(0)
    ratings = make_skewed_ratings(rng, 3000, weighted)
    initial_factors = rng.normal(size=(20, 4))
    user, movie, rating, *weights = (column.to_numpy() for column in ratings.columns)
    weights = weights[0] if weighted else np.ones(len(rating))

    def solve_ridge(mask, fixed_factors):
        w = weights * mask
        system = fixed_factors.T * w @ fixed_factors + 0.1 * w.sum() * np.eye(4)
        return np.linalg.lstsq(system, fixed_factors.T @ (w * rating), rcond=None)[0]

    user_factors = np.array(
        [solve_ridge(user == u, initial_factors[movie]) for u in range(30)]
    )
    expected = np.array(
        [solve_ridge(movie == m, user_factors[user]) for m in range(20)]
    )
    errors = (
        weights * (rating - (user_factors[user] * expected[movie]).sum(axis=1)) ** 2
    )

    movies = pa.table(
        {"movie_id": np.arange(20), "features": matrix_to_list_array(initial_factors)}
    )
    problem = least_squares.LeastSquaresProblem(4, 0.1, False)
    results = least_squares.movie_moments(
        pack_rating_batches(ratings, held_rows), movies, problem, True
    )
    fitted = pa.concat_tables(map(pa.table, results)).sort_by("id").to_pydict()
    np.testing.assert_allclose(fitted["features"], expected, atol=1e-10)
    np.testing.assert_allclose(
        fitted["squared_error"], np.bincount(movie, errors), atol=1e-8
    )
    assert fitted["n_ratings"] == np.bincount(movie).tolist()


def test_packed_batch_size_does_not_grow_with_duplicate_pairs():
    (packed_batch,) = pack_rating_batches(
        make_skewed_ratings(np.random.default_rng(0), 200_000, False), held_rows=1000
    )
    assert packed_batch.nbytes < 30_000


def test_als_iteration_does_not_sort_ratings_again(monkeypatch):
    rng = np.random.default_rng(0)
    sort_sizes = []
    original_argsort = np.argsort
    user, movie = np.divmod(rng.permutation(20_000), 50)
    values = dict.fromkeys(least_squares.VALUES, np.ones(len(user)))
    pairs = pa.record_batch({"user_id": user, "movie_id": movie} | values)
    packed_batches = [*map(pa.record_batch, least_squares.pack_histories([pairs]))]

    def argsort_spy(keys, **kwargs):
        sort_sizes.append(len(keys))
        return original_argsort(keys, **kwargs)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    movies = pa.table(
        {
            "movie_id": np.arange(50),
            "features": matrix_to_list_array(rng.random((50, 4))),
        }
    )
    problem = least_squares.LeastSquaresProblem(4, 0.1, True)
    (fitted,) = least_squares.movie_moments(
        packed_batches, movies, problem, is_final=True
    )
    assert len(fitted["id"]) == 50 and sum(sort_sizes) < 1000


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize(
    "pooled", [1, 2000, 10**6], ids=["no pools", "some pools", "one pool"]
)
def test_blocked_als_matches_exact_solution_at_high_rank(monkeypatch, weighted, pooled):
    rng = np.random.default_rng(0)
    ratings, initial_factors = make_skewed_ratings(rng, 1500, weighted), rng.normal(
        size=(20, 50)
    )
    user, movie, rating, *weights = (column.to_numpy() for column in ratings.columns)
    weights = weights[0] * (user != 7) if weighted else np.ones(len(rating))
    ratings = ratings.set_column(3, "weight", [weights]) if weighted else ratings
    assert np.bincount(user).min() < 50 < np.bincount(user).max()

    def solve_ridge(mask, fixed_factors):
        w = weights * mask
        system = fixed_factors.T * w @ fixed_factors + 0.1 * w.sum() * np.eye(50)
        return np.linalg.lstsq(system, fixed_factors.T @ (w * rating), rcond=None)[0]

    user_factors = np.array(
        [solve_ridge(user == u, initial_factors[movie]) for u in range(30)]
    )
    expected = np.array(
        [solve_ridge(movie == m, user_factors[user]) for m in range(20)]
    )
    errors = (
        weights * (rating - (user_factors[user] * expected[movie]).sum(axis=1)) ** 2
    )

    monkeypatch.setattr(least_squares, "_NUMBERS_POOLED", pooled)
    movies = pa.table(
        {"movie_id": np.arange(20), "features": matrix_to_list_array(initial_factors)}
    )
    kernel_args = movies, least_squares.LeastSquaresProblem(50, 0.1, False), 2
    packed_batches = [
        batch
        for k in range(5)
        for batch in pack_rating_batches(ratings.filter(user % 5 == k), 10_000)
    ]
    partials = [
        *map(
            pa.record_batch, least_squares.shares_by_block(packed_batches, *kernel_args)
        )
    ]
    blocks = (
        [p for p in partials if p["block"][0].as_py() == block_id]
        for block_id in range(2)
    )
    results = (
        result
        for block in blocks
        for result in least_squares.block_moments(block, *kernel_args, True)
    )
    fitted = pa.concat_tables(map(pa.table, results)).sort_by("id").to_pydict()
    np.testing.assert_allclose(fitted["features"], expected, atol=1e-10)
    np.testing.assert_allclose(
        fitted["squared_error"], np.bincount(movie, errors), atol=1e-8
    )
    assert fitted["n_ratings"] == np.bincount(movie).tolist()

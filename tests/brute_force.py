"""Single-machine reference implementations of the distributed least-squares fits."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

REG = 0.1
OPPOSITE_SIDE = {"user": "movie", "movie": "user"}
Vectors = dict[int, np.ndarray]


def vectors_from_rows(rows: list, key: str) -> Vectors:
    return {row[key]: np.array(row["features"], float) for row in rows}


def model_from_rows(rows: list) -> dict[str, Vectors]:
    return {
        side: vectors_from_rows([r for r in rows if r["side"] == side], "id")
        for side in OPPOSITE_SIDE
    }


def coordinate_descent(gram_matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimise each ``x^T A x / 2 - b^T x`` subject to ``x >= 0`` by coordinate descent."""
    x = np.zeros_like(rhs)
    while True:
        x_prev = x.copy()
        for i in range(rhs.shape[1]):
            step = (rhs[:, i] - (gram_matrices[:, i] * x).sum(axis=1)) / gram_matrices[
                :, i, i
            ]
            x[:, i] = np.maximum(x[:, i] + step, 0)
        if np.abs(x - x_prev).max() < 1e-12:
            return x


def refit(ratings: list[dict], side: str, fixed_factors: Vectors) -> Vectors:
    """Solve for one side's optimal non-negative factors. A missing ``weight`` defaults to 1."""
    gram_matrices = defaultdict(float)
    rhs = defaultdict(float)
    for row in ratings:
        if (v := fixed_factors.get(row[f"{OPPOSITE_SIDE[side]}_id"])) is not None:
            entity_id = row[f"{side}_id"]
            weight = row.get("weight", 1.0)
            gram_matrices[entity_id] += weight * (np.outer(v, v) + REG * np.eye(len(v)))
            rhs[entity_id] += weight * row["rating"] * v
    solutions = coordinate_descent(
        np.array([*gram_matrices.values()]), np.array([*rhs.values()])
    )
    return dict(zip(gram_matrices, solutions, strict=True))


def objective_and_rmse(
    ratings: list[dict], user: Vectors, movie: Vectors
) -> tuple[float, float]:
    u = np.array([user[row["user_id"]] for row in ratings])
    v = np.array([movie[row["movie_id"]] for row in ratings])
    weight = np.array([row.get("weight", 1.0) for row in ratings])
    squared_errors = (
        np.array([row["rating"] for row in ratings]) - (u * v).sum(axis=1)
    ) ** 2
    penalty = REG * (u * u + v * v).sum(axis=1)
    return weight @ (squared_errors + penalty), np.sqrt(
        weight @ squared_errors / weight.sum()
    )


def min_refit_improvement(ratings: list[dict], model: dict[str, Vectors]) -> float:
    """Refit each side separately and return the smaller relative decrease in the objective."""
    refitted_models = (
        model | {side: refit(ratings, side, model[OPPOSITE_SIDE[side]])}
        for side in OPPOSITE_SIDE
    )
    max_objective = max(
        objective_and_rmse(ratings, **refitted)[0] for refitted in refitted_models
    )
    return 1 - max_objective / objective_and_rmse(ratings, **model)[0]

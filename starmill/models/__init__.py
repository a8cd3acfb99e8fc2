"""Recommenders and rating predictors: factor models, movie neighbours and simple baselines."""

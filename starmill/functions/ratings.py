"""Column expressions for rating rows: ``user_id``, ``movie_id``, ``rating``, ``rated_at``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.config import Decay, to_epoch_seconds
from starmill.functions.numbers import SECONDS_PER_DAY

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
PAIR_KEYS = ["user_id", "movie_id"]

# Inclusive bounds of the rating scale, in stars.
MIN_RATING, MAX_RATING = 0.5, 5.0

# The deterministic split assigns a pair to bucket (user * 7919 + movie * 104729 + 42) mod 1000.
USER_FACTOR = 7919
MOVIE_FACTOR = 104729
BUCKET_OFFSET = 42
BUCKETS = 1000


def is_in_rating_range(rating: Column) -> Column:
    """Check that a rating is in range. False for NaN, which Spark orders above every number."""
    return rating.between(MIN_RATING, MAX_RATING)


def is_valid_rating() -> Column:
    """Check that no field is null and the rating is in range."""
    has_ids = F.isnotnull("user_id") & F.isnotnull("movie_id")
    return has_ids & F.isnotnull("rated_at") & is_in_rating_range(F.col("rating"))


def rejection_reason() -> Column:
    """Return the first validation rule that a row fails, or null for a valid row."""
    return (
        F.when(F.isnull("user_id"), "missing_user")
        .when(F.isnull("movie_id"), "missing_movie")
        .when(F.isnull("rating"), "missing_rating")
        .when(F.isnull("rated_at"), "missing_time")
        .when(~is_in_rating_range(F.col("rating")), "off_scale")
    )


def clip_to_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating range, preserving nulls."""
    lower_clipped = F.when(prediction < MIN_RATING, MIN_RATING)
    return lower_clipped.when(prediction > MAX_RATING, MAX_RATING).otherwise(prediction)


def rating_version() -> Column:
    """Return the sort key for a user-movie pair's latest rating; the higher rating breaks ties."""
    return F.struct("rated_at", "rating")


def pair_bucket() -> Column:
    """Return the user-movie pair's bucket (0-999), taking ids mod 1000 first to avoid overflow."""
    user, movie = (F.pmod(F.col(name), F.lit(BUCKETS)) for name in PAIR_KEYS)
    return F.pmod(
        user * USER_FACTOR + movie * MOVIE_FACTOR + BUCKET_OFFSET, F.lit(BUCKETS)
    )


def decay_weight(decay: Decay) -> Column:
    """Return a time decay weight that halves every half-life; 1 if rated after ``decay.as_of``."""
    age = F.lit(float(to_epoch_seconds(decay.as_of))) - F.col("rated_at").cast("double")
    return F.pow(
        F.lit(0.5),
        F.greatest(age, F.lit(0.0)) / (decay.half_life_days * SECONDS_PER_DAY),
    )

"""Numeric expressions that are independent of session time zone, partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000
_MAX_UNROLLED_TERMS = 20


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("long")


def utc_date(timestamp: Column) -> Column:
    epoch_day = floor_div(
        F.unix_micros(timestamp), SECONDS_PER_DAY * _MICROS_PER_SECOND
    )
    return F.date_from_unix_date(epoch_day.cast("int"))


def ceil_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    return -floor_div(-F.unix_micros(timestamp), _MICROS_PER_SECOND)


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key on which values tie if they are equal when rounded to ``decimals``."""
    return F.floor(value * 10.0**decimals + 0.5)


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def hash_bucket(column: Column | str, n_buckets: int, salt: str = "") -> Column:
    """Hash values uniformly into ``n_buckets``; different salts give independent assignments."""
    return F.pmod(F.xxhash64(F.lit(salt), column), F.lit(n_buckets)).cast("int")


def explode_range(count: int) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def dot(left: str, right: str, length: int = 0) -> Column:
    """Compute the double-precision dot product of two array columns, summed in index order.

    For a known, small ``length`` the sum is unrolled so that it stays in whole-stage codegen.
    """
    if not 0 < length <= _MAX_UNROLLED_TERMS:
        terms = f"zip_with({left}, {right}, (a, b) -> double(a) * b)"
        return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )


def double(value: float | None) -> Column:
    """Return a literal typed as double, even when the value is None."""
    return F.lit(value).cast("double")


def share(numerator: Column | str, denominator: int | float | None) -> Column:
    """Divide a column by a known total, returning null if the total is 0."""
    return F.try_divide(numerator, double(denominator))

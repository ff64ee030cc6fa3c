"""Numeric expressions: rounding, exact means and the presence casts.

Slot temperatures are published with two decimals.  A floating-point average can
land a hair below or above a rounding tie (``20.115`` may be ``20.114999...``),
so means that are rounded afterwards are computed in decimal arithmetic: each
double is converted through its shortest decimal text, summed exactly and divided
once.  Values that do not fit (NaN, infinities, magnitudes from 1e18) make the
group fall back to the double average, which is then NaN or infinite itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact representation used for sums and means: 18 integer and 14 fractional digits.
EXACT_DECIMAL = T.DecimalType(32, 14)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """Whether a value is a number: neither null nor NaN nor infinite."""
    value = _col(c)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def as_exact(c) -> Column:
    """The value as an exact decimal, or null where it does not fit."""
    return _col(c).try_cast(EXACT_DECIMAL)


def round_half_even(c, scale: int = 2) -> Column:
    """Banker's rounding, as used for slot temperatures."""
    return F.bround(_col(c), scale)


def round_half_up(c, scale: int = 2) -> Column:
    """Commercial rounding, as used for rolled-up averages."""
    return F.round(_col(c), scale)


def _exact_parts(c):
    value = _col(c)
    exact = as_exact(value)
    fits = F.count(value) == F.count(exact)
    return value, exact, fits


def exact_mean(c) -> Column:
    """Aggregate: mean of the non-null values, exact before the final double."""
    value, exact, fits = _exact_parts(c)
    dec = F.try_avg(exact)
    return F.when(fits & dec.isNotNull(), dec.cast("double")).otherwise(F.avg(value))


def exact_mean_rounded(c, scale: int = 2, half_even: bool = True) -> Column:
    """Aggregate: exact mean rounded once (half-even or half-up) to ``scale`` places."""
    value, exact, fits = _exact_parts(c)
    dec = F.try_avg(exact)
    rnd = F.bround if half_even else F.round
    return F.when(fits & dec.isNotNull(), rnd(dec, scale).cast("double")) \
        .otherwise(rnd(F.avg(value), scale))


def exact_sum(c) -> Column:
    """Aggregate: exact decimal sum (null when a value does not fit)."""
    return F.try_sum(as_exact(c))


def presence_flag(total) -> Column:
    """A slot is occupied when its presence sum is not zero (NaN counts as occupied)."""
    return _col(total) != F.lit(0.0)


def presence_count(total) -> Column:
    """Presence sum truncated toward zero; null when the sum is null or not finite."""
    return _col(total).try_cast("long")

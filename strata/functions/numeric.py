"""Numeric casts and exactly rounded means."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Decimal used for exact sums of doubles: 20 integer and 18 fraction digits
# hold every price or rating a double prints with up to 17 significant digits.
EXACT_TYPE = "decimal(38,18)"


def fit_int32(c: Column) -> Column:
    """The value as a 32-bit int when it fits, else NULL (no wraparound)."""
    return F.when(c.between(INT32_MIN, INT32_MAX), c.cast("int"))


def to_decimal(c: Column) -> Column:
    """A double as the decimal it prints as (10.125 stays 10.125).

    Spark converts a double to decimal through its shortest decimal text,
    so the sum of these decimals is the exact sum of the printed values.
    NaN and infinities have no decimal value and raise instead of being
    silently dropped from a mean.
    """
    bad = F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(bad, F.raise_error(F.lit("price or rating is not a finite number"))) \
        .otherwise(c.cast(EXACT_TYPE))


# Integer arithmetic on unscaled values: decimal(38,0) holds them exactly.
_INT = "decimal(38,0)"
_SCALE = 10 ** 18


def unscaled(c: Column) -> Column:
    """The printed decimal of a double in units of 1e-18, as an integer."""
    return (to_decimal(c) * F.lit(_SCALE).cast("decimal(19,0)")).cast(_INT)


def exact_mean(c: Column, mode: str = "half_up", scale: int = 2) -> Column:
    """Aggregate: mean of the printed decimal values, rounded to ``scale``.

    ``mode`` is ``half_up`` (ties away from zero, 10.125 -> 10.13) or
    ``half_even`` (banker's rounding, 10.125 -> 10.12).  NULL when there
    are no values.  Each value is taken exactly as an integer of 1e-18
    units, the integers are summed exactly, and the rounded quotient is
    found with integer division and its remainder, so ties are decided
    exactly however many values are averaged.
    """
    return exact_quotient(F.sum(unscaled(c)), F.count(c), mode, scale)


def exact_quotient(total: Column, n: Column, mode: str = "half_up", scale: int = 2) -> Column:
    """``total``, a sum of :func:`unscaled` values, over ``n``, rounded as :func:`exact_mean` does."""
    if mode not in ("half_up", "half_even"):
        raise ValueError(f"unknown rounding mode {mode!r}")
    den = (n.cast("decimal(20,0)") * F.lit(_SCALE).cast("decimal(19,0)")).cast(_INT)
    num = (F.abs(total) * F.lit(10 ** scale).cast("decimal(19,0)")).cast(_INT)
    q0 = F.floor(num / den).cast(_INT)
    r0 = (num - q0 * den).cast(_INT)
    # The decimal division may land one off; the exact remainder fixes it.
    q = (F.when(r0 < 0, q0 - 1).when(r0 >= den, q0 + 1).otherwise(q0)).cast(_INT)
    twice_r = ((num - q * den) * 2).cast(_INT)
    if mode == "half_up":
        up = twice_r >= den
    else:
        up = (twice_r > den) | ((twice_r == den) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    value = F.signum(total) * rounded.cast("double") / float(10 ** scale)
    return F.when(n > 0, value)

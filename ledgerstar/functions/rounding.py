"""Rounding and safe division used by the measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero: ``sign(x) * floor(|x| * 10^p + 0.5) / 10^p``.

    Spark's ``round`` rounds the decimal rendering of a double (1.005 -> 1.01), which
    disagrees with plain floating-point rounding; this formula does not."""
    scale = float(10**places)
    x = x.cast("double")
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def r2(x: Column) -> Column:
    """Round a double half away from zero to 2 places."""
    return round_half_away(x, 2)


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale`` as a double; a zero or NULL divisor gives NULL.

    Both sides are converted to double first, so exact decimal sums divide the way a
    floating-point report would."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    value = num / den
    if scale != 1.0:
        value = value * F.lit(scale)
    return F.when(den.isNull() | (den == F.lit(0.0)), F.lit(None).cast("double")).otherwise(value)


def truncated_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero (``-7 / 2 = -3``) as a long; a zero or
    NULL divisor gives NULL.

    The remainder (which takes the dividend's sign) is removed first, so the division
    that remains is exact."""
    num = numerator.cast("long")
    den = denominator.cast("long")
    exact = (num - num % den) / den
    return F.when(den.isNull() | (den == F.lit(0)), F.lit(None).cast("long")).otherwise(exact.cast("long"))

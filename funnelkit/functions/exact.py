"""Exact arithmetic for money sums and percentages.

Doubles are summed through an exact fixed-point image: every value becomes the
integer ``d * 2**64`` held as ``decimal(38,0)``. Multiplying a double by a power
of two is exact, so the image is built from the whole part and two exact 32-bit
halves of the fraction; sums beyond about 5e18 raise an overflow error. Decimal
sums of the images are exact, and the final rounding to cents is an integer
division. This reproduces "sum the exact decimal value of each stored double,
then round half up", which a plain ``cast(double as decimal)`` (shortest
decimal text of each double) does not guarantee at half-cent boundaries.
Only magnitudes below 2**-12 lose bits below 2**-64.

Ratios of counts are rounded with integers too: ``round(100 * a / b)`` is
``(200 * a + b) div (2 * b)`` for non-negative ``a`` and positive ``b``; doubles
would turn 29 of 200 into 14 instead of 15.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO32 = 4294967296.0
_TWO63 = "9223372036854775808"
_TWO64 = "18446744073709551616"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def floor_div(x, y) -> Column:
    """Exact integer quotient of non-negative decimal(38,0) values (no rounding step)."""
    x = _c(x).cast("decimal(38,0)")
    y = _c(y).cast("decimal(38,0)")
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def fixed_point(value) -> Column:
    """Exact image ``value * 2**64`` as ``decimal(38,0)``; NULL stays NULL."""
    v = _c(value).cast("double")
    whole = F.floor(v)
    a = (v - whole) * F.lit(_TWO32)
    hi = F.floor(a)
    lo = F.floor((a - hi) * F.lit(_TWO32))
    # The fraction's 64 bits as one decimal; the whole part is shifted past them.
    fraction = hi.cast("decimal(20,0)") * F.lit(4294967296).cast("decimal(10,0)") + lo.cast("decimal(20,0)")
    return (whole.cast("decimal(19,0)") * F.lit(_TWO64).cast("decimal(20,0)") + fraction).cast("decimal(38,0)")


def fixed_point_to_decimal(image_sum, places: int = 2, precision: int = 28) -> Column:
    """Round a summed fixed-point image half away from zero to ``places`` decimals."""
    s = _c(image_sum).cast("decimal(38,0)")
    scale = 10 ** places
    mag = F.abs(s) * F.lit(scale).cast("decimal(38,0)")
    units = floor_div(mag + F.lit(_TWO63).cast("decimal(38,0)"), F.lit(_TWO64).cast("decimal(38,0)"))
    signed = F.when(s < 0, -units).otherwise(units)
    return (signed / F.lit(scale).cast("decimal(38,0)")).cast(f"decimal({precision},{places})")


def exact_money_sum(value, places: int = 2) -> Column:
    """Aggregate: exact sum of doubles rounded half up to ``places``; NULL if all NULL."""
    return fixed_point_to_decimal(F.sum(fixed_point(value)), places)


def exact_money(value, places: int = 2) -> Column:
    """Row-level: the exact stored double rounded half up to ``places``."""
    return fixed_point_to_decimal(fixed_point(value), places)


def round_ratio(numerator, denominator, scale: int = 1, places: int = 0) -> Column:
    """``round(scale * n / d, places)`` computed exactly, halves away from zero.

    Returns ``decimal(20, places)`` (``bigint`` when ``places`` is 0); NULL when
    the denominator is zero or NULL.
    """
    n = _c(numerator).cast("decimal(38,0)")
    d = _c(denominator).cast("decimal(38,0)")
    k = F.lit(scale * 10 ** places).cast("decimal(38,0)")
    num = F.abs(n) * k
    den = F.abs(d)
    two = F.lit(2).cast("decimal(38,0)")
    q = floor_div(two * num + den, F.when(den == 0, F.lit(None)).otherwise(two * den))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = F.when(d == 0, F.lit(None)).otherwise(signed)
    if places == 0:
        return out.cast("bigint")
    return (out.cast("decimal(38,0)") / F.lit(10 ** places).cast("decimal(38,0)")).cast(f"decimal(20,{places})")


def round_quotient(numerator, denominator, places: int = 2, precision: int = 20) -> Column:
    """Exact ``n / d`` rounded half away from zero, for integer-valued inputs."""
    r = round_ratio(numerator, denominator, 1, places)
    return r.cast(f"decimal({precision},{places})")

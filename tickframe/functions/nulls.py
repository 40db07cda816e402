"""Value rules shared by every formula.

Missing values are SQL NULL. NaN is turned into NULL as soon as it can
appear, because Spark orders NaN above every number and ``NaN > 1`` is true.
ANSI mode is left on, so division goes through :func:`div`, which keeps the
sign of a non-zero numerator over zero and returns NULL for ``0/0``.
Comparisons are made NULL-safe with :func:`flag` before they are negated or
summed: a comparison with a missing value is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
EPS = 1e-8


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN as NULL; the argument is referenced once, so nesting does not copy it."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_inf(c) -> Column:
    c = col(c)
    return c.isin(F.lit(INF), F.lit(-INF))


def finite(c) -> Column:
    """The value, with NaN and infinities as NULL (NaN compares above infinity)."""
    c = col(c)
    return F.when(F.abs(c) < F.lit(INF), c)


def div(a, b) -> Column:
    """``a / b`` with +/-infinity for a non-zero numerator over 0 and NULL for 0/0.

    A zero divisor multiplies the numerator by infinity, which keeps its sign
    and turns 0 into NaN, then NULL.
    """
    a, b = col(a), col(b)
    return nan_to_null(F.when(b == 0, a * F.lit(INF)).otherwise(F.try_divide(a, b)))


def pct(x, prev) -> Column:
    """Percent change ``x / prev - 1`` under the division rule."""
    return div(x, prev) - 1


def fill(c, value) -> Column:
    """Replace NULL and NaN by ``value``."""
    return F.coalesce(nan_to_null(c), F.lit(value))


def flag(cond: Column) -> Column:
    """A condition as 0/1 where a missing comparison counts as false."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def truth(cond: Column) -> Column:
    """A condition where a missing comparison counts as false."""
    return F.coalesce(cond, F.lit(False))


def clip(c, lo=None, hi=None) -> Column:
    """Clip into ``[lo, hi]``; NULL and NaN give NULL.

    ``greatest`` skips NULLs but keeps NaN (the largest double), so a NULL input
    is first mapped to NaN; the upper bound is ``-greatest(-x, -hi)`` so NaN
    survives it too, and becomes NULL at the end.
    """
    out = F.coalesce(col(c), F.lit(float("nan")))
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = -F.greatest(-out, F.lit(-float(hi)))
    return nan_to_null(out)

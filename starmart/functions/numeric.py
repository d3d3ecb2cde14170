"""Exact decimal arithmetic for money, shares and growth rates.

Money is ``decimal(10,2)`` at the item grain and ``decimal(20,2)`` once summed.  Ratios are rounded
once, half away from zero, from the exact quotient: Spark's decimal division keeps a limited
number of digits, and rounding that already-rounded quotient again can move a value that sits
just below a half (``0.04999999995`` becomes ``0.1``).  ``round_ratio`` avoids the double rounding
by working on integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _c

# Scale used to turn decimal inputs into exact integers before dividing.
_EXACT_SCALE = 6


def _as_units(c: Column) -> Column:
    """``c * 10^6`` as an exact ``decimal(38,0)`` integer (inputs carry at most 6 decimals)."""
    return (c.cast(f"decimal(38,{_EXACT_SCALE})") * F.lit(10**_EXACT_SCALE)).cast("decimal(38,0)")


def round_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    digits: int,
    factor: int = 1,
    result_type: str | None = None,
) -> Column:
    """``factor * numerator / denominator`` rounded once, half away from zero, to ``digits``.

    NULL when either input is NULL or the denominator is 0.  Inputs may be integers or decimals
    with up to six decimals.  The result is a decimal with ``digits`` decimals.
    """
    n = _as_units(_c(numerator)) * F.lit(factor * 10**digits).cast("decimal(20,0)")
    d = _as_units(_c(denominator))
    n_abs, d_abs = F.abs(n), F.abs(d)
    # (2|n| + |d|) div (2|d|) is |n/d| rounded half up, by exact integer division; the signs
    # restore the direction, which makes the rounding half away from zero.
    magnitude = F.call_function("div", (n_abs * 2 + d_abs).cast("decimal(38,0)"), (d_abs * 2).cast("decimal(38,0)"))
    signed = magnitude * F.signum(n).cast("bigint") * F.signum(d).cast("bigint")
    value = signed.cast("decimal(38,0)") / F.lit(10**digits).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(result_type or f"decimal(38,{digits})"))


def money(c: ColumnOrName, precision: int = 20) -> Column:
    """A sum of money as ``decimal(precision, 2)``, rounded half away from zero."""
    return F.round(_c(c), 2).cast(f"decimal({precision},2)")


def pct(part: ColumnOrName, whole: ColumnOrName, digits: int = 1, result_type: str = "decimal(5,1)") -> Column:
    """``100 * part / whole``, exact, rounded half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(part, whole, digits, factor=100, result_type=result_type)


def growth_pct(current: ColumnOrName, previous: ColumnOrName, result_type: str = "decimal(20,1)") -> Column:
    """``(current - previous) / previous * 100`` to one decimal; NULL when previous is NULL or 0."""
    cur, prev = _c(current), _c(previous)
    return round_ratio(cur - prev, prev, 1, factor=100, result_type=result_type)

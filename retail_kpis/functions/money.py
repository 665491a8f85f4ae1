"""Exact money and ratio expressions.

Revenue stays in decimals from the line up to the final output; only the
output is rounded, half away from zero. Ratios are rounded with integer
arithmetic so that a value is never rounded twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of unrounded money sums: scale 6 holds every line amount exactly.
MONEY = "decimal(38,6)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(quantity="quantity", unit_price="unit_price", discount_pct="discount_pct") -> Column:
    """quantity × unit_price × (100 − discount_pct) / 100, exact; a NULL discount counts as 0.

    NULL when quantity or price is NULL, so such a line adds nothing to a sum.
    """
    discount = F.coalesce(col(discount_pct), F.lit(Decimal("0.00")))
    return (col(quantity) * col(unit_price) * (F.lit(100) - discount) * F.lit(Decimal("0.01"))).cast(MONEY)


def money_sum(c) -> Column:
    """Sum of money that is 0 rather than NULL when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY)


def round_money(c, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals and fix the output type."""
    return F.round(col(c).cast(MONEY), scale).cast(f"decimal(38,{scale})")


def _as_integer(c) -> Column:
    """A value with at most six decimals, scaled by 10^6 to an exact integer."""
    return (col(c).cast("decimal(32,6)") * F.lit(1_000_000)).cast("decimal(38,0)")


def ratio(num, den, factor: int = 100, scale: int = 2) -> Column:
    """factor × num / den, rounded half away from zero to ``scale`` decimals, exactly.

    Both inputs are decimals or integers with at most six decimals. They are
    scaled to integers and the quotient is rounded by one integral division,
    ``(2·|n|·k + |d|) div (2·|d|)`` with ``k = factor·10^scale``, so no
    intermediate rounding can move a value across a half. NULL when ``den`` is
    0 or NULL, or when ``num`` is NULL.
    """
    n = _as_integer(num)
    d = _as_integer(den)
    k = factor * 10**scale
    numer = (F.abs(n) * F.lit(2 * k) + F.abs(d)).cast("decimal(38,0)")
    denom = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    q = F.call_function("div", numer, denom)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(f"decimal(38,{scale})"))


def mean(total, count, scale: int = 2) -> Column:
    """total / count rounded half away from zero; NULL when count is 0."""
    return ratio(total, count, factor=1, scale=scale)


def pct(part, whole, scale: int = 2) -> Column:
    """100 × part / whole rounded half away from zero; NULL when whole is 0."""
    return ratio(part, whole, factor=100, scale=scale)

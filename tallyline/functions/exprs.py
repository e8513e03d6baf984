"""Column expressions shared by the operators: money, time and ratios.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Money is integer kopeks throughout; ratios are rounded half
to even in exact integer arithmetic so the engine and SQL checks agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline import settings

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_ts(value: dt.datetime) -> Column:
    """A timestamp literal; naive values are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=settings.UTC)
    return F.lit(value).cast("timestamp")


def money(c: str | Column = "amount_kopeks") -> Column:
    """Absolute amount: debits are stored negative, imported ones positive."""
    return F.abs(col(c))


def real_method(c: str | Column = "payment_method", methods=settings.REAL_METHODS) -> Column:
    return col(c).isin(*methods)


def completed_of(types: str | tuple[str, ...]) -> Column:
    """Completed ledger rows of the given type or types."""
    types = (types,) if isinstance(types, str) else types
    return F.col("is_completed") & F.col("type").isin(*types)


def revenue_row() -> Column:
    """Completed deposits and subscription payments through a real provider."""
    return completed_of((settings.DEPOSIT, settings.SUBPAY)) & real_method()


def is_live(as_of: dt.datetime, status: str = "status", end: str = "end_date") -> Column:
    """Status grants access and the term has not ended at `as_of`."""
    return F.col(status).isin(*settings.LIVE_STATUSES) & (F.col(end) > lit_ts(as_of))


def in_window(c: str | Column, start: dt.datetime, end: dt.datetime, closed: bool = False) -> Column:
    """`start <= c < end`, or `<= end` when `closed`."""
    c = col(c)
    upper = c <= lit_ts(end) if closed else c < lit_ts(end)
    return (c >= lit_ts(start)) & upper


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of longs; 0 when `b` is 0.

    `a - pmod(a, b)` is an exact multiple of `b`, so the division below is
    exact for any magnitude a long money amount can reach.
    """
    a = a.cast("long")
    b = b.cast("long")
    exact = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(b == 0, F.lit(0).cast("long")).otherwise(exact)


def floor_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from `earlier` to `later`, floored (negative when reversed)."""
    return floor_div(micros_between(later, earlier), F.lit(MICROS_PER_DAY))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional days from `earlier` to `later`."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_DAY))


def clamp(c: Column, low, high) -> Column:
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


def discount(amount: Column, percent: Column) -> Column:
    """`x - x * clamp(p, 0, 100) // 100`: the discount is floored, not the price."""
    p = clamp(F.coalesce(percent, F.lit(0)).cast("long"), 0, 100)
    return amount - floor_div(amount * p, F.lit(100))


def ratio_half_even(num: Column, den: Column, digits: int) -> Column:
    """`round(num / den * 100, digits)` half to even, exactly; 0.0 when `den` is 0.

    The scaled quotient and remainder are computed in long arithmetic, so no
    binary rounding decides a tie.
    """
    scale = 10 ** digits
    n = num.cast("long") * F.lit(100 * scale)
    d = den.cast("long")
    q = floor_div(n, d)
    r = n - q * d
    bump = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(bump, 1).otherwise(0)
    return F.when(d == 0, F.lit(0.0)).otherwise(rounded.cast("double") / F.lit(float(scale)))


def json_long(json_col: str | Column, path: str) -> Column:
    """A JSON field as a long when it is an integer literal, else null."""
    text = F.get_json_object(col(json_col), path)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))

"""Snapshot months written as ``YYYY-MM`` text.

Text order is time order for well-formed months, so range filters compare
the text directly and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the month as a date; null when the text is not a month."""
    return F.try_to_date(F.concat(_c(col), F.lit("-01")), "yyyy-MM-dd")


def shift_month(col: Column | str, k: int) -> Column:
    """The month ``k`` calendar months earlier (negative ``k`` moves forward)."""
    return F.date_format(F.add_months(month_start(col), -k), "yyyy-MM")


def month_index(col: Column | str) -> Column:
    """Months since year 0, so consecutive months differ by exactly one."""
    d = month_start(col)
    return F.year(d) * 12 + F.month(d) - 1


def months_between_text(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both ``YYYY-MM``)."""
    return month_index(later) - month_index(earlier)


def shift_month_text(month: str, k: int) -> str:
    """Plain-Python twin of :func:`shift_month` for a single literal."""
    year, mon = int(month[0:4]), int(month[5:7])
    if len(month) != 7 or month[4] != "-" or not 1 <= mon <= 12:
        raise ValueError(f"not a YYYY-MM month: {month!r}")
    idx = year * 12 + mon - 1 - k
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def month_range_text(first: str, last: str) -> list[str]:
    """Every month from ``first`` to ``last`` inclusive."""
    out, m = [], first
    while m <= last:
        out.append(m)
        m = shift_month_text(m, -1)
    return out

"""The reporting window: anchored on the newest payroll month.

The anchor is one scalar, collected once, so that the window bounds reach
every scan as literal filters (Parquet row-group and partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.periods import shift_month, shift_month_text
from monthpanel.operators.sqlparts import WINDOW_BOUNDS_SQL
from monthpanel.specs import MONTH

WINDOW_MONTHS = 4


class EmptyPayrollError(ValueError):
    """Raised when there is no payroll month to anchor the window on."""


def latest_period(payroll: DataFrame) -> str:
    """The greatest payroll month by text order; raises on empty payroll."""
    row = payroll.agg(F.max(MONTH).alias("m")).first()
    if row is None or row["m"] is None:
        raise EmptyPayrollError("payroll has no snapshot month to anchor the window")
    return row["m"]


def latest_period_frame(payroll: DataFrame) -> DataFrame:
    """One row ``latest_posicao``; the job fails when payroll is empty."""
    m = F.max(MONTH)
    return payroll.agg(
        F.when(m.isNull(), F.raise_error(F.lit("payroll is empty: no latest month")))
        .otherwise(m)
        .cast("string")
        .alias("latest_posicao")
    )


def reporting_periods(spark, as_of, lag: int = 2, n: int = WINDOW_MONTHS) -> DataFrame:
    """The ``n`` snapshot months ending ``lag`` months before ``as_of``.

    Extracts are published about two months late, so on 2026-02-10 the
    months to expect are 2025-12 back to 2025-09. One row per month,
    newest first, computed by Spark from the date.
    """
    d = F.to_date(F.lit(str(as_of)[:10]))
    return spark.range(n).select(
        F.date_format(F.add_months(d, -(F.col("id").cast("int") + lag)), "yyyy-MM").alias(MONTH)
    )


def window_bounds(anchor: str, length: int = WINDOW_MONTHS) -> tuple[str, str]:
    """Inclusive first and last month of a window ending at ``anchor``."""
    return shift_month_text(anchor, length - 1), anchor


def window_for(payroll: DataFrame, length: int = WINDOW_MONTHS) -> tuple[str, str]:
    return window_bounds(latest_period(payroll), length)


def cut_months(df: DataFrame, lo: str, hi: str) -> DataFrame:
    """Keep the months from ``lo`` to ``hi`` inclusive, compared as text."""
    return df.where(F.col(MONTH).between(lo, hi))


def period_shift(payroll: DataFrame, k: int = 3) -> DataFrame:
    """Each distinct payroll month and the month ``k`` calendar months earlier."""
    return (
        payroll.select(MONTH)
        .distinct()
        .select(MONTH, shift_month(MONTH, k).alias("shifted"))
    )


def trailing_window_counts(frames: dict[str, DataFrame], lo: str, hi: str) -> DataFrame:
    """Lines per domain and month inside the window (months with lines only)."""
    parts = [
        cut_months(df, lo, hi)
        .groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit(name).alias("domain"), MONTH, "lines")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- expected results as SQL (DuckDB) ---------------------------------------------------

LATEST_PERIOD_SQL = "SELECT max(posicao) AS latest_posicao FROM payroll_lines"

PERIOD_SHIFT_SQL = """
SELECT posicao,
       strftime(strptime(posicao || '-01', '%Y-%m-%d') - INTERVAL 3 MONTH, '%Y-%m') AS shifted
FROM (SELECT DISTINCT posicao FROM payroll_lines)"""

TRAILING_WINDOW_SQL = f"""
WITH bounds AS ({WINDOW_BOUNDS_SQL}),
lines AS (
  SELECT 'remuneracao' AS domain, posicao FROM payroll_lines
  UNION ALL SELECT 'cadastro', posicao FROM registry_lines
  UNION ALL SELECT 'afastamento', posicao FROM leave_lines
  UNION ALL SELECT 'observacoes', posicao FROM note_lines)
SELECT domain, posicao, count(*) AS lines
FROM lines, bounds WHERE posicao BETWEEN lo AND hi
GROUP BY domain, posicao"""

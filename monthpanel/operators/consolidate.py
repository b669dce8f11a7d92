"""Gold: one row per person and month of payroll.

Payroll decides which keys exist. Registry adds at most one occupation per
key; leave and notes are reduced to counts *before* joining, so no join can
multiply rows. All four reduced inputs are hash-partitioned on the same
``(key, posicao)`` pair, so the three left joins reuse that partitioning and
add no shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.ids import strip_blanks
from monthpanel.operators.rollups import count_by_key
from monthpanel.operators.sqlparts import (
    REGISTRY_ID_SQL,
    REGISTRY_OCC_SQL,
    WINDOW_BOUNDS_SQL,
    amount_sql,
    cpf_norm_sql,
)
from monthpanel.operators.standardize import (
    amount_names,
    cpf_key,
    payroll_survivors,
    registry_groups,
)
from monthpanel.operators.window import cut_months
from monthpanel.specs import (
    GOLD_COLUMNS,
    KEY,
    LEAVE,
    MONTH,
    NOTES,
    PAYROLL,
    REGISTRY,
    SOURCE_PREFIX,
    DomainSpec,
)

KeyOf = Callable[[DomainSpec, DataFrame], Column]


def portal_key(spec: DomainSpec, df: DataFrame) -> Column:
    """Portal person number without surrounding blanks; empty becomes null."""
    return strip_blanks(F.col("id_servidor_portal"))


def person_month_panel(
    payroll: DataFrame,
    registry: DataFrame,
    leave: DataFrame,
    notes: DataFrame,
    months: tuple[str, str] | None = None,
    key: str = KEY,
    key_of: KeyOf = cpf_key,
) -> DataFrame:
    """The 11 data columns of gold, over ``months`` (inclusive) or all months.

    One row per distinct (key, month) of payroll, null keys being one row per
    month. Null keys never match the other domains, so their lines are
    dropped before aggregation rather than shuffled into one group.
    """

    def cut(df: DataFrame) -> DataFrame:
        return df if months is None else cut_months(df, *months)

    p, r, lv, n = cut(payroll), cut(registry), cut(leave), cut(notes)
    pay = payroll_survivors(p, PAYROLL, key=key, key_col=key_of(PAYROLL, p))
    occ = registry_groups(r, REGISTRY, key=key, key_col=key_of(REGISTRY, r), drop_null_keys=True)
    lvc = count_by_key(
        lv, LEAVE, "qtd_registros_afastamento", key=key, key_col=key_of(LEAVE, lv),
        drop_null_keys=True,
    )
    nc = count_by_key(
        n, NOTES, "qtd_observacoes", key=key, key_col=key_of(NOTES, n), drop_null_keys=True
    )
    joined = (
        pay.join(occ, [key, MONTH], "left")
        .join(lvc, [key, MONTH], "left")
        .join(nc, [key, MONTH], "left")
    )
    leave_n = F.col("qtd_registros_afastamento")
    return joined.select(
        F.col(key),
        F.col(MONTH),
        *[F.col(c) for c in amount_names(PAYROLL)],
        F.col("grupo_ocupacao"),
        F.when(leave_n > 0, 1).otherwise(0).cast("int").alias("tem_afastamento"),
        F.coalesce(leave_n, F.lit(0)).cast("bigint").alias("qtd_registros_afastamento"),
        F.coalesce(F.col("qtd_observacoes"), F.lit(0)).cast("bigint").alias("qtd_observacoes"),
    )


def run_timestamp(run_ts: datetime | None = None) -> datetime:
    """One build time for every row of a run."""
    return run_ts or datetime.now(timezone.utc)


def decorate_gold(
    panel: DataFrame, prefix: str = SOURCE_PREFIX, run_ts: datetime | None = None
) -> DataFrame:
    """Add the origin tags and build time, in data-dictionary column order."""
    ts = run_timestamp(run_ts)
    tags = {
        f"source_{d.name}": F.lit(f"{prefix}/{d.name}") for d in (PAYROLL, REGISTRY, LEAVE, NOTES)
    }
    tags["gold_created_ts"] = F.lit(ts).cast("timestamp")
    out = panel.withColumns(tags)
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in GOLD_COLUMNS])


def gold_frame(
    payroll: DataFrame,
    registry: DataFrame,
    leave: DataFrame,
    notes: DataFrame,
    months: tuple[str, str] | None,
    prefix: str = SOURCE_PREFIX,
    run_ts: datetime | None = None,
) -> DataFrame:
    """The 16-column gold table over ``months`` (``None`` means every month)."""
    return decorate_gold(
        person_month_panel(payroll, registry, leave, notes, months), prefix, run_ts
    )


# --- expected results as SQL (DuckDB) ---------------------------------------------------

def _panel_sql(window: bool, key: str, pay_key: str, reg_key: str, other_key: str) -> str:
    bounds = f"WITH bounds AS ({WINDOW_BOUNDS_SQL}),"
    where = "WHERE posicao BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)"
    if not window:
        bounds, where = "WITH", ""
    nums = [f"{c}_num" for c in PAYROLL.amount_columns]
    order = ", ".join(f"{n} DESC NULLS LAST" for n in nums)
    parsed = ", ".join(f"{amount_sql(c)} AS {c}_num" for c in PAYROLL.amount_columns)
    cols = ", ".join(f"p.{n}" for n in nums)
    return f"""{bounds}
pay AS (
  SELECT {pay_key} AS {key}, posicao, {parsed}
  FROM payroll_lines {where}),
pay1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}, posicao ORDER BY {order}) AS rn
    FROM pay) WHERE rn = 1),
reg AS (
  SELECT {reg_key} AS {key}, posicao, min({REGISTRY_OCC_SQL}) AS grupo_ocupacao
  FROM registry_lines {where} GROUP BY ALL),
lv AS (
  SELECT {other_key} AS {key}, posicao, count(*) AS n
  FROM leave_lines {where} GROUP BY ALL),
nt AS (
  SELECT {other_key} AS {key}, posicao, count(*) AS n
  FROM note_lines {where} GROUP BY ALL)
SELECT p.{key}, p.posicao, {cols}, r.grupo_ocupacao,
       CAST(CASE WHEN lv.n > 0 THEN 1 ELSE 0 END AS INTEGER) AS tem_afastamento,
       CAST(coalesce(lv.n, 0) AS BIGINT) AS qtd_registros_afastamento,
       CAST(coalesce(nt.n, 0) AS BIGINT) AS qtd_observacoes
FROM pay1 p
LEFT JOIN reg r ON p.{key} = r.{key} AND p.posicao = r.posicao
LEFT JOIN lv ON p.{key} = lv.{key} AND p.posicao = lv.posicao
LEFT JOIN nt ON p.{key} = nt.{key} AND p.posicao = nt.posicao"""


_PORTAL = "CASE WHEN trim(id_servidor_portal) <> '' THEN trim(id_servidor_portal) END"

# Gold's 11 data columns over the window, and over every payroll month.
GOLD_WINDOW_PANEL_SQL = _panel_sql(
    True, "cpf_norm", cpf_norm_sql("cpf"), cpf_norm_sql(REGISTRY_ID_SQL), cpf_norm_sql("cpf")
)
GOLD_HISTORY_PANEL_SQL = _panel_sql(
    False, "cpf_norm", cpf_norm_sql("cpf"), cpf_norm_sql(REGISTRY_ID_SQL), cpf_norm_sql("cpf")
)
# The window panel keyed by portal person number.
GOLD_BY_PORTAL_ID_SQL = _panel_sql(True, "id_servidor_portal", _PORTAL, _PORTAL, _PORTAL)
GOLD_PORTAL_HISTORY_SQL = _panel_sql(False, "id_servidor_portal", _PORTAL, _PORTAL, _PORTAL)

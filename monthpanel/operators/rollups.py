"""Reducing many-lines-per-key domains to one row per key.

Counts are combined inside each map task before the shuffle, so a hot key
(the withheld ID, null IDs) costs one row per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.operators.sqlparts import cpf_norm_sql
from monthpanel.operators.standardize import cpf_key
from monthpanel.specs import KEY, LEAVE, MONTH, NOTES, DomainSpec


def count_by_key(
    lines: DataFrame,
    spec: DomainSpec,
    name: str,
    key: str = KEY,
    key_col: Column | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Lines per (key, month); identical lines each count."""
    k = key_col if key_col is not None else cpf_key(spec, lines)
    df = lines.select(k.alias(key), F.col(MONTH))
    if drop_null_keys:
        df = df.where(F.col(key).isNotNull())
    return df.groupBy(key, MONTH).agg(F.count(F.lit(1)).alias(name))


def leave_rollup(lines: DataFrame, spec: DomainSpec = LEAVE, **kw) -> DataFrame:
    """Per (key, month): ``tem_afastamento = 1`` and the number of leave lines."""
    c = count_by_key(lines, spec, "qtd_registros_afastamento", **kw)
    key = kw.get("key", KEY)
    return c.select(
        key, MONTH, F.lit(1).cast("int").alias("tem_afastamento"), "qtd_registros_afastamento"
    )


def notes_count(lines: DataFrame, spec: DomainSpec = NOTES, **kw) -> DataFrame:
    """Per (key, month): the number of note lines."""
    return count_by_key(lines, spec, "qtd_observacoes", **kw)


# --- expected results as SQL (DuckDB) ---------------------------------------------------

LEAVE_ROLLUP_SQL = f"""
SELECT {cpf_norm_sql('cpf')} AS cpf_norm, posicao, CAST(1 AS INTEGER) AS tem_afastamento,
       count(*) AS qtd_registros_afastamento
FROM leave_lines GROUP BY ALL"""

NOTES_COUNT_SQL = f"""
SELECT {cpf_norm_sql('cpf')} AS cpf_norm, posicao, count(*) AS qtd_observacoes
FROM note_lines GROUP BY ALL"""

"""Silver: the join key, typed values and one line per key where needed.

Deduplication keeps a whole, deterministic line per key. It is written as an
aggregate of ``max``/``min`` over a struct rather than a window, so Spark
reduces each key inside every map task before the shuffle: a key that holds
a third of all lines (the withheld ID, or null IDs) reaches the reducer as one
row per map task, not as one huge sorted group.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.amounts import parse_amount
from monthpanel.functions.ids import normalize_id
from monthpanel.functions.text import upper_label
from monthpanel.operators.sqlparts import REGISTRY_ID_SQL, REGISTRY_OCC_SQL, amount_sql, cpf_norm_sql
from monthpanel.specs import KEY, LEAVE, MONTH, NOTES, PAYROLL, REGISTRY, DomainSpec


def cpf_key(spec: DomainSpec, df: DataFrame) -> Column:
    """The 11-digit join key from the domain's first non-null ID alias."""
    return normalize_id(spec.id_text(df))


def amount_of(df: DataFrame, column: str) -> Column:
    """An amount as a number; null, with a warning, when the lines lack the column."""
    if column in df.columns:
        return parse_amount(column)
    warnings.warn(f"no column {column}: its amounts are null", stacklevel=3)
    return F.lit(None).cast("double")


def amount_names(spec: DomainSpec = PAYROLL) -> list[str]:
    return [f"{c}_num" for c in spec.amount_columns]


def payroll_survivors(
    lines: DataFrame,
    spec: DomainSpec = PAYROLL,
    key: str = KEY,
    key_col: Column | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """One payroll line per (key, month): the greatest by the amounts.

    Amounts compare in the spec's order, each descending with nulls last
    (``max`` over a struct orders null below any value). With ``keep_raw``
    the survivor's raw columns follow as tie-breakers, so the stored line is
    deterministic too.
    """
    k = key_col if key_col is not None else cpf_key(spec, lines)
    nums = amount_names(spec)
    raw = [c for c in lines.columns if c not in (MONTH, key)] if keep_raw else []
    parsed = lines.select(
        k.alias(key),
        F.col(MONTH),
        *[amount_of(lines, c).alias(n) for c, n in zip(spec.amount_columns, nums)],
        *[F.col(c) for c in raw],
    )
    best = F.max(F.struct(*nums, *raw)).alias("_best")
    return parsed.groupBy(key, MONTH).agg(best).select(
        key, MONTH, *[F.col(f"_best.{c}").alias(c) for c in nums + raw]
    )


def registry_groups(
    lines: DataFrame,
    spec: DomainSpec = REGISTRY,
    key: str = KEY,
    key_col: Column | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per (key, month): the least non-null upper-cased occupation."""
    k = key_col if key_col is not None else cpf_key(spec, lines)
    occ = upper_label(spec.occupation_text(lines))
    df = lines.select(k.alias(key), F.col(MONTH), occ.alias("_occ"))
    if drop_null_keys:
        df = df.where(F.col(key).isNotNull())
    return df.groupBy(key, MONTH).agg(F.min("_occ").alias("grupo_ocupacao"))


def registry_survivors(lines: DataFrame, spec: DomainSpec = REGISTRY) -> DataFrame:
    """Whole registry line per key: the one with the least occupation group.

    Lines without an occupation come last; the raw columns break ties.
    """
    occ = upper_label(spec.occupation_text(lines))
    raw = [c for c in lines.columns if c not in (MONTH, KEY)]
    df = lines.select(
        cpf_key(spec, lines).alias(KEY), F.col(MONTH), occ.alias("grupo_ocupacao"), *raw
    )
    best = F.min(
        F.struct(F.col("grupo_ocupacao").isNull().alias("_no_occ"), "grupo_ocupacao", *raw)
    ).alias("_best")
    return df.groupBy(KEY, MONTH).agg(best).select(
        KEY, MONTH, "_best.grupo_ocupacao", *[F.col(f"_best.{c}").alias(c) for c in raw]
    )


def silver_leave(lines: DataFrame, spec: DomainSpec = LEAVE) -> DataFrame:
    """Every leave line with its key and ``tem_afastamento = 1``."""
    return lines.withColumns(
        {KEY: cpf_key(spec, lines), "tem_afastamento": F.lit(1).cast("int")}
    )


def silver_notes(lines: DataFrame, spec: DomainSpec = NOTES) -> DataFrame:
    """Every note line with its key; the text is kept as it is."""
    return lines.withColumn(KEY, cpf_key(spec, lines))


def union_snapshots(lines: DataFrame, spec: DomainSpec = REGISTRY) -> DataFrame:
    """Registry lines of every header layout under one set of meanings.

    The ID and occupation each come from the first non-null alias, so months
    that renamed ``cpf`` to ``cpf_servidor`` or ``cargo`` to
    ``descricao_cargo`` line up without losing or multiplying rows.
    """
    return lines.select(
        F.col(MONTH),
        spec.id_text(lines).alias("id_text"),
        spec.occupation_text(lines).alias("occupation_text"),
        F.col("funcao"),
        F.col("cod_org_lotacao"),
    )


# --- expected results as SQL (DuckDB) ---------------------------------------------------

UNION_SNAPSHOTS_SQL = """
SELECT posicao, coalesce(cpf, cpf_servidor) AS id_text, coalesce(cargo, descricao_cargo) AS occupation_text,
       funcao, cod_org_lotacao
FROM registry_lines"""

SILVER_PAYROLL_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cpf_norm, posicao ORDER BY
    {", ".join(f"{c}_num DESC NULLS LAST" for c in PAYROLL.amount_columns)}) AS rn
  FROM (SELECT {cpf_norm_sql('cpf')} AS cpf_norm, posicao,
               {", ".join(f"{amount_sql(c)} AS {c}_num" for c in PAYROLL.amount_columns)}
        FROM payroll_lines))
WHERE rn = 1"""

SILVER_REGISTRY_SQL = f"""
SELECT {cpf_norm_sql(REGISTRY_ID_SQL)} AS cpf_norm, posicao, min({REGISTRY_OCC_SQL}) AS grupo_ocupacao
FROM registry_lines GROUP BY ALL"""

SILVER_LEAVE_SQL = f"""
SELECT file_id, posicao, cpf, {cpf_norm_sql('cpf')} AS cpf_norm, descricao_do_afastamento,
       CAST(1 AS INTEGER) AS tem_afastamento
FROM leave_lines"""

SILVER_NOTES_SQL = f"""
SELECT file_id, posicao, {cpf_norm_sql('cpf')} AS cpf_norm, observacao FROM note_lines"""

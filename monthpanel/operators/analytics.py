"""Analytics reports for payroll teams and credit models.

Group-level results come from aggregates that combine map-side; the only
order statistics are exact percentiles, computed by a distributed rank
(see :func:`exact_percentiles`) so that a very large group never has to fit
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.functions.text import strip_marks
from monthpanel.operators.consolidate import GOLD_HISTORY_PANEL_SQL, GOLD_WINDOW_PANEL_SQL
from monthpanel.operators.sqlparts import REGISTRY_ID_SQL, cpf_norm_sql, month_index_sql
from monthpanel.operators.standardize import cpf_key
from monthpanel.session import cut_lineage
from monthpanel.specs import KEY, LEAVE, MONTH, PAYROLL, REGISTRY

GROSS = "remuneracao_basica_bruta_r_num"
NET = "remuneracao_apos_deducoes_obrigatorias_r_num"


def agency_headcount(registry: DataFrame) -> DataFrame:
    """Lines, persons and persons with a commissioned role per agency-month."""
    k = cpf_key(REGISTRY, registry)
    has_role = F.col("funcao").isNotNull() & (F.trim("funcao") != "")
    return (
        registry.select(MONTH, "cod_org_lotacao", k.alias(KEY), has_role.alias("_role"))
        .groupBy(MONTH, "cod_org_lotacao", KEY)
        .agg(F.count(F.lit(1)).alias("_lines"), F.max("_role").alias("_role"))
        .groupBy(MONTH, "cod_org_lotacao")
        .agg(
            F.sum("_lines").alias("lines"),
            F.count(KEY).alias("persons"),
            F.count(F.when(F.col("_role"), F.col(KEY))).alias("persons_with_funcao"),
        )
    )


def agency_of_keys(registry: DataFrame) -> DataFrame:
    """Least agency code per (key, month) among registry lines."""
    return (
        registry.select(cpf_key(REGISTRY, registry).alias(KEY), MONTH, "cod_org_lotacao")
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, MONTH)
        .agg(F.min("cod_org_lotacao").alias("cod_org_lotacao"))
    )


def agency_payroll_totals(panel: DataFrame, registry: DataFrame) -> DataFrame:
    """Gold rows and gross pay per month and agency (null agency a group)."""
    joined = panel.join(agency_of_keys(registry), [KEY, MONTH], "left")
    return joined.groupBy(MONTH, "cod_org_lotacao").agg(
        F.count(F.lit(1)).alias("persons"), F.sum(GROSS).alias("gross_total")
    )


def leave_by_reason(leave: DataFrame) -> DataFrame:
    """Leave lines and persons per month and reason.

    The reason ignores case, accents and surrounding blanks: trimmed,
    decomposed without combining marks, upper-cased.
    """
    written = (
        leave.select(MONTH, F.col("descricao_do_afastamento").alias("_text"), cpf_key(LEAVE, leave).alias(KEY))
        .groupBy(MONTH, "_text", KEY)
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        written.withColumn("reason", F.upper(strip_marks(F.trim("_text"))))
        .groupBy(MONTH, "reason", KEY)
        .agg(F.sum("_lines").alias("_lines"))
        .groupBy(MONTH, "reason")
        .agg(F.sum("_lines").alias("lines"), F.count(KEY).alias("persons"))
    )


def multi_role_persons(registry: DataFrame) -> DataFrame:
    """Persons with two or more registry lines in a month."""
    per_line = (
        registry.withColumn(KEY, cpf_key(REGISTRY, registry))
        .where(F.col(KEY).isNotNull())
        .groupBy(*registry.columns, KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_line.groupBy(KEY, MONTH)
        .agg(
            F.sum("_n").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum(F.when(F.col("funcao").isNotNull(), F.col("_n")).otherwise(0)).alias("with_funcao"),
        )
        .where(F.col("lines") >= 2)
    )


def monthly_payroll_totals(panel: DataFrame) -> DataFrame:
    """Rows, gross and net totals and mean gross per payroll month."""
    return panel.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(GROSS).alias("gross_total"),
        F.sum(NET).alias("net_total"),
        F.avg(GROSS).alias("gross_mean"),
    )


def notes_text_profile(notes: DataFrame) -> DataFrame:
    """Volume, distinct texts and very long texts of notes per month."""
    t = F.regexp_replace("observacao", r"^[ \t]+|[ \t]+$", "")
    return (
        notes.select(MONTH, t.alias("_t"))
        .groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("_t").alias("distinct_texts"),
            F.max(F.char_length("_t")).cast("bigint").alias("max_chars"),
            F.count_if(F.char_length("_t") > 1000).alias("long_lines"),
        )
    )


def person_window_features(panel: DataFrame) -> DataFrame:
    """Pay stability, leave and notes per person over the window."""
    g = panel.where(F.col(KEY).isNotNull())
    last = F.max(F.struct(MONTH, "grupo_ocupacao"))
    return g.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("months_paid"),
        F.avg(NET).alias("net_mean"),
        F.min(NET).alias("net_min"),
        F.max(NET).alias("net_max"),
        F.stddev_pop(NET).alias("net_stddev"),
        F.count_if(F.col("tem_afastamento") == 1).alias("months_on_leave"),
        F.sum("qtd_registros_afastamento").alias("leave_lines"),
        F.sum("qtd_observacoes").alias("notes"),
        last.alias("_last"),
    ).select(
        KEY, "months_paid", "net_mean", "net_min", "net_max", "net_stddev", "months_on_leave",
        "leave_lines", "notes",
        F.col(f"_last.{MONTH}").alias("last_posicao"),
        F.col("_last.grupo_ocupacao").alias("last_grupo_ocupacao"),
    )


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null (null is a group here)."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols]
    )
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def rank_within_groups(df: DataFrame, groups: list[str], order: list[str]
                       ) -> tuple[DataFrame, DataFrame]:
    """Attach ``_rank`` (0-based, ascending ``order``) within each group.

    The rows are range-partitioned and sorted on (groups, order), so a large
    group is spread over many consecutive partitions instead of one task;
    ``order`` should end with a near-unique tiebreaker so that even a run of
    equal values can be split. Each partition numbers its rows in order, and
    per-(partition, group) counts give every partition the offset of its
    first row within the group. The numbered rows are checkpointed once, so
    every later use sees the same partitioning.

    Returns the ranked rows and the small per-(partition, group) segment
    table (``_pid``, groups, ``_cnt``).
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ordered = (
        df.repartitionByRange(parts, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumns({"_pid": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    ordered = cut_lineage(ordered)
    seg = ordered.groupBy("_pid", *groups).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seg = seg.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = join_null_safe(ordered, seg.select("_pid", *groups, "_first", "_offset"), ["_pid", *groups])
    ranked = out.withColumn("_rank", F.col("_offset") + F.col("_row") - F.col("_first")).drop(
        "_pid", "_row", "_first", "_offset"
    )
    return ranked, seg.select("_pid", *groups, "_cnt")


def exact_percentiles(
    df: DataFrame, groups: list[str], value: str, qs: dict[str, float]
) -> DataFrame:
    """Exact percentiles with linear interpolation, per group.

    ``p_q`` is the value at position ``q * (n - 1)`` (from 0) of the sorted
    non-null values, interpolated between its neighbours. Group sizes come
    from the small segment table; the ranked rows are joined only on
    (group, rank) against the few ranks needed, a key that spreads evenly, so
    no step gathers a large group in one task.
    """
    vals = df.where(F.col(value).isNotNull()).select(
        *groups, value, F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tb")
    )
    ranked, seg = rank_within_groups(vals, groups, [value, "_tb"])
    sizes = seg.groupBy(*groups).agg(F.sum("_cnt").alias("persons"))
    pos = {n: F.lit(q) * (F.col("persons") - 1) for n, q in qs.items()}
    wanted = sizes.select(
        *groups,
        F.explode(F.array_distinct(F.array(
            *[F.floor(p) for p in pos.values()], *[F.ceil(p) for p in pos.values()]
        ))).alias("_rank"),
    )
    picked = join_null_safe(ranked.select(*groups, "_rank", value), wanted, [*groups, "_rank"])
    with_n = join_null_safe(picked, sizes, groups)
    aggs = [F.first("persons").alias("persons")]
    for n, p in pos.items():
        aggs.append(F.max(F.when(F.col("_rank") == F.floor(p), F.col(value))).alias(f"_{n}_lo"))
        aggs.append(F.max(F.when(F.col("_rank") == F.ceil(p), F.col(value))).alias(f"_{n}_hi"))
        aggs.append(F.first(p - F.floor(p)).alias(f"_{n}_f"))
    per_group = with_n.groupBy(*groups).agg(*aggs)
    return per_group.select(
        *groups,
        "persons",
        *[
            (F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n in qs
        ],
    )


def pay_percentiles_by_occupation(panel: DataFrame) -> DataFrame:
    """Exact gross-pay quartiles and 90th percentile per month and group."""
    return exact_percentiles(
        panel, [MONTH, "grupo_ocupacao"], GROSS, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    )


def paid_without_registry(payroll: DataFrame, registry: DataFrame) -> DataFrame:
    """Paid but unregistered persons, and registered but unpaid ones, per month and agency.

    Only months that both domains cover are compared. A registered person
    counts under that month's agency (the least code among their lines); a
    paid person with no registry line that month counts under the agency of
    their latest earlier registry month, or a null agency when they were
    never registered (pensioners, for example).
    """
    paid = (
        payroll.select(cpf_key(PAYROLL, payroll).alias(KEY), MONTH)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, MONTH)
        .agg(F.lit(True).alias("paid"))
    )
    registered = agency_of_keys(registry).withColumn("registered", F.lit(True))
    both = paid.join(registered, [KEY, MONTH], "full")
    # A person has one row per month here, so this window stays small even for the withheld ID.
    by_person = Window.partitionBy(KEY).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("registered"), F.struct("cod_org_lotacao"))
    agency = F.last(known, ignorenulls=True).over(by_person)["cod_org_lotacao"]
    shared = paid.select(MONTH).distinct().join(registered.select(MONTH).distinct(), MONTH)
    rows = (
        both.withColumn("cod_org_lotacao", agency)
        .join(shared, MONTH, "left_semi")
        .select(
            MONTH,
            "cod_org_lotacao",
            F.coalesce("paid", F.lit(False)).alias("paid"),
            F.coalesce("registered", F.lit(False)).alias("registered"),
        )
    )
    return rows.groupBy(MONTH, "cod_org_lotacao").agg(
        F.count_if("paid").alias("paid_persons"),
        F.count_if("registered").alias("registered_persons"),
        F.count_if(F.col("paid") & ~F.col("registered")).alias("paid_without_registry"),
        F.count_if(F.col("registered") & ~F.col("paid")).alias("registered_without_pay"),
    )


# --- expected results as SQL (DuckDB) ---------------------------------------------------

_GOLD = f"({GOLD_WINDOW_PANEL_SQL}) AS gold"
_HIST = f"({GOLD_HISTORY_PANEL_SQL}) AS gold"

AGENCY_HEADCOUNT_SQL = f"""
SELECT posicao, cod_org_lotacao, count(*) AS lines,
       count(DISTINCT {cpf_norm_sql(REGISTRY_ID_SQL)}) AS persons,
       count(DISTINCT CASE WHEN funcao IS NOT NULL AND trim(funcao) <> ''
                           THEN {cpf_norm_sql(REGISTRY_ID_SQL)} END) AS persons_with_funcao
FROM registry_lines GROUP BY ALL"""

AGENCY_PAYROLL_TOTALS_SQL = f"""
WITH a AS (SELECT {cpf_norm_sql(REGISTRY_ID_SQL)} AS cpf_norm, posicao, min(cod_org_lotacao) AS cod_org_lotacao
           FROM registry_lines GROUP BY ALL)
SELECT g.posicao, a.cod_org_lotacao, count(*) AS persons, sum({GROSS}) AS gross_total
FROM ({GOLD_WINDOW_PANEL_SQL}) AS g LEFT JOIN a ON a.cpf_norm = g.cpf_norm AND a.posicao = g.posicao
GROUP BY ALL"""

LEAVE_BY_REASON_SQL = f"""
SELECT posicao, upper(strip_accents(trim(descricao_do_afastamento))) AS reason, count(*) AS lines,
       count(DISTINCT {cpf_norm_sql('cpf')}) AS persons
FROM leave_lines GROUP BY ALL"""

MULTI_ROLE_PERSONS_SQL = f"""
SELECT cpf_norm, posicao, sum(n) AS lines, count(*) AS distinct_lines,
       sum(CASE WHEN funcao IS NOT NULL THEN n ELSE 0 END) AS with_funcao
FROM (SELECT *, {cpf_norm_sql(REGISTRY_ID_SQL)} AS cpf_norm, count(*) AS n FROM registry_lines GROUP BY ALL)
WHERE cpf_norm IS NOT NULL GROUP BY cpf_norm, posicao HAVING sum(n) >= 2"""

MONTHLY_PAYROLL_TOTALS_SQL = f"""
SELECT posicao, count(*) AS rows, sum({GROSS}) AS gross_total, sum({NET}) AS net_total,
       avg({GROSS}) AS gross_mean
FROM {_HIST} GROUP BY posicao"""

NOTES_TEXT_PROFILE_SQL = """
SELECT posicao, count(*) AS lines, count(DISTINCT t) AS distinct_texts, max(length(t)) AS max_chars,
       count(*) FILTER (WHERE length(t) > 1000) AS long_lines
FROM (SELECT posicao, regexp_replace(observacao, '^[ \\t]+|[ \\t]+$', '', 'g') AS t FROM note_lines)
GROUP BY posicao"""

PERSON_WINDOW_FEATURES_SQL = f"""
SELECT cpf_norm, count(*) AS months_paid, avg({NET}) AS net_mean, min({NET}) AS net_min,
       max({NET}) AS net_max, stddev_pop({NET}) AS net_stddev,
       count(*) FILTER (WHERE tem_afastamento = 1) AS months_on_leave,
       sum(qtd_registros_afastamento) AS leave_lines, sum(qtd_observacoes) AS notes,
       max(posicao) AS last_posicao, arg_max(struct_pack(g := grupo_ocupacao), posicao).g AS last_grupo_ocupacao
FROM {_GOLD} WHERE cpf_norm IS NOT NULL GROUP BY cpf_norm"""

PAY_PERCENTILES_BY_OCCUPATION_SQL = f"""
SELECT posicao, grupo_ocupacao, count({GROSS}) AS persons,
       quantile_cont({GROSS}, 0.25) AS p25, quantile_cont({GROSS}, 0.5) AS p50,
       quantile_cont({GROSS}, 0.75) AS p75, quantile_cont({GROSS}, 0.9) AS p90
FROM {_GOLD} WHERE {GROSS} IS NOT NULL GROUP BY ALL"""

PAY_CHANGE_MONTH_OVER_MONTH_SQL = f"""
WITH g AS (SELECT cpf_norm, posicao, {NET} AS net, {month_index_sql('posicao')} AS mi
           FROM {_HIST} WHERE cpf_norm IS NOT NULL)
SELECT c.cpf_norm, c.posicao, c.net, p.net AS prev_net, c.net - p.net AS net_change,
       CASE WHEN p.net <> 0 THEN (c.net - p.net) / p.net END AS net_change_pct
FROM g c JOIN g p ON p.cpf_norm = c.cpf_norm AND p.mi = c.mi - 1"""


PAID_WITHOUT_REGISTRY_SQL = f"""
WITH p AS (SELECT DISTINCT {cpf_norm_sql('cpf')} AS cpf_norm, posicao FROM payroll_lines
           WHERE {cpf_norm_sql('cpf')} IS NOT NULL),
r AS (SELECT {cpf_norm_sql(REGISTRY_ID_SQL)} AS cpf_norm, posicao, min(cod_org_lotacao) AS agency
      FROM registry_lines WHERE {cpf_norm_sql(REGISTRY_ID_SQL)} IS NOT NULL GROUP BY ALL),
b AS (SELECT coalesce(p.cpf_norm, r.cpf_norm) AS cpf_norm, coalesce(p.posicao, r.posicao) AS posicao,
             p.cpf_norm IS NOT NULL AS paid, r.cpf_norm IS NOT NULL AS registered, r.agency
      FROM p FULL JOIN r ON p.cpf_norm = r.cpf_norm AND p.posicao = r.posicao),
a AS (SELECT posicao, paid, registered,
             last_value(CASE WHEN registered THEN {{'agency': agency}} END IGNORE NULLS)
                 OVER (PARTITION BY cpf_norm ORDER BY posicao
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).agency AS cod_org_lotacao
      FROM b)
SELECT posicao, cod_org_lotacao,
       count(*) FILTER (WHERE paid) AS paid_persons,
       count(*) FILTER (WHERE registered) AS registered_persons,
       count(*) FILTER (WHERE paid AND NOT registered) AS paid_without_registry,
       count(*) FILTER (WHERE registered AND NOT paid) AS registered_without_pay
FROM a
WHERE posicao IN (SELECT posicao FROM payroll_lines INTERSECT SELECT posicao FROM registry_lines)
GROUP BY ALL"""

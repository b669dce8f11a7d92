"""Per-person history across months.

Every operator first reduces lines to one row per (person, month), so a
window partitioned by person holds at most one row per month even for a key
that thousands of lines share; month arithmetic uses a month index, so
"previous calendar month" is exactly ``index - 1`` and gaps are visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.functions.ids import strip_blanks
from monthpanel.functions.periods import month_index, month_start
from monthpanel.functions.text import strip_marks
from monthpanel.operators.sqlparts import (
    REGISTRY_ID_SQL,
    REGISTRY_OCC_SQL,
    WINDOW_BOUNDS_SQL,
    cpf_norm_sql,
    month_index_sql,
)
from monthpanel.operators.standardize import cpf_key, registry_groups
from monthpanel.operators.window import cut_months
from monthpanel.specs import KEY, LEAVE, MONTH, PAYROLL, REGISTRY

MI = "_mi"


def parse_br_date(col: Column | str) -> Column:
    """A ``dd/mm/yyyy`` text as a date; unreadable text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "dd/MM/yyyy")
    )


def person_month_groups(registry: DataFrame) -> DataFrame:
    """Non-null key and month with the least upper-cased occupation (or null)."""
    g = registry_groups(registry, REGISTRY, drop_null_keys=True)
    return g.withColumn(MI, month_index(MONTH))


def occupation_history(registry: DataFrame) -> DataFrame:
    """Runs of calendar-consecutive months with the same occupation group.

    Gaps and islands: a run starts where the previous month of the person is
    not the previous calendar month or has another group (null equals null);
    a running sum of run starts numbers the runs.
    """
    return runs_of_groups(person_month_groups(registry))


def runs_of_groups(groups: DataFrame) -> DataFrame:
    """Occupation runs from per-(person, month) groups (any stored state)."""
    g = groups.withColumn(MI, month_index(MONTH))
    w = Window.partitionBy(KEY).orderBy(MI)
    starts = g.withColumn(
        "_start",
        F.when(
            (F.lag(MI).over(w) == F.col(MI) - 1)
            & F.lag("grupo_ocupacao").over(w).eqNullSafe(F.col("grupo_ocupacao")),
            0,
        ).otherwise(1),
    )
    runs = starts.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy(KEY, "_run").agg(
        F.first("grupo_ocupacao").alias("grupo_ocupacao"),
        F.min(MONTH).alias("valid_from"),
        F.max(MONTH).alias("valid_to"),
        F.count(F.lit(1)).alias("months"),
    ).drop("_run")


def occupation_changes(registry: DataFrame) -> DataFrame:
    """Months whose group differs from the person's previous calendar month."""
    g = person_month_groups(registry)
    w = Window.partitionBy(KEY).orderBy(MI)
    prev = g.select(
        KEY, MONTH, "grupo_ocupacao",
        F.lag(MI).over(w).alias("_pmi"),
        F.lag("grupo_ocupacao").over(w).alias("previous_group"),
        MI,
    )
    return prev.where(
        (F.col("_pmi") == F.col(MI) - 1) & ~F.col("previous_group").eqNullSafe(F.col("grupo_ocupacao"))
    ).select(KEY, MONTH, "previous_group", "grupo_ocupacao")


def person_latest_profile(registry: DataFrame) -> DataFrame:
    """One current profile per person from all registry months."""
    per_month = (
        registry.select(
            cpf_key(REGISTRY, registry).alias(KEY),
            MONTH,
            F.upper(REGISTRY.occupation_text(registry)).alias("_occ"),
            "cod_org_lotacao",
        )
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, MONTH)
        .agg(F.min("_occ").alias("grupo_ocupacao"), F.min("cod_org_lotacao").alias("cod_org_lotacao"))
    )
    return latest_profile_of_months(per_month)


def latest_profile_of_months(per_month: DataFrame) -> DataFrame:
    """Fold per-(person, month) rows into one profile per person."""
    last = F.max(F.struct(MONTH, "grupo_ocupacao", "cod_org_lotacao"))
    return per_month.groupBy(KEY).agg(
        F.min(MONTH).alias("first_posicao"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("months"),
    ).select(
        KEY,
        "first_posicao",
        F.col(f"_last.{MONTH}").alias("last_posicao"),
        F.col("_last.grupo_ocupacao").alias("grupo_ocupacao"),
        F.col("_last.cod_org_lotacao").alias("cod_org_lotacao"),
        "months",
    )


def tenure_by_person(registry: DataFrame) -> DataFrame:
    """Months of public service from entry date to the latest registry month."""
    d = parse_br_date("data_ingresso_servicopublico")
    per = (
        registry.select(cpf_key(REGISTRY, registry).alias(KEY), MONTH, d.alias("_d"))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max(MONTH).alias("last_posicao"), F.min("_d").alias("_entry"))
    )
    entry_index = F.year("_entry") * 12 + F.month("_entry") - 1
    return per.select(
        KEY,
        "last_posicao",
        F.date_format("_entry", "yyyy-MM-dd").alias("entry_date"),
        (month_index("last_posicao") - entry_index).cast("int").alias("tenure_months"),
    )


def entries_and_exits(payroll: DataFrame) -> DataFrame:
    """Persons paid each month, and how many entered or left since the last.

    A key enters when the previous calendar month did not have it and exits
    (counted in the following month) when the next calendar month does not.
    """
    keys = (
        payroll.select(cpf_key(PAYROLL, payroll).alias(KEY), MONTH)
        .where(F.col(KEY).isNotNull())
        .distinct()
        .withColumn(MI, month_index(MONTH))
    )
    w = Window.partitionBy(KEY).orderBy(MI)
    flags = keys.select(
        MONTH,
        MI,
        F.coalesce(F.lag(MI).over(w) != F.col(MI) - 1, F.lit(True)).alias("_entered"),
        F.coalesce(F.lead(MI).over(w) != F.col(MI) + 1, F.lit(True)).alias("_leaves"),
    )
    per_month = flags.groupBy(MI).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("_entered").alias("entered")
    )
    exits = (
        flags.where("_leaves")
        .groupBy((F.col(MI) + 1).alias(MI))
        .agg(F.count(F.lit(1)).alias("exited"))
    )
    months = payroll.select(MONTH).distinct().withColumn(MI, month_index(MONTH))
    first = months.agg(F.min(MI)).first()[0]
    out = months.join(per_month, MI, "left").join(exits, MI, "left")
    is_first = F.col(MI) == F.lit(first)
    return out.select(
        MONTH,
        F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
        F.when(~is_first, F.coalesce("entered", F.lit(0))).cast("bigint").alias("entered"),
        F.when(~is_first, F.coalesce("exited", F.lit(0))).cast("bigint").alias("exited"),
    )


def pay_change(panel: DataFrame) -> DataFrame:
    """Net pay against the same person's previous calendar month."""
    net = "remuneracao_apos_deducoes_obrigatorias_r_num"
    g = panel.where(F.col(KEY).isNotNull()).select(KEY, MONTH, F.col(net).alias("net")).withColumn(
        MI, month_index(MONTH)
    )
    w = Window.partitionBy(KEY).orderBy(MI)
    prev = g.withColumns({"_pmi": F.lag(MI).over(w), "prev_net": F.lag("net").over(w)})
    change = F.col("net") - F.col("prev_net")
    return prev.where(F.col("_pmi") == F.col(MI) - 1).select(
        KEY,
        MONTH,
        "net",
        "prev_net",
        change.alias("net_change"),
        F.when(F.col("prev_net") != 0, change / F.col("prev_net")).alias("net_change_pct"),
    )


def continuous_leave(leave: DataFrame, months: tuple[str, str], n_months: int = 4) -> DataFrame:
    """Persons with leave lines in every month of the window."""
    w = cut_months(leave, *months)
    start = parse_br_date("data_inicio_afastamento")
    return (
        w.select(cpf_key(LEAVE, w).alias(KEY), MONTH, start.alias("_s"))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count_distinct(MONTH).alias("_months"),
            F.count(F.lit(1)).alias("leave_lines"),
            F.min("_s").alias("_earliest"),
        )
        .where(F.col("_months") == n_months)
        .select(KEY, "leave_lines", F.date_format("_earliest", "yyyy-MM-dd").alias("earliest_start"))
    )


def _day_masks(leave: DataFrame, *extra: Column) -> DataFrame:
    """Each dated leave line as a 31-bit mask of the days of its month it covers.

    Bit ``d - 1`` stands for day ``d``. An open line (no end date) runs to
    the month's end; a line that ends before the month gets an empty mask.
    Lines without a key or a readable start date are left out.
    """
    start = parse_br_date("data_inicio_afastamento")
    end = parse_br_date("data_fim_afastamento")
    first = month_start(MONTH)
    last = F.last_day(first)
    lines = leave.select(
        cpf_key(LEAVE, leave).alias(KEY), MONTH, *extra, start.alias("_s"), end.alias("_e"),
        first.alias("_m0"), last.alias("_m1"),
    ).where(F.col(KEY).isNotNull() & F.col("_s").isNotNull())
    lo = F.greatest("_s", "_m0")
    hi = F.least(F.coalesce("_e", "_m1"), "_m1")
    lo_day, hi_day = F.dayofmonth(lo), F.dayofmonth(hi)
    # bits lo_day-1 .. hi_day-1 set; powers of two below 2^32 are exact
    mask = F.when(
        hi >= lo,
        (F.pow(F.lit(2.0), hi_day) - F.pow(F.lit(2.0), lo_day - 1)).cast("bigint"),
    ).otherwise(F.lit(0).cast("bigint"))
    kept = [c for c in lines.columns if not c.startswith("_")]
    return lines.select(*kept, mask.alias("_mask"), F.col("_e").isNull().alias("_open"))


def leave_days(leave: DataFrame) -> DataFrame:
    """Distinct calendar days on leave per person and month.

    The day masks of a person-month's lines are OR-ed together (overlaps
    count once) and the set bits counted. The OR combines map-side, so no
    line is expanded into days and no group is gathered in one place.
    """
    return (
        _day_masks(leave)
        .groupBy(KEY, MONTH)
        .agg(F.bit_or("_mask").alias("_days"), F.count_if("_open").alias("open_lines"))
        .select(KEY, MONTH, F.bit_count("_days").cast("int").alias("leave_days"), "open_lines")
    )


def leave_spells(leave: DataFrame) -> DataFrame:
    """Each person's unbroken absences, however many lines and months report them.

    A line covers its start to its end, or to the end of its month while it is
    open; lines that overlap or follow each other day by day share a spell.
    Equal lines are added up first, so what is sorted per person are distinct
    dates and months.
    """
    person, start = strip_blanks(F.col("id_servidor_portal")), parse_br_date("data_inicio_afastamento")
    end = F.coalesce(parse_br_date("data_fim_afastamento"), F.last_day(month_start(MONTH)))
    dated = leave.select(person.alias("id_servidor_portal"), start.alias("start"), end.alias("end"), MONTH)
    dated = dated.where("id_servidor_portal is not null and end >= start")
    dated = dated.groupBy("id_servidor_portal", "start", "end", MONTH).agg(F.count("*").alias("lines"))
    in_order = Window.partitionBy("id_servidor_portal").orderBy("start", "end", MONTH)
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(covered >= F.date_sub("start", 1), 0).otherwise(1)
    spells = dated.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spells = spells.groupBy("id_servidor_portal", "spell").agg(
        F.min("start").alias("start_date"),
        F.max("end").alias("end_date"),
        F.sum("lines").alias("lines"),
        F.countDistinct(MONTH).alias("months_reported"),
    )
    days = (F.date_diff("end_date", "start_date") + 1).alias("days")
    return spells.select("id_servidor_portal", "start_date", "end_date", days, "lines", "months_reported")


def leave_overlap_conflicts(leave: DataFrame) -> DataFrame:
    """Leave reasons of a person-month whose days overlap another reason's days.

    One row per (person, month, reason) taking part in an overlap, with the
    reason's lines, its days in the month and the days on which another
    reason also holds. The reason ignores case, accents and surrounding
    blanks; a missing reason is a reason of its own.

    The masks of a reason are OR-ed in aggregates that combine map-side;
    then, over the few reason rows of a person-month, each day's bit is
    summed across reasons, and days held by two or more reasons form the
    conflict mask. Lines are never expanded into days or paired with each other, so a key
    shared by many persons (the withheld ID) stays one small group per
    month. Accent folding runs once per (person, month, spelling), after
    repeated lines have been combined.
    """
    raw = F.col("descricao_do_afastamento")
    spelled = (
        _day_masks(leave, raw.alias("raw_reason"))
        .groupBy(KEY, MONTH, "raw_reason")
        .agg(F.bit_or("_mask").alias("_mask"), F.count(F.lit(1)).alias("_lines"))
    )
    reasons = (
        spelled.withColumn("reason", F.upper(strip_marks(F.trim("raw_reason"))))
        .groupBy(KEY, MONTH, "reason")
        .agg(F.bit_or("_mask").alias("_mask"), F.sum("_lines").alias("lines"))
    )
    # A (person, month) holds one row per reason, so these windows stay small.
    same_month = Window.partitionBy(KEY, MONTH)
    conflict = F.lit(0).cast("bigint")
    for d in range(31):
        holders = F.sum(F.shiftright("_mask", d).bitwiseAND(1)).over(same_month)
        conflict = conflict.bitwiseOR(F.when(holders >= 2, F.lit(1 << d)).otherwise(0).cast("bigint"))
    overlap = F.col("_mask").bitwiseAND(conflict)
    return (
        reasons.select(
            KEY, MONTH, "reason", "lines",
            F.bit_count("_mask").cast("int").alias("reason_days"),
            F.bit_count(overlap).cast("int").alias("overlap_days"),
        )
        .where(F.col("overlap_days") > 0)
    )


# --- expected results as SQL (DuckDB) ---------------------------------------------------

_REG_GROUPS = f"""
  SELECT {cpf_norm_sql(REGISTRY_ID_SQL)} AS cpf_norm, posicao, min({REGISTRY_OCC_SQL}) AS grupo_ocupacao,
         {month_index_sql('posicao')} AS mi
  FROM registry_lines WHERE coalesce(cpf, cpf_servidor) IS NOT NULL GROUP BY ALL"""

OCCUPATION_HISTORY_SQL = f"""
WITH g AS ({_REG_GROUPS}),
s AS (SELECT *, CASE WHEN lag(mi) OVER w = mi - 1
                      AND lag(grupo_ocupacao) OVER w IS NOT DISTINCT FROM grupo_ocupacao
                     THEN 0 ELSE 1 END AS st
      FROM g WINDOW w AS (PARTITION BY cpf_norm ORDER BY mi)),
r AS (SELECT *, sum(st) OVER (PARTITION BY cpf_norm ORDER BY mi) AS run FROM s)
SELECT cpf_norm, any_value(grupo_ocupacao) AS grupo_ocupacao, min(posicao) AS valid_from,
       max(posicao) AS valid_to, count(*) AS months
FROM r GROUP BY cpf_norm, run"""

OCCUPATION_CHANGES_SQL = f"""
WITH g AS ({_REG_GROUPS})
SELECT cpf_norm, posicao, previous_group, grupo_ocupacao FROM (
  SELECT *, lag(mi) OVER w AS pmi, lag(grupo_ocupacao) OVER w AS previous_group
  FROM g WINDOW w AS (PARTITION BY cpf_norm ORDER BY mi))
WHERE pmi = mi - 1 AND previous_group IS DISTINCT FROM grupo_ocupacao"""

PERSON_LATEST_PROFILE_SQL = f"""
WITH m AS (
  SELECT {cpf_norm_sql(REGISTRY_ID_SQL)} AS cpf_norm, posicao, min({REGISTRY_OCC_SQL}) AS g,
         min(cod_org_lotacao) AS o
  FROM registry_lines WHERE coalesce(cpf, cpf_servidor) IS NOT NULL GROUP BY ALL)
SELECT cpf_norm, min(posicao) AS first_posicao, max(posicao) AS last_posicao,
       arg_max(struct_pack(g := g), posicao).g AS grupo_ocupacao,
       arg_max(struct_pack(o := o), posicao).o AS cod_org_lotacao, count(*) AS months
FROM m GROUP BY cpf_norm"""

_BR_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"

TENURE_BY_PERSON_SQL = f"""
SELECT cpf_norm, last_posicao, strftime(entry, '%Y-%m-%d') AS entry_date,
       CAST({month_index_sql('last_posicao')} - (year(entry) * 12 + month(entry) - 1) AS INTEGER) AS tenure_months
FROM (SELECT {cpf_norm_sql(REGISTRY_ID_SQL)} AS cpf_norm, max(posicao) AS last_posicao,
             min({_BR_DATE.format(c='data_ingresso_servicopublico')}) AS entry
      FROM registry_lines WHERE coalesce(cpf, cpf_servidor) IS NOT NULL GROUP BY 1)"""

ENTRIES_AND_EXITS_SQL = f"""
WITH k AS (SELECT DISTINCT {cpf_norm_sql('cpf')} AS cpf_norm, posicao, {month_index_sql('posicao')} AS mi
           FROM payroll_lines WHERE cpf IS NOT NULL),
months AS (SELECT DISTINCT posicao, {month_index_sql('posicao')} AS mi FROM payroll_lines),
first AS (SELECT min(mi) AS f FROM months)
SELECT m.posicao,
  (SELECT count(*) FROM k WHERE k.mi = m.mi) AS persons,
  CASE WHEN m.mi <> (SELECT f FROM first) THEN (SELECT count(*) FROM k WHERE k.mi = m.mi
       AND NOT EXISTS (SELECT 1 FROM k p WHERE p.cpf_norm = k.cpf_norm AND p.mi = m.mi - 1)) END AS entered,
  CASE WHEN m.mi <> (SELECT f FROM first) THEN (SELECT count(*) FROM k WHERE k.mi = m.mi - 1
       AND NOT EXISTS (SELECT 1 FROM k c WHERE c.cpf_norm = k.cpf_norm AND c.mi = m.mi)) END AS exited
FROM months m"""

CONTINUOUS_LEAVE_SQL = f"""
WITH bounds AS ({WINDOW_BOUNDS_SQL})
SELECT cpf_norm, count(*) AS leave_lines, strftime(min(s), '%Y-%m-%d') AS earliest_start
FROM (SELECT {cpf_norm_sql('cpf')} AS cpf_norm, posicao,
             {_BR_DATE.format(c='data_inicio_afastamento')} AS s
      FROM leave_lines, bounds WHERE posicao BETWEEN lo AND hi AND cpf IS NOT NULL)
GROUP BY cpf_norm HAVING count(DISTINCT posicao) = 4"""

# Brute force: expand every line into the days of its month it covers.
LEAVE_DAYS_BY_PERSON_MONTH_SQL = f"""
WITH l AS (
  SELECT {cpf_norm_sql('cpf')} AS cpf_norm, posicao,
         {_BR_DATE.format(c='data_inicio_afastamento')} AS s,
         {_BR_DATE.format(c='data_fim_afastamento')} AS e,
         CAST(strptime(posicao || '-01', '%Y-%m-%d') AS DATE) AS m0
  FROM leave_lines WHERE cpf IS NOT NULL),
r AS (SELECT * FROM l WHERE s IS NOT NULL),
d AS (SELECT cpf_norm, posicao, CAST(x AS DATE) AS day FROM r,
      range(greatest(s, m0), least(coalesce(e, last_day(m0)), last_day(m0)) + INTERVAL 1 DAY,
            INTERVAL 1 DAY) t(x))
SELECT r.cpf_norm, r.posicao,
       CAST((SELECT count(DISTINCT day) FROM d WHERE d.cpf_norm = r.cpf_norm AND d.posicao = r.posicao) AS INTEGER)
         AS leave_days,
       count(*) FILTER (WHERE r.e IS NULL) AS open_lines
FROM r GROUP BY r.cpf_norm, r.posicao"""


LEAVE_OVERLAP_CONFLICTS_SQL = f"""
WITH l AS (
  SELECT {cpf_norm_sql('cpf')} AS cpf_norm, posicao,
         upper(strip_accents(trim(descricao_do_afastamento))) AS reason,
         {_BR_DATE.format(c='data_inicio_afastamento')} AS s,
         {_BR_DATE.format(c='data_fim_afastamento')} AS e,
         CAST(strptime(posicao || '-01', '%Y-%m-%d') AS DATE) AS m0
  FROM leave_lines WHERE cpf IS NOT NULL),
r AS (SELECT * FROM l WHERE s IS NOT NULL),
d AS (SELECT DISTINCT cpf_norm, posicao, reason, CAST(x AS DATE) AS day FROM r,
      range(greatest(s, m0), least(coalesce(e, last_day(m0)), last_day(m0)) + INTERVAL 1 DAY,
            INTERVAL 1 DAY) t(x)),
h AS (SELECT cpf_norm, posicao, day, count(*) AS holders FROM d GROUP BY ALL),
o AS (SELECT d.cpf_norm, d.posicao, d.reason, count(*) AS reason_days,
             count(*) FILTER (WHERE h.holders >= 2) AS overlap_days
      FROM d JOIN h USING (cpf_norm, posicao, day) GROUP BY ALL),
n AS (SELECT cpf_norm, posicao, reason, count(*) AS lines FROM r GROUP BY ALL)
SELECT o.cpf_norm, o.posicao, o.reason, n.lines,
       CAST(o.reason_days AS INTEGER) AS reason_days, CAST(o.overlap_days AS INTEGER) AS overlap_days
FROM o JOIN n ON n.cpf_norm = o.cpf_norm AND n.posicao = o.posicao AND n.reason IS NOT DISTINCT FROM o.reason
WHERE o.overlap_days > 0"""

LEAVE_SPELLS_SQL = f"""
WITH d AS (
  SELECT trim(id_servidor_portal) AS p, posicao, {_BR_DATE.format(c="data_inicio_afastamento")} AS s,
         coalesce({_BR_DATE.format(c="data_fim_afastamento")}, last_day(strptime(posicao || '-01', '%Y-%m-%d')::DATE)) AS e
  FROM leave_lines WHERE trim(id_servidor_portal) <> ''),
b AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY p ORDER BY s, e, posicao ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, true) AS new
      FROM d WHERE e >= s),
g AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY p ORDER BY s, e, posicao, new DESC ROWS UNBOUNDED PRECEDING) AS spell FROM b)
SELECT p AS id_servidor_portal, min(s) AS start_date, max(e) AS end_date, CAST(max(e) - min(s) + 1 AS INTEGER) AS days,
       count(*) AS lines, count(DISTINCT posicao) AS months_reported
FROM g GROUP BY p, spell"""

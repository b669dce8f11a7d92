"""What credit models need of the person-month panel: training rows, income estimates, drift and payroll survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.functions.amounts import parse_amount
from monthpanel.functions.ids import strip_blanks
from monthpanel.functions.periods import month_index, months_between_text, shift_month_text
from monthpanel.operators.analytics import GROSS, join_null_safe, rank_within_groups
from monthpanel.operators.consolidate import GOLD_PORTAL_HISTORY_SQL
from monthpanel.operators.standardize import amount_names
from monthpanel.specs import KEY, MONTH

PERSON = "id_servidor_portal"
#: Monthly changes of pay beyond this share are steps or misread amounts, not a trend to learn from.
USUAL_CHANGE = 0.2
#: Bins of an amount, and the least share that a bin counts with.
PARTS, LEAST_SHARE = 10, 0.0001


# --- training rows ------------------------------------------------------------------------


def credit_training_set(panel: DataFrame, span: tuple[str, str] | None, before: int = 3, after: int = 3) -> DataFrame:
    """One row per person and month with what was known by then and how pay went on.

    ``panel`` is the person-month table by portal number over every payroll
    month, the first and last of which are ``span``. Features cover the month
    and those before it, ``before`` in all; outcomes the next ``after`` months.
    Months without all of these inside the span give no rows; a person's
    missing month counts as no row, not as zero pay.
    """
    first, last = (shift_month_text(span[0], 1 - before), shift_month_text(span[1], after)) if span else ("1", "0")
    by_person = Window.partitionBy(PERSON).orderBy(month_index(MONTH))
    known, later = by_person.rangeBetween(1 - before, 0), by_person.rangeBetween(1, after)
    rows = panel.where(F.col(PERSON).isNotNull()).select(
        PERSON,
        MONTH,
        "grupo_ocupacao",
        F.col(GROSS).alias("gross"),
        F.count("*").over(known).alias("months_paid"),
        F.avg(GROSS).over(known).alias("gross_mean"),
        F.sum(F.col("tem_afastamento").cast("bigint")).over(known).alias("months_on_leave"),
        F.sum("qtd_observacoes").over(known).alias("notes"),
        F.count("*").over(later).alias("months_paid_after"),
        F.avg(GROSS).over(later).alias("gross_mean_after"),
    )
    return rows.where(F.col(MONTH).between(first, last))


# --- income estimates ----------------------------------------------------------------------


def gross_pay_forecast(payroll: DataFrame, month: str | None = None) -> DataFrame:
    """Each person's gross pay in ``month`` (by default the latest) as earlier months foretell it, and as it was.

    A person's next monthly change is estimated from their last one by a line
    fitted over all persons and all months before ``month``; someone without a
    last change gets the mean one. The latest gross grows by it for every
    month that has passed since.
    """
    month = month or payroll.agg(F.max(MONTH)).first()[0] or ""
    person = strip_blanks(F.col(PERSON))
    paid = (
        payroll.where(F.col(MONTH) <= month)
        .select(person.alias(PERSON), MONTH, parse_amount("remuneracao_basica_bruta_r").alias("gross"))
        .where(F.col(PERSON).isNotNull() & F.col("gross").isNotNull())
        .groupBy(PERSON, MONTH)
        .agg(F.max("gross").alias("gross"))
    )
    in_order = Window.partitionBy(PERSON).orderBy(MONTH)
    gap = months_between_text(F.col(MONTH), F.lag(MONTH).over(in_order))
    base = F.lag("gross").over(in_order)
    change = F.when(base > 0, (F.col("gross") / base - 1) / gap)
    usual = lambda c: F.when(F.abs(c) <= USUAL_CHANGE, c)
    earlier = paid.where(F.col(MONTH) < month).withColumn("change", usual(change))
    steps = earlier.select("change", F.lag("change").over(in_order).alias("before"))
    line = steps.agg(F.regr_slope("change", "before"), F.regr_intercept("change", "before"), F.avg("change")).first()
    slope, intercept, mean = (float(x or 0.0) for x in line)
    foretold = F.coalesce(F.lit(intercept) + F.lit(slope) * F.col("latest.change"), F.lit(mean))
    growth = F.greatest(F.lit(-USUAL_CHANGE), F.least(F.lit(USUAL_CHANGE), foretold))
    latest = earlier.groupBy(PERSON).agg(F.max(F.struct(MONTH, "gross", "change")).alias("latest"))
    passed = months_between_text(F.lit(month), F.col(f"latest.{MONTH}"))
    actual = paid.where(F.col(MONTH) == month).select(PERSON, F.col("gross").alias("gross_actual"))
    return latest.join(actual, PERSON, "left").select(
        PERSON,
        F.lit(month).alias(MONTH),
        F.col("latest.gross").alias("gross_last"),
        F.round(F.col("latest.gross") * (1 + growth * passed), 2).alias("gross_forecast"),
        "gross_actual",
    )


# --- drift ----------------------------------------------------------------------------------


def _edges(rows: DataFrame) -> dict[str, list[float]]:
    """Values that part each amount of ``rows`` into ten bins of equal size: at most nine per amount.

    Values are ranked over all tasks, so no amount's values meet in one of them.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in amount_names()]))
    values = rows.select(named.alias("f"), F.xxhash64(KEY).alias("tie")).select("f.*", "tie").where("value is not null")
    ranked, segments = rank_within_groups(values, ["feature"], ["value", "tie"])
    sizes = segments.groupBy("feature").agg(F.sum("_cnt").alias("n"))
    wanted = sizes.select("feature", F.explode(F.expr(f"transform(sequence(1, {PARTS - 1}), k -> (k * n + {PARTS - 1}) div {PARTS} - 1)")).alias("_rank"))
    out: dict[str, list[float]] = {c: [] for c in amount_names()}
    for r in join_null_safe(ranked, wanted, ["feature", "_rank"]).select("feature", "value").collect():
        out[r.feature].append(r.value)
    return out


def population_stability(panel: DataFrame, baseline: str = "2025-09") -> DataFrame:
    """How far each month's amounts and occupations lie from those of the month ``baseline``.

    The index sums, over bins, the difference of both months' shares times the
    logarithm of their ratio. Amounts are binned at the baseline's tenths;
    every occupation, and null, is a bin of its own. 0 means no drift.
    """
    def binned(name: str, edges: list[float]) -> Column:
        below = [F.when(F.col(name) > e, 1).otherwise(0) for e in edges]
        return F.when(F.col(name).isNotNull(), sum(below, F.lit(0)).cast("string"))

    bins = {name: binned(name, edges) for name, edges in _edges(panel.where(F.col(MONTH) == baseline)).items()}
    bins["grupo_ocupacao"] = F.col("grupo_ocupacao")
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), b.alias("bin")) for n, b in bins.items()]))
    counts = panel.select(MONTH, named.alias("f")).groupBy(MONTH, "f.feature", "f.bin").agg(F.count("*").alias("n"))
    months = counts.groupBy(MONTH, "feature").agg(F.sum("n").alias("rows"))
    expected = counts.where(F.col(MONTH) == baseline)
    every = months.select(MONTH, "feature").join(expected.select("feature", "bin", F.col("n").alias("e")), "feature")
    both = counts.select(MONTH, "feature", "bin", "n", F.lit(0).alias("e")).unionByName(every.withColumn("n", F.lit(0)))
    both = both.groupBy(MONTH, "feature", "bin").agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
    base = expected.groupBy("feature").agg(F.sum("n").alias("base"))
    both = both.join(months, [MONTH, "feature"]).join(base, "feature", "left")
    share = lambda n, rows: F.greatest(F.coalesce(F.col(n) / F.col(rows), F.lit(0.0)), F.lit(LEAST_SHARE))
    a, e = share("n", "rows"), share("e", "base")
    return both.groupBy(MONTH, "feature").agg(F.first("rows").alias("rows"), F.sum((a - e) * F.ln(a / e)).alias("stability_index"))


# --- payroll survival ------------------------------------------------------------------------


def payroll_survival(panel: DataFrame, newest: str | None) -> DataFrame:
    """Per occupation, the share of persons still on the payroll after so many months.

    A person counts under the occupation of their first month, from then to
    their last one; whoever is paid in the month ``newest`` has not left. The
    share is the product, month by month, of those who stayed among those who
    could have left (the Kaplan-Meier estimate).
    """
    persons = panel.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.min(F.struct(MONTH, "grupo_ocupacao")).alias("first"), F.max(MONTH).alias("last")
    )
    stays = persons.select(
        "first.grupo_ocupacao",
        (months_between_text(F.col("last"), F.col(f"first.{MONTH}")) + 1).alias("month_number"),
        (F.col("last") < F.lit(newest)).alias("left"),
    )
    ended = stays.groupBy("grupo_ocupacao", "month_number").agg(F.count("*").alias("n"), F.count_if("left").alias("exits"))
    # months in which nobody's stay ended are rows too
    longest = ended.groupBy("grupo_ocupacao").agg(F.max("month_number").alias("longest"))
    every = longest.select("grupo_ocupacao", F.explode(F.expr("sequence(1, longest)")).alias("month_number"), F.lit(0).alias("n"), F.lit(0).alias("exits"))
    ended = ended.unionByName(every).groupBy("grupo_ocupacao", "month_number").agg(F.sum("n").alias("n"), F.sum("exits").alias("exits"))
    by_group = Window.partitionBy("grupo_ocupacao")
    at_risk = F.sum("n").over(by_group.orderBy(F.desc("month_number")))
    kept = ended.withColumn("at_risk", at_risk)
    stayed = F.collect_list(1 - F.col("exits") / F.col("at_risk")).over(by_group.orderBy("month_number"))
    return kept.select(
        "grupo_ocupacao",
        F.col("month_number").cast("int").alias("month_number"),
        "at_risk",
        "exits",
        F.aggregate(stayed, F.lit(1.0), lambda p, x: p * x).alias("survival"),
    )


# --- expected results as SQL (DuckDB) ---------------------------------------------------

_MONTH_NUMBER = "CAST(substr({0}, 1, 4) AS INTEGER) * 12 + CAST(substr({0}, 6, 2) AS INTEGER)"

CREDIT_TRAINING_SET_SQL = f"""
WITH g AS (SELECT *, {_MONTH_NUMBER.format("posicao")} AS m FROM ({GOLD_PORTAL_HISTORY_SQL}) WHERE id_servidor_portal IS NOT NULL),
span AS (SELECT min({_MONTH_NUMBER.format("posicao")}) AS lo, max({_MONTH_NUMBER.format("posicao")}) AS hi FROM payroll_lines)
SELECT a.id_servidor_portal, a.posicao, any_value(a.grupo_ocupacao) AS grupo_ocupacao, any_value(a.{GROSS}) AS gross,
       count(*) FILTER (b.m <= a.m) AS months_paid, avg(b.{GROSS}) FILTER (b.m <= a.m) AS gross_mean,
       CAST(sum(b.tem_afastamento) FILTER (b.m <= a.m) AS BIGINT) AS months_on_leave,
       CAST(sum(b.qtd_observacoes) FILTER (b.m <= a.m) AS BIGINT) AS notes,
       count(*) FILTER (b.m > a.m) AS months_paid_after, avg(b.{GROSS}) FILTER (b.m > a.m) AS gross_mean_after
FROM g a JOIN g b ON a.id_servidor_portal = b.id_servidor_portal AND b.m BETWEEN a.m - 2 AND a.m + 3, span
WHERE a.m - 2 >= lo AND a.m + 3 <= hi
GROUP BY a.id_servidor_portal, a.posicao"""

PAYROLL_SURVIVAL_SQL = f"""
WITH g AS (SELECT *, {_MONTH_NUMBER.format("posicao")} AS m FROM ({GOLD_PORTAL_HISTORY_SQL}) WHERE id_servidor_portal IS NOT NULL),
p AS (SELECT id_servidor_portal, max(m) - min(m) + 1 AS d, max(m) < (SELECT max(m) FROM g) AS gone,
             (SELECT h.grupo_ocupacao FROM g h WHERE h.id_servidor_portal = g.id_servidor_portal AND h.m = min(g.m)) AS grp
      FROM g GROUP BY id_servidor_portal),
k AS (SELECT grp, unnest(range(1, max(d) + 1)) AS k FROM p GROUP BY grp),
r AS (SELECT k.grp, k.k, count(*) FILTER (p.d >= k.k) AS at_risk, count(*) FILTER (p.d = k.k AND p.gone) AS exits
      FROM k JOIN p ON p.grp IS NOT DISTINCT FROM k.grp GROUP BY k.grp, k.k)
SELECT grp AS grupo_ocupacao, CAST(k AS INTEGER) AS month_number, at_risk, exits,
       product(1 - exits / at_risk) OVER (PARTITION BY grp ORDER BY k) AS survival
FROM r"""

"""Line-level profiles of the landed domains: IDs, amounts and repeats.

Wide per-month profiles are computed as one aggregate with many
``count_if`` columns and unpivoted afterwards, so each input is scanned once
and only a handful of rows per month cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.functions.amounts import amount_is_unparsable, parse_amount
from monthpanel.functions.ids import id_format, normalize_id
from monthpanel.functions.periods import month_start
from monthpanel.functions.text import upper_label
from monthpanel.operators.sqlparts import amount_sql, cpf_norm_sql
from monthpanel.operators.standardize import cpf_key
from monthpanel.specs import KEY, MONTH, PAYROLL, REGISTRY, DomainSpec


def normalize_ids(frames: dict[DomainSpec, DataFrame]) -> DataFrame:
    """Every distinct non-null ID spelling and its join key."""
    texts = None
    for spec, df in frames.items():
        t = df.select(spec.id_text(df).alias("id_text"))
        texts = t if texts is None else texts.unionByName(t)
    return (
        texts.where(F.col("id_text").isNotNull())
        .distinct()
        .select("id_text", normalize_id("id_text").alias(KEY))
    )


def id_format_profile(frames: dict[DomainSpec, DataFrame]) -> DataFrame:
    """Lines per domain, month and ID spelling class."""
    out = None
    for spec, df in frames.items():
        part = (
            df.select(MONTH, id_format(spec.id_text(df)).alias("id_format"))
            .groupBy(MONTH, "id_format")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(spec.name).alias("domain"), MONTH, "id_format", "lines")
        )
        out = part if out is None else out.unionByName(part)
    return out


def masked_id_collisions(payroll: DataFrame) -> DataFrame:
    """Payroll keys that two or more portal persons share within a month.

    The distinct count is planned by Spark as two aggregation steps, the
    first keyed by (key, portal number), so a key shared by thousands of
    persons is spread over many tasks before its final count.
    """
    return (
        payroll.select(MONTH, cpf_key(PAYROLL, payroll).alias(KEY), "id_servidor_portal")
        .where(F.col(KEY).isNotNull())
        .groupBy(MONTH, KEY)
        .agg(
            F.count_distinct("id_servidor_portal").alias("persons"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("persons") >= 2)
    )


def parse_amounts(payroll: DataFrame, spec: DomainSpec = PAYROLL) -> DataFrame:
    """Every distinct non-null money text of payroll and its value."""
    texts = payroll.select(
        F.explode(F.array(*[F.col(c) for c in spec.all_amount_columns])).alias("amount_text")
    )
    return (
        texts.where(F.col("amount_text").isNotNull())
        .distinct()
        .select("amount_text", parse_amount("amount_text").alias("amount_num"))
    )


def amount_parse_failures(payroll: DataFrame, spec: DomainSpec = PAYROLL) -> DataFrame:
    """Unparsable and dot-only money texts per month and payroll column."""
    aggs = []
    for c in spec.all_amount_columns:
        col = F.col(c)
        aggs.append(F.count_if(amount_is_unparsable(col)).alias(f"u__{c}"))
        aggs.append(F.count_if(col.contains(".") & ~col.contains(",")).alias(f"d__{c}"))
    wide = payroll.groupBy(MONTH).agg(*aggs)
    pairs = ", ".join(f"'{c}', `u__{c}`, `d__{c}`" for c in spec.all_amount_columns)
    n = len(spec.all_amount_columns)
    return wide.select(
        MONTH, F.expr(f"stack({n}, {pairs}) AS (amount_column, unparsable, dot_only)")
    )


def occupation_labels(registry: DataFrame, spec: DomainSpec = REGISTRY) -> DataFrame:
    """Every distinct raw job title and the group label gold uses."""
    return (
        registry.select(spec.occupation_text(registry).alias("occupation_text"))
        .where(F.col("occupation_text").isNotNull())
        .distinct()
        .select("occupation_text", upper_label("occupation_text").alias("grupo_ocupacao"))
    )


def payroll_duplicate_conflicts(payroll: DataFrame, spec: DomainSpec = PAYROLL) -> DataFrame:
    """Person-months whose several payroll lines disagree on amounts.

    First count lines per distinct amount tuple, then count tuples per key:
    both steps combine map-side, so a hot key never lands whole on one task.
    """
    nums = [parse_amount(c).alias(f"{c}_num") for c in spec.amount_columns]
    per_tuple = (
        payroll.select(MONTH, cpf_key(spec, payroll).alias(KEY), *nums)
        .where(F.col(KEY).isNotNull())
        .groupBy(MONTH, KEY, *[f"{c}_num" for c in spec.amount_columns])
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_tuple.groupBy(MONTH, KEY)
        .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("amount_sets"))
        .where((F.col("lines") >= 2) & (F.col("amount_sets") >= 2))
    )


def repeated_lines_by_file(frames: list[DataFrame]) -> DataFrame:
    """Lines, distinct lines and exact repeats per landed file."""
    out = None
    for df in frames:
        part = (
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("file_id")
            .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
            .select(
                "file_id", "lines", "distinct_lines",
                (F.col("lines") - F.col("distinct_lines")).alias("repeated"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def month_grid(spark: SparkSession, frames: list[DataFrame], months: list[str] | None) -> DataFrame:
    """Every month from the least to the greatest posicao of the frames."""
    if months is not None:
        return spark.createDataFrame([(m,) for m in months], f"{MONTH} string")
    bounds = None
    for df in frames:
        b = df.select(MONTH)
        bounds = b if bounds is None else bounds.unionByName(b)
    span = bounds.agg(F.min(MONTH).alias("lo"), F.max(MONTH).alias("hi"))
    seq = F.sequence(month_start("lo"), month_start("hi"), F.expr("INTERVAL 1 MONTH"))
    return span.select(F.explode(F.transform(seq, lambda d: F.date_format(d, "yyyy-MM"))).alias(MONTH))


def period_coverage(
    frames: dict[DomainSpec, DataFrame], months: list[str] | None = None
) -> DataFrame:
    """Lines and distinct persons per month and domain, 0 for gaps."""
    spark = next(iter(frames.values())).sparkSession
    grid = month_grid(spark, list(frames.values()), months)
    out = None
    for spec, df in frames.items():
        counts = (
            df.select(MONTH, cpf_key(spec, df).alias(KEY))
            .groupBy(MONTH)
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(KEY).alias("persons"))
        )
        part = grid.join(counts, MONTH, "left").select(
            MONTH,
            F.lit(spec.name).alias("domain"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_reason(payroll: DataFrame, spec: DomainSpec = PAYROLL) -> F.Column:
    """Why a payroll line cannot go on to silver, or null when it can."""
    cpf = F.col("cpf")
    bad_amount = F.lit(False)
    for c in spec.all_amount_columns:
        bad_amount = bad_amount | amount_is_unparsable(F.col(c))
    return (
        F.when(cpf.isNull() | (F.trim(cpf) == ""), F.lit("missing_id"))
        .when(~cpf.rlike("[0-9]"), F.lit("no_digits"))
        .when(bad_amount, F.lit("bad_amount"))
    )


def split_quarantine(payroll: DataFrame, spec: DomainSpec = PAYROLL) -> tuple[DataFrame, DataFrame]:
    """(lines that go on unchanged, quarantined lines with their reason)."""
    tagged = payroll.withColumn("_reason", quarantine_reason(payroll, spec))
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    held = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, held


# --- expected results as SQL (DuckDB) ---------------------------------------------------

_ID_TEXTS = """
  SELECT 'remuneracao' AS domain, posicao, cpf AS id_text, * EXCLUDE (posicao) FROM payroll_lines
  UNION ALL BY NAME SELECT 'cadastro', posicao, coalesce(cpf, cpf_servidor), * EXCLUDE (posicao)
    FROM registry_lines
  UNION ALL BY NAME SELECT 'afastamento', posicao, cpf, * EXCLUDE (posicao) FROM leave_lines
  UNION ALL BY NAME SELECT 'observacoes', posicao, cpf, * EXCLUDE (posicao) FROM note_lines"""

_IDS = """
  SELECT 'remuneracao' AS domain, posicao, cpf AS id_text FROM payroll_lines
  UNION ALL SELECT 'cadastro', posicao, coalesce(cpf, cpf_servidor) FROM registry_lines
  UNION ALL SELECT 'afastamento', posicao, cpf FROM leave_lines
  UNION ALL SELECT 'observacoes', posicao, cpf FROM note_lines"""

NORMALIZE_IDS_SQL = f"""
SELECT DISTINCT id_text, {cpf_norm_sql('id_text')} AS cpf_norm
FROM ({_IDS}) WHERE id_text IS NOT NULL"""

ID_FORMAT_PROFILE_SQL = f"""
SELECT domain, posicao, CASE
    WHEN t IS NULL OR t = '' THEN 'null'
    WHEN contains(t, '*') THEN 'masked'
    WHEN regexp_full_match(t, '[0-9]{{3}}\\.[0-9]{{3}}\\.[0-9]{{3}}-[0-9]{{2}}') THEN 'formatted'
    WHEN regexp_full_match(t, '[0-9]{{11}}') THEN 'bare'
    WHEN regexp_full_match(t, '[0-9]{{1,10}}') THEN 'short'
    WHEN NOT regexp_matches(t, '[0-9]') THEN 'no_digits'
    ELSE 'other' END AS id_format, count(*) AS lines
FROM (SELECT domain, posicao, regexp_replace(id_text, '^[ \\t]+|[ \\t]+$', '', 'g') AS t FROM ({_IDS}))
GROUP BY ALL"""

MASKED_ID_COLLISIONS_SQL = f"""
SELECT posicao, {cpf_norm_sql('cpf')} AS cpf_norm, count(DISTINCT id_servidor_portal) AS persons,
       count(*) AS lines
FROM payroll_lines WHERE cpf IS NOT NULL GROUP BY ALL HAVING count(DISTINCT id_servidor_portal) >= 2"""

_AMOUNT_TEXTS = " UNION ALL ".join(
    f"SELECT posicao, '{c}' AS amount_column, {c} AS t FROM payroll_lines" for c in PAYROLL.all_amount_columns
)

PARSE_AMOUNTS_SQL = f"""
SELECT DISTINCT t AS amount_text, {amount_sql('t')} AS amount_num
FROM ({_AMOUNT_TEXTS}) WHERE t IS NOT NULL"""

AMOUNT_PARSE_FAILURES_SQL = f"""
SELECT posicao, amount_column,
       count(*) FILTER (WHERE t IS NOT NULL AND {amount_sql('t')} IS NULL) AS unparsable,
       count(*) FILTER (WHERE contains(t, '.') AND NOT contains(t, ',')) AS dot_only
FROM ({_AMOUNT_TEXTS}) GROUP BY ALL"""

OCCUPATION_LABELS_SQL = """
SELECT DISTINCT coalesce(cargo, descricao_cargo) AS occupation_text,
       upper(coalesce(cargo, descricao_cargo)) AS grupo_ocupacao
FROM registry_lines WHERE coalesce(cargo, descricao_cargo) IS NOT NULL"""

PAYROLL_DUPLICATE_CONFLICTS_SQL = f"""
SELECT posicao, cpf_norm, count(*) AS lines,
       count(DISTINCT ({", ".join(amount_sql(c) for c in PAYROLL.amount_columns)})) AS amount_sets
FROM (SELECT *, {cpf_norm_sql('cpf')} AS cpf_norm FROM payroll_lines)
WHERE cpf_norm IS NOT NULL GROUP BY ALL
HAVING count(*) >= 2 AND count(DISTINCT ({", ".join(amount_sql(c) for c in PAYROLL.amount_columns)})) >= 2"""

REPEATED_LINES_BY_FILE_SQL = " UNION ALL ".join(
    "SELECT file_id, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - count(*) AS repeated "
    f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY file_id"
    for t in ("payroll_lines", "registry_lines", "leave_lines", "note_lines")
)

PERIOD_COVERAGE_SQL = f"""
WITH ids AS ({_IDS}),
span AS (SELECT min(posicao) AS lo, max(posicao) AS hi FROM ids),
months AS (SELECT strftime(x, '%Y-%m') AS posicao FROM span,
           range(strptime(lo || '-01', '%Y-%m-%d'), strptime(hi || '-01', '%Y-%m-%d') + INTERVAL 1 DAY,
                 INTERVAL 1 MONTH) t(x)),
doms AS (SELECT * FROM (VALUES ('remuneracao'), ('cadastro'), ('afastamento'), ('observacoes')) d(domain)),
c AS (SELECT domain, posicao, count(*) AS lines, count(DISTINCT {cpf_norm_sql('id_text')}) AS persons
      FROM ids GROUP BY ALL)
SELECT m.posicao, d.domain, coalesce(c.lines, 0) AS lines, coalesce(c.persons, 0) AS persons
FROM months m CROSS JOIN doms d LEFT JOIN c ON c.posicao = m.posicao AND c.domain = d.domain"""

QUARANTINE_ROWS_SQL = f"""
SELECT file_id, posicao, cpf, CASE
    WHEN cpf IS NULL OR trim(cpf) = '' THEN 'missing_id'
    WHEN NOT regexp_matches(cpf, '[0-9]') THEN 'no_digits'
    WHEN {" OR ".join(f"({c} IS NOT NULL AND {amount_sql(c)} IS NULL)" for c in PAYROLL.all_amount_columns)}
      THEN 'bad_amount' END AS reason
FROM payroll_lines WHERE reason IS NOT NULL"""

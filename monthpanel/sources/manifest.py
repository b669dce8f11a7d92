"""Which landed file is which: month and domain from folder and file name.

The manifest is file metadata (one row per landed file), so it stays small
whatever the data volume; it is still computed as Spark expressions so the
same rules run over a listing of millions of files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.specs import DOMAINS, MONTH

# A domain file lives directly in a month folder under the landing root.
MONTH_FOLDER = r"^raw/posicao=([0-9]{4}-[0-9]{2})$"


class DuplicateInputError(ValueError):
    """Two landed files claim the same month and domain."""


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder(path: Column) -> Column:
    """The part of a path before its last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def domain_of(name: Column) -> Column:
    """Domain from a file name, first matching rule wins; accents not folded.

    Lower-cased name contains ``remuneracao``, ``cadastro``, ``afastamento``
    or ``observacao``; or contains ``observ`` and ends in ``.csv``.
    """
    n = F.lower(name)
    return (
        F.when(n.contains("remuneracao"), F.lit("remuneracao"))
        .when(n.contains("cadastro"), F.lit("cadastro"))
        .when(n.contains("afastamento"), F.lit("afastamento"))
        .when(n.contains("observacao"), F.lit("observacoes"))
        .when(n.contains("observ") & n.endswith(".csv"), F.lit("observacoes"))
    )


def classify_files(landed: DataFrame) -> DataFrame:
    """Every landed file with its month folder and domain (null when none)."""
    path = F.col("file_path")
    month = F.regexp_extract(folder(path), MONTH_FOLDER, 1)
    return landed.withColumns(
        {
            MONTH: F.when(month != "", month),
            "domain": domain_of(file_name(path)),
        }
    ).withColumn("domain", F.when(F.col(MONTH).isNotNull(), F.col("domain")))


def file_manifest(landed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Domain files only: ``file_id, posicao, domain, file_path`` (+ ``extra``)."""
    return (
        classify_files(landed)
        .where(F.col("domain").isNotNull())
        .select("file_id", MONTH, "domain", "file_path", *extra)
    )


def duplicate_inputs(manifest: DataFrame) -> DataFrame:
    """Month and domain pairs claimed by more than one file."""
    return (
        manifest.groupBy(MONTH, "domain")
        .agg(F.count(F.lit(1)).alias("files"), F.collect_list("file_path").alias("paths"))
        .where(F.col("files") > 1)
    )


def check_unique_inputs(manifest: DataFrame) -> None:
    """Reject the run when two files share a month and domain."""
    dupes = duplicate_inputs(manifest).collect()
    if dupes:
        detail = "; ".join(f"{r[MONTH]}/{r['domain']}: {list(r['paths'])}" for r in dupes)
        raise DuplicateInputError(f"several files for one month and domain: {detail}")


def expected_inputs(spark: SparkSession, months: list[str]) -> DataFrame:
    """The month x domain grid a run needs (from parameters, not data)."""
    grid = [(m, d.name) for m in months for d in DOMAINS]
    return spark.createDataFrame(grid, f"{MONTH} string, domain string")


def missing_inputs(
    landed: DataFrame, months: list[str], cutoff: datetime | None = None
) -> DataFrame:
    """Expected (month, domain) pairs with no file landed by ``cutoff``."""
    man = file_manifest(landed, ("landed_ts",))
    if cutoff is not None:
        man = man.where(F.col("landed_ts") <= F.lit(cutoff))
    present = man.select(MONTH, "domain").distinct()
    return expected_inputs(landed.sparkSession, months).join(
        present, [MONTH, "domain"], "left_anti"
    )


def reporting_coverage(landed: DataFrame, as_of: str | None = None) -> DataFrame:
    """The four months to report on a day, and how many domains have landed by then.

    Extracts appear about two months late, so the months lie two to five months
    before that of ``as_of`` (by default the UTC day of the newest file).
    """
    day = lambda ts: F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
    run = F.to_date(F.lit(as_of)) if as_of else F.lit(landed.agg(F.max(day("landed_ts"))).first()[0]).cast("date")
    months = landed.sparkSession.range(2, 6).select(
        F.date_format(F.add_months(F.trunc(run, "month"), -F.col("id").cast("int")), "yyyy-MM").alias(MONTH),
        F.col("id").cast("int").alias("months_back"),
    )
    there = file_manifest(landed, ("landed_ts",)).where(day("landed_ts") <= run).select(MONTH, "domain").distinct()
    return months.join(there, MONTH, "left").groupBy(MONTH, "months_back").agg(
        F.count("domain").cast("int").alias("domains_landed")
    )


def late_files(landed: DataFrame) -> DataFrame:
    """Files that landed after a later month of the same domain had landed.

    Per domain, files are ordered by arrival; each file compares its month
    with the months of the files that arrived strictly before it. A domain
    has one file per month, so the compared list is bounded by the number of
    months, not by data volume.
    """
    man = file_manifest(landed, ("landed_ts",))
    earlier = (
        Window.partitionBy("domain")
        .orderBy(F.col("landed_ts"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_prior = man.withColumn("_prior", F.collect_list(F.struct("landed_ts", MONTH)).over(earlier))
    count = F.size(
        F.filter(
            "_prior",
            lambda x: (x["landed_ts"] < F.col("landed_ts")) & (x[MONTH] > F.col(MONTH)),
        )
    ).cast("bigint")
    return (
        with_prior.select("file_id", "domain", MONTH, "landed_ts", count.alias("later_months_before"))
        .where(F.col("later_months_before") > 0)
    )


# --- expected results as SQL (DuckDB) ---------------------------------------------------

_DOMAIN_SQL = """CASE
    WHEN contains(lower(name), 'remuneracao') THEN 'remuneracao'
    WHEN contains(lower(name), 'cadastro') THEN 'cadastro'
    WHEN contains(lower(name), 'afastamento') THEN 'afastamento'
    WHEN contains(lower(name), 'observacao') THEN 'observacoes'
    WHEN contains(lower(name), 'observ') AND suffix(lower(name), '.csv') THEN 'observacoes'
  END"""

DOMAIN_FILES_SQL = f"""
SELECT file_id, regexp_extract(dir, '^raw/posicao=([0-9]{{4}}-[0-9]{{2}})$', 1) AS posicao,
       {_DOMAIN_SQL} AS domain, file_path, landed_ts
FROM (SELECT *, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dir,
             regexp_extract(file_path, '([^/]*)$', 1) AS name FROM landed_files)
WHERE regexp_full_match(dir, 'raw/posicao=[0-9]{{4}}-[0-9]{{2}}') AND {_DOMAIN_SQL} IS NOT NULL"""

FILE_MANIFEST_SQL = f"SELECT file_id, posicao, domain, file_path FROM ({DOMAIN_FILES_SQL})"

REPORTING_COVERAGE_SQL = f"""
WITH run AS (SELECT max(landed_ts AT TIME ZONE 'UTC')::DATE AS day FROM landed_files),
months AS (SELECT strftime(date_trunc('month', day) - to_months(k::INTEGER), '%Y-%m') AS posicao, k::INTEGER AS months_back
           FROM run, range(2, 6) r(k))
SELECT m.posicao, m.months_back, count(DISTINCT f.domain)::INTEGER AS domains_landed
FROM months m LEFT JOIN ({DOMAIN_FILES_SQL}) f USING (posicao) GROUP BY ALL"""

MISSING_INPUTS_SQL = f"""
SELECT m.posicao, d.domain
FROM (SELECT strftime(x, '%Y-%m') AS posicao
      FROM range(DATE '2025-05-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(x)) m,
     (VALUES ('remuneracao'), ('cadastro'), ('afastamento'), ('observacoes')) d(domain)
WHERE NOT EXISTS (SELECT 1 FROM ({DOMAIN_FILES_SQL}) f
                  WHERE f.posicao = m.posicao AND f.domain = d.domain)"""

LATE_FILE_REPORT_SQL = f"""
WITH f AS ({DOMAIN_FILES_SQL})
SELECT a.file_id, a.domain, a.posicao, a.landed_ts AT TIME ZONE 'UTC' AS landed_ts,
       count(*) AS later_months_before
FROM f a JOIN f b ON a.domain = b.domain AND b.posicao > a.posicao AND b.landed_ts < a.landed_ts
GROUP BY ALL"""

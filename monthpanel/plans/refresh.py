"""Layered refresh: landed lines to bronze, silver and gold.

The Spark driver only plans: it looks at the file manifest (one row per landed
file, never per line) to decide which files, header layouts and months a
step touches. Every line moves through Spark writes that replace whole month
partitions, so a rerun, a resumed run or a reload never doubles rows and
never touches months it was not asked to.

Layout of a store (``<store>/<table name>``): bronze and silver have one
month-partitioned table per domain, named ``<layer>_<prefix>_<domain>``;
gold is ``gold_<prefix>_servidor_mensal``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.operators.audit import assert_publishable
from monthpanel.operators.consolidate import decorate_gold, person_month_panel, run_timestamp
from monthpanel.operators.sqlparts import REGISTRY_ID_SQL, WINDOW_BOUNDS_SQL, cpf_norm_sql
from monthpanel.operators.standardize import (
    payroll_survivors,
    registry_survivors,
    silver_leave,
    silver_notes,
)
from monthpanel.operators.window import latest_period, window_bounds
from monthpanel.plans.layers import (
    data_files,
    empty_month,
    empty_partition,
    list_partition_dirs,
    read_months,
    replace_months,
    replace_partitions,
    replace_table,
    table_exists,
)
from monthpanel.sources.headers import file_layouts
from monthpanel.sources.manifest import DOMAIN_FILES_SQL, DuplicateInputError, file_manifest
from monthpanel.specs import (
    DOMAIN_BY_NAME,
    DOMAINS,
    GOLD_DDL,
    LEAVE,
    MONTH,
    NOTES,
    PAYROLL,
    REGISTRY,
    SOURCE_PREFIX,
    DomainSpec,
)

LINEAGE = ("posicao", "source_domain", "source_file", "ingestion_ts")


class HeaderCollisionError(ValueError):
    """A landed file has header fields that clean to an empty or repeated name."""


class MissingInputError(ValueError):
    """A month and domain the run needs has no landed file."""


@dataclass(frozen=True)
class Store:
    """Paths of the stored layers under one root."""

    root: str
    prefix: str = SOURCE_PREFIX

    def table(self, layer: str, domain: str) -> str:
        return os.path.join(self.root, f"{layer}_{self.prefix}_{domain}")

    def bronze(self, spec: DomainSpec) -> str:
        return self.table("bronze", spec.name)

    def silver(self, spec: DomainSpec) -> str:
        return self.table("silver", spec.name)

    @property
    def gold(self) -> str:
        return os.path.join(self.root, f"gold_{self.prefix}_servidor_mensal")

    @property
    def files(self) -> str:
        return os.path.join(self.root, "_bronze_files")

    @property
    def progress(self) -> str:
        return os.path.join(self.root, "_loaded_files")


# --- planning from the manifest -----------------------------------------------------


def plan_files(landed: DataFrame, file_ids: list[int] | None = None,
               months: list[str] | None = None) -> list[dict]:
    """Domain files to load, with their layout; refuses colliding headers.

    One Spark job returns the chosen files' metadata (file_id, domain,
    posicao, file_path, landed_ts, layout_columns and whether the header
    collides); the checks then run on that small list.
    """
    chosen = file_layouts(landed, ("landed_ts",))
    if file_ids is not None:
        chosen = chosen.where(F.col("file_id").isin(list(file_ids)))
    if months is not None:
        chosen = chosen.where(F.col(MONTH).isin(list(months)))
    lay = F.col("layout_columns")
    collides = (F.size(F.array_distinct(lay)) < F.size(lay)) | F.array_contains(lay, "")
    rows = [r.asDict() for r in chosen.withColumn("_collides", collides)
            .orderBy("landed_ts", "file_id").collect()]
    seen: dict[tuple[str, str], str] = {}
    for r in rows:
        key = (r[MONTH], r["domain"])
        if key in seen:
            raise DuplicateInputError(
                f"several files for one month and domain: {key}: {seen[key]}, {r['file_path']}")
        seen[key] = r["file_path"]
    bad = [r["file_path"] for r in rows if r.pop("_collides")]
    if bad:
        raise HeaderCollisionError(f"refusing files whose headers collide: {bad}")
    return rows


def _layout_groups(files: list[dict]) -> dict[tuple[str, tuple[str, ...]], list[dict]]:
    groups: dict[tuple[str, tuple[str, ...]], list[dict]] = {}
    for f in files:
        key = (f["domain"], tuple(f["layout_columns"] or ()))
        groups.setdefault(key, []).append(f)
    return groups


# --- bronze ---------------------------------------------------------------------------


def bronze_frame(lines: DataFrame, files: list[dict], layout: tuple[str, ...], domain: str,
                 run_ts: datetime) -> DataFrame:
    """Lines of some files of one header layout, unchanged, plus lineage.

    Only the layout's own columns are kept (absent header columns are not
    invented); a file without a header line keeps every domain column. All
    values stay text; each line keeps the month it records.
    """
    ids = [f["file_id"] for f in files]
    paths = F.create_map(*[x for f in files for x in (F.lit(f["file_id"]), F.lit(f["file_path"]))])
    names = layout or tuple(lines.columns)
    cols = [c for c in names if c in lines.columns and c not in ("file_id",) + LINEAGE]
    return lines.where(F.col("file_id").isin(ids)).select(
        *[F.col(c).cast("string") for c in cols],
        F.lit(domain).alias("source_domain"),
        paths[F.col("file_id")].alias("source_file"),
        F.lit(run_ts).cast("timestamp").alias("ingestion_ts"),
        F.col(MONTH),
        F.col("file_id"),
    )


def _file_partitions(spark: SparkSession, table: str) -> dict[int, set[str]]:
    """Partition folders of every stored file, from one listing."""
    out: dict[int, set[str]] = {}
    for d in list_partition_dirs(spark, os.path.join(table, f"{MONTH}=*", "file_id=*")):
        out.setdefault(int(d.rstrip("/").rsplit("=", 1)[1]), set()).add(d)
    return out


def stored_files(spark: SparkSession, store: Store) -> dict[tuple[str, str], set[int]]:
    """Files that bronze has taken in for each domain and folder month."""
    out: dict[tuple[str, str], set[int]] = {}
    if table_exists(spark, store.files):
        for r in spark.read.parquet(store.files).collect():
            out.setdefault((r["domain"], r[MONTH]), set()).add(r["file_id"])
    return out


def ingest_bronze(store: Store, lines: dict[str, DataFrame], files: list[dict],
                  run_ts: datetime | None = None) -> list[tuple[str, str]]:
    """Store the given files' lines in bronze, one write per domain and layout.

    Bronze is partitioned by (month, file): a write replaces exactly the
    partitions of its own files, so files never overwrite each other's
    lines, even lines recorded under another file's month. Emptied are the
    partitions that a reloaded file no longer fills, and those of a file that
    another one of the same domain and folder month now replaces. Returns the
    (domain, month) pairs whose bronze changed.
    """
    if not files:
        return []
    spark = next(iter(lines.values())).sparkSession
    ts = run_timestamp(run_ts)
    changed, taken = set(), stored_files(spark, store)
    for (domain, layout), group in _layout_groups(files).items():
        table = store.bronze(DOMAIN_BY_NAME[domain])
        before = _file_partitions(spark, table)
        df = bronze_frame(lines[domain], group, layout, domain, ts)
        held = {d: data_files(spark, d) for f in group for d in before.get(f["file_id"], set())}
        replace_partitions(df, table, [MONTH, "file_id"])
        after = _file_partitions(spark, table)
        for f in group:
            mine = f["file_id"]
            replaced = taken.get((domain, f[MONTH]), set()) - {mine}
            stale = {d for d in before.get(mine, set()) if data_files(spark, d) == held[d]}
            for d in sorted(stale.union(*(after.get(old, set()) for old in replaced))):
                empty_partition(spark, df.drop(MONTH, "file_id").schema, d)
                changed.add((domain, _month_of(d)))
            changed |= {(domain, _month_of(d)) for d in after.get(mine, set())}
    new = [(f["domain"], f[MONTH], f["file_id"]) for f in files if f["file_id"] not in taken.get((f["domain"], f[MONTH]), set())]
    if new:
        log = spark.createDataFrame(new, f"domain string, {MONTH} string, file_id bigint")
        log.coalesce(1).write.mode("append").parquet(store.files)
    return sorted(changed)


def _month_of(folder: str) -> str:
    return folder.rstrip("/").split("/")[-2].split("=", 1)[1]


def bronze_file_counts(spark: SparkSession, store: Store, files: DataFrame | None = None) -> DataFrame:
    """Stored lines per file, read back from the four bronze tables.

    With ``files`` (file_id, domain, posicao, file_path, from the manifest),
    every listed file gets one row with its folder month, with 0 lines when
    it stored none (a header-only file).
    """
    out = None
    for spec in DOMAINS:
        path = store.bronze(spec)
        if not table_exists(spark, path):
            continue
        part = (
            read_months(spark, path)
            .groupBy("file_id", "source_file")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("file_id", F.lit(spec.name).alias("domain"), "source_file", "lines")
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], "file_id bigint, domain string, source_file string, lines bigint")
    if files is None:
        return out
    counts = out.groupBy("file_id").agg(F.sum("lines").alias("lines"))
    return files.join(counts, "file_id", "left").select(
        "file_id", "domain", MONTH, F.col("file_path").alias("source_file"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


# --- silver ---------------------------------------------------------------------------


def silver_frame(spec: DomainSpec, bronze: DataFrame) -> DataFrame:
    """Standardize one domain's bronze lines (any mix of header layouts)."""
    if spec is PAYROLL:
        return payroll_survivors(bronze, PAYROLL, keep_raw=True)
    if spec is REGISTRY:
        return registry_survivors(bronze, REGISTRY)
    if spec is LEAVE:
        return silver_leave(bronze)
    return silver_notes(bronze, NOTES)


def build_silver(spark: SparkSession, store: Store, months: list[str] | None = None) -> None:
    """Rebuild silver for ``months`` (all stored months when ``None``).

    A requested month with no bronze lines is emptied in silver too.
    """
    for spec in DOMAINS:
        src = store.bronze(spec)
        if not table_exists(spark, src):
            continue
        bronze = read_months(spark, src)
        if months is not None:
            bronze = bronze.where(F.col(MONTH).isin(list(months)))
        silver = silver_frame(spec, bronze)
        if months is None:
            replace_table(silver, store.silver(spec))
        else:
            folders = {m: os.path.join(store.silver(spec), f"{MONTH}={m}") for m in sorted(set(months))}
            held = {m: data_files(spark, d) for m, d in folders.items()}
            replace_months(silver, store.silver(spec))
            for m, d in folders.items():
                if data_files(spark, d) == held[m] and table_exists(spark, store.silver(spec)):
                    empty_month(spark, silver.schema, store.silver(spec), m)


# --- gold -------------------------------------------------------------------------------


def stored_domains(spark: SparkSession, store: Store, layer: str = "silver") -> dict[str, DataFrame]:
    out = {}
    for spec in DOMAINS:
        path = store.table(layer, spec.name)
        out[spec.name] = read_months(spark, path)
    return out


def stored_window(spark: SparkSession, store: Store, layer: str = "silver") -> tuple[str, str]:
    """Window anchored on the newest stored payroll month.

    The folders name the months, so only the newest ones are opened, until one has rows.
    """
    path = store.table(layer, PAYROLL.name)
    payroll = read_months(spark, path, f"{MONTH} string")
    folders = list_partition_dirs(spark, os.path.join(path, f"{MONTH}=*"))
    for month in sorted((unquote(d.rsplit("=", 1)[1]) for d in folders), reverse=True):
        newest = payroll.where(F.col(MONTH) == month).limit(1)
        if not newest.isEmpty():
            return window_bounds(latest_period(newest))
    return window_bounds(latest_period(payroll))


def publish_gold(gold: DataFrame, path: str) -> None:
    """Check gold against its dictionary and replace the stored table, or raise and leave it."""
    # kept between the check and the write, so it is built once
    gold = gold.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_publishable(gold)
        replace_table(gold, path)
    finally:
        gold.unpersist()


def build_gold(spark: SparkSession, store: Store, run_ts: datetime | None = None) -> DataFrame:
    """Gold from stored silver over the window; checked, then published."""
    d = stored_domains(spark, store)
    months = stored_window(spark, store)
    panel = person_month_panel(
        d[PAYROLL.name], d[REGISTRY.name], d[LEAVE.name], d[NOTES.name], months
    )
    publish_gold(decorate_gold(panel, store.prefix, run_ts), store.gold)
    return read_months(spark, store.gold, GOLD_DDL)


# --- whole runs --------------------------------------------------------------------------


def required_inputs_present(landed: DataFrame, months: tuple[str, str]) -> None:
    """Raise, before any write, when a window month misses a domain file."""
    from monthpanel.functions.periods import month_range_text
    from monthpanel.sources.manifest import missing_inputs

    gaps = missing_inputs(landed, month_range_text(*months)).collect()
    if gaps:
        raise MissingInputError(
            "missing inputs: " + ", ".join(f"{r[MONTH]}/{r['domain']}" for r in gaps)
        )


def lines_from_landing(spark: SparkSession, landing_root: str, landed: DataFrame,
                       **csv_options) -> dict[str, DataFrame]:
    """Each domain's lines read from the landed CSV files themselves.

    ``landed`` lists the files (paths relative to ``landing_root``); every
    domain's files are read by header layout and unioned by name, giving the
    same shape as the parsed line tables, so :func:`refresh_all` can run from
    raw landings.
    """
    from monthpanel.sources.csv import read_landed_csv

    files = plan_files(landed)
    out = {}
    for spec in DOMAINS:
        mine = [f for f in files if f["domain"] == spec.name]
        if mine:
            out[spec.name] = read_landed_csv(spark, landing_root, mine, **csv_options).drop("source_file")
    return out


def refresh_all(spark: SparkSession, landed: DataFrame, lines: dict[str, DataFrame], store: Store,
                run_ts: datetime | None = None, months: tuple[str, str] | None = None) -> DataFrame:
    """Check inputs, then write bronze, silver and gold; returns stored gold.

    ``months`` is the window of the payroll lines, for callers that know it already.
    """
    months = months or window_bounds(latest_period(lines[PAYROLL.name]))
    required_inputs_present(landed, months)
    files = plan_files(landed)
    ts = run_timestamp(run_ts)
    ingest_bronze(store, lines, files, ts)
    build_silver(spark, store)
    return build_gold(spark, store, ts)


def load_new_files(spark: SparkSession, landed: DataFrame, lines: dict[str, DataFrame],
                   store: Store, cutoffs: list[datetime], fail_after_write_in_run: int | None = None
                   ) -> DataFrame:
    """Incremental bronze loads: run ``i`` stores files landed by ``cutoffs[i]``.

    The progress log (file_id, domain, month, run) is appended after a run's
    bronze writes. A run stopped in between is simply redone: its partition
    replaces are idempotent, so nothing is stored twice.
    ``fail_after_write_in_run`` simulates such a stop (for tests).
    """
    planned = plan_files(landed)
    stored = set()
    if table_exists(spark, store.progress):
        stored = {r.file_id for r in spark.read.parquet(store.progress).select("file_id").collect()}
    for run, cutoff in enumerate(cutoffs, start=1):
        files = [f for f in planned if f["file_id"] not in stored and _landed_by(f, cutoff)]
        if not files:
            continue
        ingest_bronze(store, lines, files)
        if fail_after_write_in_run == run:
            raise RuntimeError(f"stopped after the bronze writes of run {run}")
        log = spark.createDataFrame(
            [(f["file_id"], f["domain"], f[MONTH], run) for f in files],
            "file_id bigint, domain string, posicao string, run int",
        )
        log.write.mode("append").parquet(store.progress)
        stored |= {f["file_id"] for f in files}
    return loaded_files(spark, store)


def _landed_by(f: dict, cutoff: datetime) -> bool:
    """Whether a planned file had landed by ``cutoff`` (an aware datetime).

    Collected timestamps are naive local times, so they are made aware first.
    """
    ts = f["landed_ts"]
    if ts.tzinfo is None:
        ts = ts.astimezone()
    if cutoff.tzinfo is None:
        cutoff = cutoff.astimezone()
    return ts <= cutoff


def loaded_files(spark: SparkSession, store: Store) -> DataFrame:
    """Per stored file: its first run and the bronze lines it holds."""
    runs = spark.read.parquet(store.progress).groupBy("file_id", "domain", MONTH).agg(
        F.min("run").alias("first_run")
    )
    counts = bronze_file_counts(spark, store).select("file_id", "lines")
    return runs.join(counts, "file_id", "left").select(
        "file_id", "domain", MONTH, F.col("first_run").cast("int"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def reload_months(spark: SparkSession, landed: DataFrame, lines: dict[str, DataFrame],
                  store: Store, months: list[str], run_ts: datetime | None = None) -> None:
    """Replace the named months in bronze, silver and gold from their files.

    A named month with no file for a domain becomes empty in that domain.
    Gold is rebuilt when a reloaded month falls inside its window.
    """
    files = plan_files(landed, months=months)
    ts = run_timestamp(run_ts)
    changed = ingest_bronze(store, lines, files, ts)
    have = {(f["domain"], f[MONTH]) for f in files}
    for spec in DOMAINS:
        path = store.bronze(spec)
        if not table_exists(spark, path):
            continue
        gone = [m for m in months if (spec.name, m) not in have]
        schema = read_months(spark, path).drop(MONTH, "file_id").schema if gone else None
        for m in gone:
            for leaf in list_partition_dirs(spark, os.path.join(path, f"{MONTH}={m}", "file_id=*")):
                empty_partition(spark, schema, leaf)
                changed.append((spec.name, m))
    touched = sorted(set(months) | {m for _, m in changed})
    build_silver(spark, store, touched)
    lo, hi = stored_window(spark, store)
    if any(lo <= m <= hi for m in touched) or not table_exists(spark, store.gold):
        build_gold(spark, store, ts)


def register_catalog(spark: SparkSession, store: Store, namespace: str) -> DataFrame:
    """Register every stored layer table in ``namespace`` and list them.

    The namespace is created when missing; table names follow
    ``<layer>_<prefix>_<domain>`` and the gold table's own name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    names = [(f"bronze_{store.prefix}_{s.name}", store.bronze(s)) for s in DOMAINS]
    names += [(f"silver_{store.prefix}_{s.name}", store.silver(s)) for s in DOMAINS]
    names += [(f"gold_{store.prefix}_servidor_mensal", store.gold)]
    for name, path in names:
        if table_exists(spark, path):
            fields = read_months(spark, path).schema.fields
            parts = [MONTH, "file_id"] if name.startswith("bronze_") else [MONTH]
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields if f.name not in parts)
            columns += "".join(f", {p} {'bigint' if p == 'file_id' else 'string'}" for p in parts)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({columns}) USING parquet "
                f"OPTIONS (mergeSchema 'true') PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'"
            )
            # partitions that a rebuild no longer has leave the catalog too
            spark.sql(f"MSCK REPAIR TABLE `{namespace}`.`{name}` SYNC PARTITIONS")
    tables = spark.sql(f"SHOW TABLES IN `{namespace}`").where(~F.col("isTemporary"))
    pat = rf"^(bronze|silver|gold)_{store.prefix}_(.+)$"
    return tables.select(
        F.regexp_extract("tableName", pat, 1).alias("layer"),
        F.regexp_extract("tableName", pat, 2).alias("domain"),
        F.col("tableName").alias("table_name"),
    ).where(F.col("layer") != "")


def catalog_row_counts(spark: SparkSession, tables: DataFrame, namespace: str) -> DataFrame:
    """Rows per month of the tables that :func:`register_catalog` lists, read by name."""
    counts = None
    for t in tables.collect():
        name = f"`{namespace}`.`{t.table_name}`"
        spark.catalog.refreshTable(name)
        rows = spark.table(name).groupBy(MONTH).agg(F.count("*").alias("rows"))
        part = rows.select(F.lit(t.layer).alias("layer"), F.lit(t.domain).alias("domain"), MONTH, "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# --- expected results as SQL (DuckDB) ---------------------------------------------------

_DOMAIN_LINES_SQL = """
  SELECT file_id, count(*) AS n FROM payroll_lines GROUP BY 1
  UNION ALL SELECT file_id, count(*) FROM registry_lines GROUP BY 1
  UNION ALL SELECT file_id, count(*) FROM leave_lines GROUP BY 1
  UNION ALL SELECT file_id, count(*) FROM note_lines GROUP BY 1"""

BRONZE_INGEST_SQL = f"""
SELECT f.file_id, f.domain, f.posicao, f.file_path AS source_file, coalesce(l.n, 0) AS lines
FROM ({DOMAIN_FILES_SQL}) f LEFT JOIN ({_DOMAIN_LINES_SQL}) l USING (file_id)"""

# Runs on the 15th of each month from 2025-07 to 2026-03, 00:00 UTC.
INCREMENTAL_LOAD_SQL = f"""
WITH runs AS (
  SELECT row_number() OVER (ORDER BY t) AS run, t
  FROM (SELECT x AS t FROM range(TIMESTAMP '2025-07-15', TIMESTAMP '2026-03-16', INTERVAL 1 MONTH) r(x)))
SELECT f.file_id, f.domain, f.posicao, CAST(min(r.run) AS INTEGER) AS first_run,
       coalesce(any_value(l.n), 0) AS lines
FROM ({DOMAIN_FILES_SQL}) f JOIN runs r ON (f.landed_ts AT TIME ZONE 'UTC') <= r.t
LEFT JOIN ({_DOMAIN_LINES_SQL}) l USING (file_id)
GROUP BY f.file_id, f.domain, f.posicao"""

RELOAD_MONTHS_SQL = f"""
SELECT f.domain, f.posicao, sum(l.n) AS lines
FROM ({DOMAIN_FILES_SQL}) f JOIN ({_DOMAIN_LINES_SQL}) l USING (file_id)
GROUP BY ALL"""

LAYER_CATALOG_SQL = """
SELECT * FROM (VALUES
  ('bronze', 'remuneracao', 'bronze_siape_remuneracao'), ('bronze', 'cadastro', 'bronze_siape_cadastro'),
  ('bronze', 'afastamento', 'bronze_siape_afastamento'), ('bronze', 'observacoes', 'bronze_siape_observacoes'),
  ('silver', 'remuneracao', 'silver_siape_remuneracao'), ('silver', 'cadastro', 'silver_siape_cadastro'),
  ('silver', 'afastamento', 'silver_siape_afastamento'), ('silver', 'observacoes', 'silver_siape_observacoes'),
  ('gold', 'servidor_mensal', 'gold_siape_servidor_mensal')) t(layer, domain, table_name)"""

_CPF, _REGISTRY_CPF = cpf_norm_sql("cpf"), cpf_norm_sql(REGISTRY_ID_SQL)

LAYER_ROW_COUNTS_SQL = f"""
WITH lines AS (
  SELECT 'remuneracao' AS domain, posicao, {_CPF} AS k, file_id FROM payroll_lines
  UNION ALL SELECT 'cadastro', posicao, {_REGISTRY_CPF}, file_id FROM registry_lines
  UNION ALL SELECT 'afastamento', posicao, NULL, file_id FROM leave_lines
  UNION ALL SELECT 'observacoes', posicao, NULL, file_id FROM note_lines),
kept AS (SELECT lines.* FROM lines JOIN ({DOMAIN_FILES_SQL}) f USING (file_id)),
pay AS (SELECT posicao, count(DISTINCT coalesce(k, '-')) AS rows FROM kept WHERE domain = 'remuneracao' GROUP BY 1)
SELECT 'bronze' AS layer, domain, posicao, count(*) AS rows FROM kept GROUP BY ALL
UNION ALL SELECT 'silver', domain, posicao, CASE WHEN domain IN ('remuneracao', 'cadastro') THEN count(DISTINCT coalesce(k, '-')) ELSE count(*) END FROM kept GROUP BY domain, posicao
UNION ALL SELECT 'gold', 'servidor_mensal', posicao, rows FROM pay, ({WINDOW_BOUNDS_SQL}) WHERE posicao BETWEEN lo AND hi"""

MONTH_SLICE_SQL = f"""
SELECT p.posicao, f.file_path AS source_file, p.cpf, p.nome, p.remuneracao_basica_bruta_r,
       p.remuneracao_apos_deducoes_obrigatorias_r, p.irrf_r, p.demais_deducoes_r,
       p.total_de_verbas_indenizatorias_r
FROM payroll_lines p JOIN landed_files f USING (file_id)
WHERE p.posicao = (SELECT max(posicao) FROM payroll_lines)"""

STREAM_BRONZE_INGEST_SQL = f"SELECT file_id, domain, posicao, lines FROM ({BRONZE_INGEST_SQL})"

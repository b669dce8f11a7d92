"""Runnable jobs: each takes a session and the folder holding the landed
tables (``landed_files``, ``payroll_lines``, ``registry_lines``,
``leave_lines``, ``note_lines``) and returns a DataFrame.

Jobs that store layers write under the session's lake folder
(:func:`monthpanel.session.lake_for`), one store per input folder and job,
and return what they read back.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.functions.periods import month_range_text
from monthpanel.operators import (
    analytics,
    anomaly,
    approx,
    audit,
    credit,
    history,
    identity,
    lineage,
    linkage,
    note_kinds as kinds,
    profiles,
    quality,
    reconcile,
    standardize,
    titles,
)
from monthpanel.operators.consolidate import (
    gold_frame,
    person_month_panel,
    portal_key,
)
from monthpanel.operators.rollups import leave_rollup as _leave_rollup
from monthpanel.operators.rollups import notes_count as _notes_count
from monthpanel.operators.window import latest_period as latest_period_of
from monthpanel.operators.window import (
    latest_period_frame,
    period_shift as _period_shift,
    trailing_window_counts,
    cut_months,
    window_for,
)
from monthpanel.plans import merge, refresh
from monthpanel.streaming import income_alerts
from monthpanel.streaming import ingest as streaming
from monthpanel.plans.layers import read_months, replace_table
from monthpanel.plans.versions import GoldVersions, files_of
from monthpanel.session import lake_for
from monthpanel.sources import headers, manifest
from monthpanel.sources.tables import read_domain, read_table
from monthpanel.specs import (
    DOMAINS,
    GOLD_COLUMNS,
    GOLD_DDL,
    LEAVE,
    NOTES,
    PAYROLL,
    REGISTRY,
    SOURCE_PREFIX,
)


def _domains(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(read_domain(spark, root, d) for d in (PAYROLL, REGISTRY, LEAVE, NOTES))


def gold_window(spark: SparkSession, root: str, prefix: str = SOURCE_PREFIX,
                run_ts: datetime | None = None) -> DataFrame:
    """Gold over the four-month window, not stored (input of the reports)."""
    p, r, lv, n = _domains(spark, root)
    return gold_frame(p, r, lv, n, window_for(p), prefix, run_ts)


def gold_table_path(store: str, prefix: str = SOURCE_PREFIX) -> str:
    return os.path.join(store, f"gold_{prefix}_servidor_mensal")


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Stored gold with the declared schema, in data-dictionary order."""
    return read_months(spark, path, GOLD_DDL).select(*[n for n, _ in GOLD_COLUMNS])


# --- window and rollups ---------------------------------------------------------


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    return latest_period_frame(read_domain(spark, root, PAYROLL))


def period_shift(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return _period_shift(read_domain(spark, root, PAYROLL), k)


def trailing_window(spark: SparkSession, root: str) -> DataFrame:
    frames = {d.name: read_domain(spark, root, d) for d in DOMAINS}
    lo, hi = window_for(frames[PAYROLL.name])
    return trailing_window_counts(frames, lo, hi)


def leave_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _leave_rollup(read_domain(spark, root, LEAVE))


def notes_count(spark: SparkSession, root: str) -> DataFrame:
    return _notes_count(read_domain(spark, root, NOTES))


# --- gold -------------------------------------------------------------------------


def gold_person_month(spark: SparkSession, root: str, prefix: str = SOURCE_PREFIX,
                      run_ts: datetime | None = None) -> DataFrame:
    """Build gold over the window, overwrite the stored table, read it back."""
    gold = gold_window(spark, root, prefix, run_ts)
    path = gold_table_path(lake_for(spark, root, "gold"), prefix)
    refresh.publish_gold(gold, path)
    return read_gold(spark, path)


def gold_full_history(spark: SparkSession, root: str, prefix: str = SOURCE_PREFIX,
                      run_ts: datetime | None = None) -> DataFrame:
    """Gold over every payroll month, stored as its own history table."""
    p, r, lv, n = _domains(spark, root)
    gold = gold_frame(p, r, lv, n, None, prefix, run_ts)
    path = os.path.join(lake_for(spark, root, "gold_history"), f"gold_{prefix}_historico")
    refresh.publish_gold(gold, path)
    return read_gold(spark, path)


def gold_by_portal_id(spark: SparkSession, root: str) -> DataFrame:
    """Window gold keyed by portal person number instead of the ID text."""
    p, r, lv, n = _domains(spark, root)
    return person_month_panel(
        p, r, lv, n, window_for(p), key="id_servidor_portal", key_of=portal_key
    )


def default_publications() -> list[datetime]:
    """The 15th of each month from 2025-12 to 2026-03, 00:00 UTC."""
    return _fifteenths("2025-12", "2026-03")


def gold_versions(spark: SparkSession, root: str, cutoffs: list[datetime] | None = None) -> DataFrame:
    """Gold published for each cutoff from the files landed by then; what all versions hold.

    A run for an earlier time than the current version's changes nothing, so the
    whole series can be repeated.
    """
    store = lake_for(spark, root, "gold_versions")
    versions = GoldVersions(spark, store)
    landed, lines = _landed(spark, root), _lines(spark, root)
    for cutoff in sorted(cutoffs or default_publications()):
        current = versions.all()[-1:]
        if current and current[0].published_for.astimezone() > cutoff:
            continue
        known = [lineage.lines_landed(landed, lines, cutoff)[d.name] for d in (PAYROLL, REGISTRY, LEAVE, NOTES)]
        if known[0].isEmpty():
            continue
        if versions.publish(gold_frame(*known, window_for(known[0])), cutoff):
            versions.register(f"versions_{_tag(store)}")
    return versions.report()


def stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """Window gold as stored for these inputs; built and stored first if there is none or the inputs have changed."""
    versions = GoldVersions(spark, lake_for(spark, root, "gold_current"))
    inputs = files_of(list(_domains(spark, root)))
    current = versions.all()[-1:]
    if not current or current[0].inputs != inputs:
        versions.publish(gold_window(spark, root), inputs=inputs)
    return versions.read(versions.all()[-1])


# --- reports over gold -------------------------------------------------------------


def gold_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.gold_summary(stored_gold(spark, root))


def distinct_persons_by_month(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_persons_by_month(stored_gold(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(stored_gold(spark, root))


def occupation_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.occupation_counts(stored_gold(spark, root))


def top_occupations(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return quality.top_occupations(stored_gold(spark, root), k)


def gold_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return quality.preview(stored_gold(spark, root), n)


# --- files and headers ----------------------------------------------------------------

DEFAULT_MONTHS = ("2025-05", "2025-12")


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Domain files with month and domain; rejects two files per month-domain."""
    man = manifest.file_manifest(_landed(spark, root))
    manifest.check_unique_inputs(man)
    return man


def missing_inputs(spark: SparkSession, root: str, months: list[str] | None = None,
                   cutoff: datetime | None = None, as_of=None) -> DataFrame:
    """Expected month-domain inputs not landed by ``cutoff``.

    The months are given, or derived from an ``as_of`` date (the four months
    ending two months before it), or by default 2025-05 to 2025-12.
    """
    if months is None and as_of is not None:
        from monthpanel.operators.window import reporting_periods

        months = [r[0] for r in reporting_periods(spark, as_of).collect()]
    months = months or month_range_text(*DEFAULT_MONTHS)
    return manifest.missing_inputs(_landed(spark, root), months, cutoff)


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    return manifest.late_files(_landed(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    return headers.header_fields(_landed(spark, root))


def header_collisions(spark: SparkSession, root: str) -> DataFrame:
    return headers.header_collisions(_landed(spark, root))


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    return headers.header_layouts(_landed(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return headers.schema_drift(_landed(spark, root))


def resolve_aliases(spark: SparkSession, root: str) -> DataFrame:
    return headers.resolve_aliases(_landed(spark, root))


# --- line profiles -------------------------------------------------------------------


def _frames(spark: SparkSession, root: str) -> dict:
    return {d: read_domain(spark, root, d) for d in DOMAINS}


def normalize_ids(spark: SparkSession, root: str) -> DataFrame:
    return profiles.normalize_ids(_frames(spark, root))


def id_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.id_format_profile(_frames(spark, root))


def masked_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return profiles.masked_id_collisions(read_domain(spark, root, PAYROLL))


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.parse_amounts(read_domain(spark, root, PAYROLL))


def amount_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return profiles.amount_parse_failures(read_domain(spark, root, PAYROLL))


def occupation_labels(spark: SparkSession, root: str) -> DataFrame:
    return profiles.occupation_labels(read_domain(spark, root, REGISTRY))


def reporting_periods(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return manifest.reporting_coverage(_landed(spark, root), as_of)


def net_pay_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.net_pay_reconciliation(read_table(spark, root, "payroll_statements"))


def payroll_duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.payroll_duplicate_conflicts(read_domain(spark, root, PAYROLL))


def repeated_lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    return profiles.repeated_lines_by_file([read_domain(spark, root, d) for d in DOMAINS])


def period_coverage(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    return profiles.period_coverage(_frames(spark, root), months)


def union_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return standardize.union_snapshots(read_domain(spark, root, REGISTRY))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split payroll into clean lines and a stored quarantine with reasons."""
    store = lake_for(spark, root, "quarantine")
    clean, held = profiles.split_quarantine(read_domain(spark, root, PAYROLL))
    replace_table(held, os.path.join(store, "quarantine_remuneracao"))
    replace_table(clean, os.path.join(store, "clean_remuneracao"))
    stored = read_months(spark, os.path.join(store, "quarantine_remuneracao"), held.schema)
    return stored.select("file_id", "posicao", "cpf", "reason")


# --- audits ---------------------------------------------------------------------------


def join_audit(spark: SparkSession, root: str) -> DataFrame:
    frames = _frames(spark, root)
    months = window_for(frames[PAYROLL])
    p, r, lv, n = (frames[d] for d in (PAYROLL, REGISTRY, LEAVE, NOTES))
    gold_rows = person_month_panel(p, r, lv, n, months).count()
    return audit.join_audit(frames, months, gold_rows)


def gold_contract_check(spark: SparkSession, root: str) -> DataFrame:
    return audit.contract_check(gold_window(spark, root))


FIRST_CUTOFF = datetime(2026, 1, 15, tzinfo=timezone.utc)


def gold_revisions(spark: SparkSession, root: str, since: datetime = FIRST_CUTOFF, until: datetime | None = None) -> DataFrame:
    """What files that landed after ``since`` added to gold or changed in it.

    Only the months that those files touch are built, once without them and once with them.
    """
    landed, lines = _landed(spark, root), _lines(spark, root)
    months = lineage.months_of(lineage.lines_landed(landed, lines, until, since))
    of_months = {name: df.where(F.col("posicao").isin(months)) for name, df in lines.items()}
    versions = [lineage.lines_landed(landed, of_months, by) for by in (since, until)]
    before, after = (person_month_panel(*[v[d.name] for d in (PAYROLL, REGISTRY, LEAVE, NOTES)]) for v in versions)
    return lineage.gold_revisions(before, after)


def gold_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The landed files and raw texts behind every value of window gold."""
    lines = _lines(spark, root)
    months = window_for(lines[PAYROLL.name])
    cut = {name: cut_months(df, *months) for name, df in lines.items()}
    panel = person_month_panel(*[cut[d.name] for d in (PAYROLL, REGISTRY, LEAVE, NOTES)])
    return lineage.gold_lineage(panel, cut, _landed(spark, root))


# --- history ---------------------------------------------------------------------------


def _panel(spark: SparkSession, root: str, window: bool = True) -> DataFrame:
    p, r, lv, n = _domains(spark, root)
    return person_month_panel(p, r, lv, n, window_for(p) if window else None)


def occupation_history(spark: SparkSession, root: str) -> DataFrame:
    return history.occupation_history(read_domain(spark, root, REGISTRY))


def occupation_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.occupation_changes(read_domain(spark, root, REGISTRY))


def tenure_by_person(spark: SparkSession, root: str) -> DataFrame:
    return history.tenure_by_person(read_domain(spark, root, REGISTRY))


def entries_and_exits(spark: SparkSession, root: str) -> DataFrame:
    return history.entries_and_exits(read_domain(spark, root, PAYROLL))


def pay_change_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return history.pay_change(_panel(spark, root, window=False))


def continuous_leave(spark: SparkSession, root: str) -> DataFrame:
    months = window_for(read_domain(spark, root, PAYROLL))
    return history.continuous_leave(read_domain(spark, root, LEAVE), months)


def leave_overlap_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return history.leave_overlap_conflicts(read_domain(spark, root, LEAVE))


def leave_days_by_person_month(spark: SparkSession, root: str) -> DataFrame:
    return history.leave_days(read_domain(spark, root, LEAVE))


def person_window_features(spark: SparkSession, root: str) -> DataFrame:
    return analytics.person_window_features(_panel(spark, root))


# --- analytics ----------------------------------------------------------------------


def agency_headcount(spark: SparkSession, root: str) -> DataFrame:
    return analytics.agency_headcount(read_domain(spark, root, REGISTRY))


def agency_payroll_totals(spark: SparkSession, root: str) -> DataFrame:
    p, r, lv, n = _domains(spark, root)
    months = window_for(p)
    panel = person_month_panel(p, r, lv, n, months)
    return analytics.agency_payroll_totals(panel, cut_months(r, *months))


def paid_without_registry(spark: SparkSession, root: str) -> DataFrame:
    return analytics.paid_without_registry(read_domain(spark, root, PAYROLL), read_domain(spark, root, REGISTRY))


def registry_links(spark: SparkSession, root: str) -> DataFrame:
    return linkage.registry_links(read_domain(spark, root, PAYROLL), read_domain(spark, root, REGISTRY))


def leave_spells(spark: SparkSession, root: str) -> DataFrame:
    return history.leave_spells(read_domain(spark, root, LEAVE))


def leave_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return analytics.leave_by_reason(read_domain(spark, root, LEAVE))


def multi_role_persons(spark: SparkSession, root: str) -> DataFrame:
    return analytics.multi_role_persons(read_domain(spark, root, REGISTRY))


def monthly_payroll_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_payroll_totals(_panel(spark, root, window=False))


def notes_text_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.notes_text_profile(read_domain(spark, root, NOTES))


def pay_percentiles_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pay_percentiles_by_occupation(_panel(spark, root))


def note_kinds(spark: SparkSession, root: str) -> DataFrame:
    return kinds.note_kinds(read_domain(spark, root, NOTES))


def note_pay_effect(spark: SparkSession, root: str) -> DataFrame:
    return kinds.note_pay_effect(read_domain(spark, root, NOTES), _portal_history(spark, root))


# --- credit models -------------------------------------------------------------------------


def _portal_history(spark: SparkSession, root: str) -> DataFrame:
    """The person-month table by portal number over every payroll month."""
    p, r, lv, n = _domains(spark, root)
    return person_month_panel(p, r, lv, n, None, key="id_servidor_portal", key_of=portal_key)


def _payroll_span(spark: SparkSession, root: str) -> tuple[str, str] | None:
    first, last = read_domain(spark, root, PAYROLL).agg(F.min("posicao"), F.max("posicao")).first()
    return (first, last) if first else None


def credit_training_set(spark: SparkSession, root: str) -> DataFrame:
    return credit.credit_training_set(_portal_history(spark, root), _payroll_span(spark, root))


def gross_pay_forecast(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    return credit.gross_pay_forecast(read_domain(spark, root, PAYROLL), month)


def population_stability(spark: SparkSession, root: str, baseline: str = "2025-09") -> DataFrame:
    return credit.population_stability(_panel(spark, root, window=False), baseline)


def payroll_survival(spark: SparkSession, root: str) -> DataFrame:
    span = _payroll_span(spark, root)
    return credit.payroll_survival(_portal_history(spark, root), span and span[1])


# --- estimates and samples ------------------------------------------------------------


def approx_distinct_persons(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_persons(read_domain(spark, root, PAYROLL))


def approx_pay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_pay_quantiles(_panel(spark, root))


def approx_top_occupations(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_occupations(_panel(spark, root))


def sample_gold_by_occupation(spark: SparkSession, root: str, fraction: float = 0.1,
                              seed: int = 42) -> DataFrame:
    sample = approx.sample_by_group(_panel(spark, root), "grupo_ocupacao", fraction, seed)
    return sample.select("cpf_norm", "posicao", "grupo_ocupacao", "remuneracao_basica_bruta_r_num")


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.identity_clusters(_frames(spark, root))


# --- stored layers -----------------------------------------------------------------------


def _lines(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {d.name: read_domain(spark, root, d) for d in DOMAINS}


def _store(spark: SparkSession, root: str, job: str, prefix: str = SOURCE_PREFIX) -> refresh.Store:
    return refresh.Store(lake_for(spark, root, job), prefix)


def _write_silver(spark: SparkSession, root: str, spec, frame: DataFrame) -> DataFrame:
    path = _store(spark, root, "silver").silver(spec)
    replace_table(frame, path)
    return read_months(spark, path, frame.schema)


def silver_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Stored silver payroll: one whole line per key, plus its amounts."""
    lines = read_domain(spark, root, PAYROLL)
    stored = _write_silver(spark, root, PAYROLL, standardize.payroll_survivors(lines, keep_raw=True))
    return stored.select("cpf_norm", "posicao", *standardize.amount_names(PAYROLL))


def silver_registry(spark: SparkSession, root: str) -> DataFrame:
    """Stored silver registry: one line per key with its occupation group."""
    lines = read_domain(spark, root, REGISTRY)
    stored = _write_silver(spark, root, REGISTRY, standardize.registry_survivors(lines))
    return stored.select("cpf_norm", "posicao", "grupo_ocupacao")


def silver_leave(spark: SparkSession, root: str) -> DataFrame:
    stored = _write_silver(spark, root, LEAVE, standardize.silver_leave(read_domain(spark, root, LEAVE)))
    return stored.select("file_id", "posicao", "cpf", "cpf_norm", "descricao_do_afastamento",
                         "tem_afastamento")


def silver_notes(spark: SparkSession, root: str) -> DataFrame:
    stored = _write_silver(spark, root, NOTES, standardize.silver_notes(read_domain(spark, root, NOTES)))
    return stored.select("file_id", "posicao", "cpf_norm", "observacao")


def bronze_ingest(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Store every landed domain file in bronze; returns stored lines per file."""
    store = _store(spark, root, "bronze")
    landed = _landed(spark, root)
    refresh.ingest_bronze(store, _lines(spark, root), refresh.plan_files(landed), run_ts)
    return refresh.bronze_file_counts(spark, store, manifest.file_manifest(landed))


MONTH_SLICE_COLUMNS = (
    "posicao", "source_file", "cpf", "nome", "remuneracao_basica_bruta_r",
    "remuneracao_apos_deducoes_obrigatorias_r", "irrf_r", "demais_deducoes_r",
    "total_de_verbas_indenizatorias_r",
)


def month_slice(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """All bronze payroll lines of one month, queried with SQL over the layer."""
    payroll = read_domain(spark, root, PAYROLL)
    month = month or latest_period_of(payroll)
    store = _store(spark, root, "bronze")
    holding = [r[0] for r in payroll.where(F.col("posicao") == month).select("file_id").distinct().collect()]
    files = [f for f in refresh.plan_files(_landed(spark, root), file_ids=holding) if f["domain"] == PAYROLL.name]
    refresh.ingest_bronze(store, _lines(spark, root), files)
    read_months(spark, store.bronze(PAYROLL)).createOrReplaceTempView("bronze_payroll_layer")
    cols = ", ".join(MONTH_SLICE_COLUMNS)
    return spark.sql(
        f"SELECT {cols} FROM bronze_payroll_layer WHERE posicao = :m", args={"m": month}
    )


def incremental_load(spark: SparkSession, root: str, cutoffs: list[datetime] | None = None
                     ) -> DataFrame:
    """Bronze loaded by a series of runs; only new files are stored each run."""
    store = _store(spark, root, "incremental")
    cutoffs = cutoffs or default_cutoffs()
    return refresh.load_new_files(spark, _landed(spark, root), _lines(spark, root), store, cutoffs)


def default_cutoffs() -> list[datetime]:
    """The 15th of each month from 2025-07 to 2026-03, 00:00 UTC."""
    return _fifteenths("2025-07", "2026-03")


def _fifteenths(first: str, last: str) -> list[datetime]:
    months = month_range_text(first, last)
    return [datetime(int(m[:4]), int(m[5:]), 15, tzinfo=timezone.utc) for m in months]


def reload_months(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """Build all layers twice, then reload the named months; bronze counts back."""
    months = months or ["2025-08", "2025-11"]
    store = _store(spark, root, "reload")
    landed, lines = _landed(spark, root), _lines(spark, root)
    window = window_for(lines[PAYROLL.name])
    for _ in range(2):
        refresh.refresh_all(spark, landed, lines, store, months=window)
    refresh.reload_months(spark, landed, lines, store, months)
    per_file = refresh.bronze_file_counts(spark, store, manifest.file_manifest(landed))
    return (
        per_file.where(F.col("lines") > 0)
        .groupBy("domain", "posicao")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
    )


def end_to_end_refresh(spark: SparkSession, root: str, prefix: str = SOURCE_PREFIX,
                       run_ts: datetime | None = None) -> DataFrame:
    """Landed files to gold and its reports; returns stored gold."""
    store = _store(spark, root, "refresh", prefix)
    gold = refresh.refresh_all(spark, _landed(spark, root), _lines(spark, root), store, run_ts)
    reports = os.path.join(store.root, "reports")
    quality.gold_summary(gold).write.mode("overwrite").parquet(os.path.join(reports, "gold_summary"))
    quality.top_occupations(gold).write.mode("overwrite").parquet(
        os.path.join(reports, "top_occupations"))
    return read_gold(spark, store.gold)


def _namespace(store: refresh.Store) -> str:
    """The catalog namespace of a store's tables."""
    return f"layers_{_tag(store.root)}"


def _tag(folder: str) -> str:
    """A store's input folder as part of a name in the catalog."""
    return os.path.basename(os.path.dirname(folder)).replace("-", "_").replace(".", "_")


def layer_catalog(spark: SparkSession, root: str, prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Register the layers of a full build in a namespace and list them."""
    end_to_end_refresh(spark, root, prefix)
    store = _store(spark, root, "refresh", prefix)
    return refresh.register_catalog(spark, store, _namespace(store))


def layer_row_counts(spark: SparkSession, root: str, prefix: str = SOURCE_PREFIX) -> DataFrame:
    """Rows per month of every stored layer table, each opened by its catalog name."""
    tables = layer_catalog(spark, root, prefix)
    return refresh.catalog_row_counts(spark, tables, _namespace(_store(spark, root, "refresh", prefix)))


# --- month-by-month merges -------------------------------------------------------------


def occupation_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Occupation runs maintained by merging registry months as they landed."""
    out = merge.merge_in_arrival_order(
        spark, _landed(spark, root), read_domain(spark, root, REGISTRY),
        lake_for(spark, root, "occupation_merge"), merge.merge_occupation_month,
    )
    return out.select("cpf_norm", "grupo_ocupacao", "valid_from", "valid_to", "months")


def person_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per person, upserted month by month."""
    out = merge.merge_in_arrival_order(
        spark, _landed(spark, root), read_domain(spark, root, REGISTRY),
        lake_for(spark, root, "profile_merge"), merge.merge_profile_month,
    )
    return out.select("cpf_norm", "first_posicao", "last_posicao", "grupo_ocupacao",
                      "cod_org_lotacao", "months")


# --- streaming ---------------------------------------------------------------------------


def stream_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed files streamed into bronze; stored lines per domain file."""
    store = _store(spark, root, "stream_bronze")
    landed = streaming.table_stream(spark, root, "landed_files")
    streaming.stream_bronze(spark, landed, _lines(spark, root), store,
                            os.path.join(store.root, "_checkpoint"))
    counts = refresh.bronze_file_counts(spark, store, manifest.file_manifest(_landed(spark, root)))
    return counts.select("file_id", "domain", "posicao", "lines")


def stream_leave_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running leave flags and counts from leave lines read as a stream."""
    base = lake_for(spark, root, "stream_leave")
    lines = streaming.table_stream(spark, root, "leave_lines")
    updates = os.path.join(base, "updates")
    streaming.stream_leave_counts(spark, lines, updates, os.path.join(base, "_checkpoint"))
    return streaming.current_leave_counts(spark, updates)


def stream_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold kept current as landed files stream in."""
    store = _store(spark, root, "stream_gold")
    landed = streaming.table_stream(spark, root, "landed_files")
    streaming.stream_gold(spark, landed, _lines(spark, root), store,
                          os.path.join(store.root, "_checkpoint"))
    return streaming.current_gold(spark, store)


def stream_income_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose pay drops sharply or stops, from payroll lines read as a stream."""
    base = lake_for(spark, root, "stream_income_alerts")
    lines = streaming.table_stream(spark, root, "payroll_lines")
    updates = os.path.join(base, "updates")
    income_alerts.stream_income_alerts(lines, updates, os.path.join(base, "_checkpoint"))
    return income_alerts.current_income_alerts(spark, updates)


# --- purpose-built analyses ---------------------------------------------------------------


def pay_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust pay anomaly scores over every payroll month of gold."""
    return anomaly.pay_anomaly_scores(_panel(spark, root, window=False))


def occupation_title_grouping(spark: SparkSession, root: str) -> DataFrame:
    """Registry job titles grouped into standard occupation labels."""
    return titles.occupation_title_grouping(read_domain(spark, root, REGISTRY))

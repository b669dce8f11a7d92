"""Stored layers: reruns, resumed loads, month reloads and refusals."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from monthpanel import jobs
from monthpanel.plans import refresh
from monthpanel.plans.layers import empty_month, read_months, replace_months
from monthpanel.sources.tables import read_domain, read_table
from monthpanel.specs import DOMAINS, LEAVE, NOTES, PAYROLL


def _inputs(spark, root):
    landed = read_table(spark, root, "landed_files")
    lines = {d.name: read_domain(spark, root, d) for d in DOMAINS}
    return landed, lines


def _counts(spark, store):
    return sorted(tuple(r) for r in refresh.bronze_file_counts(spark, store).collect())


def test_bronze_rerun_replaces_months(spark, tiny, tmp_path):
    landed, lines = _inputs(spark, tiny)
    store = refresh.Store(str(tmp_path))
    files = refresh.plan_files(landed)
    refresh.ingest_bronze(store, lines, files)
    first = _counts(spark, store)
    refresh.ingest_bronze(store, lines, files)
    assert _counts(spark, store) == first
    # every file's stored lines equal its domain rows
    for file_id, domain, _, n in first:
        spec = next(d for d in DOMAINS if d.name == domain)
        assert lines[spec.name].where(F.col("file_id") == file_id).count() == n


def test_bronze_keeps_each_layout_columns(spark, tiny, tmp_path):
    landed, lines = _inputs(spark, tiny)
    store = refresh.Store(str(tmp_path))
    refresh.ingest_bronze(store, lines, refresh.plan_files(landed))
    path = store.table("bronze", "cadastro")
    old = spark.read.parquet(f"{path}/posicao=2025-08")
    new = spark.read.parquet(f"{path}/posicao=2025-09")
    assert "cpf" in old.columns and "cpf_servidor" not in old.columns
    assert "cpf_servidor" in new.columns and "cargo" not in new.columns


def test_incremental_resume_after_stop(spark, tiny, tmp_path):
    landed, lines = _inputs(spark, tiny)
    cutoffs = jobs.default_cutoffs()
    store = refresh.Store(str(tmp_path / "a"))
    with pytest.raises(RuntimeError):
        refresh.load_new_files(spark, landed, lines, store, cutoffs, fail_after_write_in_run=3)
    resumed = refresh.load_new_files(spark, landed, lines, store, cutoffs)
    clean = refresh.load_new_files(spark, landed, lines, refresh.Store(str(tmp_path / "b")), cutoffs)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
    assert sorted(r.file_id for r in resumed.collect()) == sorted(set(r.file_id for r in resumed.collect()))
    # a second pass over the same cutoffs stores nothing new
    again = refresh.load_new_files(spark, landed, lines, store, cutoffs)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_reload_spares_other_months(spark, tiny, tmp_path):
    landed, lines = _inputs(spark, tiny)
    store = refresh.Store(str(tmp_path))
    t1 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    refresh.refresh_all(spark, landed, lines, store, t1)
    refresh.reload_months(spark, landed, lines, store, ["2025-08"], t2)
    bronze = read_months(spark, store.bronze(PAYROLL))
    stamps = {r.posicao: r.ingestion_ts for r in bronze.select("posicao", "ingestion_ts").distinct().collect()}
    assert stamps["2025-08"] == t2.replace(tzinfo=None)
    assert all(v == t1.replace(tzinfo=None) for m, v in stamps.items() if m != "2025-08")


def test_reload_empties_a_month_without_file(spark, tiny, tmp_path):
    landed, lines = _inputs(spark, tiny)
    store = refresh.Store(str(tmp_path))
    refresh.refresh_all(spark, landed, lines, store)
    # made-up landing list for the test: the 2025-06 leave file has been withdrawn
    withdrawn = landed.where(~F.col("file_path").contains("202506_Afastamentos"))
    refresh.reload_months(spark, withdrawn, lines, store, ["2025-06"])
    leave = read_months(spark, store.bronze(LEAVE))
    assert leave.where("posicao = '2025-06'").count() == 0
    assert leave.where("posicao = '2025-07'").count() > 0


def test_loading_a_file_again_reads_its_lines_once(spark, tmp_path):
    # made-up payroll lines: the second version of the file no longer has the line of 2025-02
    read = spark.sparkContext.accumulator(0)

    def lines_of(*months):
        def counted(month):
            read.add(1)
            return (1, month, "123")

        rows = spark.sparkContext.parallelize(months).map(counted)
        return {PAYROLL.name: spark.createDataFrame(rows, "file_id long, posicao string, cpf string")}

    file = {"file_id": 1, "domain": PAYROLL.name, "posicao": "2025-01", "file_path": "pay.csv", "layout_columns": None}
    store = refresh.Store(str(tmp_path))
    refresh.ingest_bronze(store, lines_of("2025-01", "2025-02"), [file])
    changed = refresh.ingest_bronze(store, lines_of("2025-01", "2025-01", "2025-03"), [file])
    assert read.value == 5
    assert changed == [(PAYROLL.name, m) for m in ("2025-01", "2025-02", "2025-03")]
    stored = read_months(spark, store.bronze(PAYROLL)).select("posicao").collect()
    assert sorted(r.posicao for r in stored) == ["2025-01", "2025-01", "2025-03"]


def test_window_passes_over_an_emptied_month(spark, tmp_path):
    store = refresh.Store(str(tmp_path))
    silver = spark.createDataFrame([("1", "2025-04"), ("2", "2025-05"), ("3", None)], "cpf_norm string, posicao string")
    replace_months(silver, store.silver(PAYROLL))
    assert refresh.stored_window(spark, store) == ("2025-02", "2025-05")
    empty_month(spark, silver.schema, store.silver(PAYROLL), "2025-05")
    assert refresh.stored_window(spark, store) == ("2025-01", "2025-04")


def test_refresh_is_stable_and_checked(spark, tiny, tmp_path):
    landed, lines = _inputs(spark, tiny)
    store = refresh.Store(str(tmp_path))
    ts = datetime(2026, 3, 1, tzinfo=timezone.utc)
    a = sorted(map(tuple, refresh.refresh_all(spark, landed, lines, store, ts).collect()), key=str)
    b = sorted(map(tuple, refresh.refresh_all(spark, landed, lines, store, ts).collect()), key=str)
    assert a == b
    direct = jobs.gold_window(spark, tiny, run_ts=ts)
    assert sorted(map(tuple, direct.collect()), key=str) == [
        tuple(r) for r in sorted(
            map(tuple, read_months(spark, store.gold).select(*direct.columns).collect()), key=str)
    ]


def test_missing_window_input_raises_before_writes(spark, tiny, tmp_path):
    landed, lines = _inputs(spark, tiny)
    # made-up landing list for the test: the newest notes file never arrived
    partial = landed.where(~F.col("file_path").contains("202512_Observacoes"))
    store = refresh.Store(str(tmp_path / "store"))
    with pytest.raises(refresh.MissingInputError):
        refresh.refresh_all(spark, partial, lines, store)
    assert not (tmp_path / "store").exists()


def test_colliding_headers_are_refused(spark, tmp_path):
    # made-up landing list: a payroll file whose header repeats a column
    landed = spark.createDataFrame(
        [(1, "raw/posicao=2025-01/202501_Remuneracao.csv", 10, datetime(2025, 3, 1), '"CPF";"Cpf"', "ISO-8859-1")],
        "file_id long, file_path string, size_bytes long, landed_ts timestamp, header_line string, encoding string",
    )
    with pytest.raises(refresh.HeaderCollisionError):
        refresh.plan_files(landed)


def test_notes_silver_keeps_text(spark, tiny):
    stored = jobs.silver_notes(spark, tiny)
    src = read_domain(spark, tiny, NOTES)
    assert stored.count() == src.count()
    assert stored.select("observacao").exceptAll(src.select("observacao")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layered_refresh_equals_direct_gold(spark, folder):
    from support import data_dir
    from support import assert_same, duck

    from monthpanel.operators.consolidate import GOLD_WINDOW_PANEL_SQL
    from monthpanel.specs import GOLD_COLUMNS

    root = data_dir(folder)
    gold = jobs.end_to_end_refresh(spark, root)
    assert_same(gold, duck(root), GOLD_WINDOW_PANEL_SQL, [n for n, _ in GOLD_COLUMNS[:11]])

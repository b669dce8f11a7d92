"""Published versions of gold, links between payroll and registry, and absences as wholes."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from support import assert_same, duck

from monthpanel import jobs
from monthpanel.operators import history
from monthpanel.operators.linkage import registry_links
from monthpanel.plans.versions import GoldVersions


def test_versions_of_late_files(spark, tiny):
    rows = jobs.gold_versions(spark, tiny).orderBy("version", "posicao").collect()
    newest = {r.version: r.posicao for r in rows}
    assert list(newest) == list(range(1, len(newest) + 1)) and len(newest) > 1
    assert {r.version for r in rows if r.is_current} == {max(newest)}
    now = {(r.posicao, r.rows, r.persons) for r in rows if r.is_current}
    by_month = jobs.gold_window(spark, tiny).groupBy("posicao").agg(F.count("*"), F.countDistinct("cpf_norm"))
    assert now == {tuple(r) for r in by_month.collect()}
    assert [r.version for r in jobs.gold_versions(spark, tiny).collect() if r.is_current][0] == max(newest)


def test_stored_gold_follows_its_inputs(spark, tiny, tmp_path):
    root = tmp_path / "tables"
    shutil.copytree(tiny, root)
    root.chmod(0o755)
    pay = spark.read.parquet(f"{tiny}/payroll_lines.parquet")
    first = {r.posicao for r in jobs.gold_preview(spark, str(root), 10_000).collect()}
    assert max(first) == "2025-12" and len(jobs.GoldVersions(spark, jobs.lake_for(spark, str(root), "gold_current")).all()) == 1
    jobs.gold_summary(spark, str(root)).collect()
    assert len(jobs.GoldVersions(spark, jobs.lake_for(spark, str(root), "gold_current")).all()) == 1
    (root / "payroll_lines.parquet").chmod(0o644)
    (root / "payroll_lines.parquet").unlink()
    later = pay.where("posicao = '2025-12'").withColumn("posicao", F.lit("2026-01"))
    pay.union(later).write.parquet(str(root / "payroll_lines.parquet"))
    assert {r.posicao for r in jobs.gold_preview(spark, str(root), 10_000).collect()} == first - {min(first)} | {"2026-01"}


def test_links_by_name_and_visible_digits(spark):
    registry = [("01", "1", "111.222.333-44", None, "Ana Lima"), ("01", "2", None, "99988877766", "ANA LIMA"), ("01", "3", None, None, "Rui Sá")]
    registry += [("02", "3", "555.666.777-88", None, None), ("01", "4", "101.202.303-40", None, "Eva Reis"), ("01", "5", "***.000.000-**", None, "SIGILOSO"), ("01", "6", None, None, "Só Um")]
    registry = spark.createDataFrame(registry, "posicao string, id_servidor_portal string, cpf string, cpf_servidor string, nome string")
    cases = {
        ("01", "***.222.333-**", "ANA LIMA"): "1",
        ("01", "***.888.777-**", "ana  lima "): "2",
        ("01", None, "ANA LIMA"): None,
        ("01", "***.666.777-**", "RUI SÁ"): "3",
        ("01", "555.666.000-88", "RUI SÁ"): None,
        ("02", "n/d", "RUI SÁ"): "3",
        ("01", "", "EVA REIS"): None,
        ("02", "777.777.777-77", "EVA REIS"): None,
        ("01", "-", "SÓ UM"): "6",
        ("01", "123.123.123-12", "NINGUÉM"): None,
    }
    payroll = spark.createDataFrame([*cases, *cases, ("01", "111.222.333-44", "ANA LIMA"), ("01", None, "SIGILOSO"), ("01", None, " "), ("01", None, None)], "posicao string, cpf string, nome string")
    got = {(r.posicao, r.cpf, r.nome): r.registry_person for r in registry_links(payroll, registry).collect()}
    assert got == cases


def test_links_name_the_right_person(spark, odd):
    payroll = spark.read.parquet(f"{odd}/payroll_lines.parquet")
    number = F.btrim("id_servidor_portal")
    truth = payroll.groupBy("posicao", "cpf", "nome").agg(F.min(number).alias("is"), F.max(number).alias("max")).where("is = max")
    registered = spark.read.parquet(f"{odd}/registry_lines.parquet").select("posicao", number.alias("is"), F.lit(True).alias("known")).distinct()
    links = jobs.registry_links(spark, odd)
    same = [links.posicao == truth.posicao, links.cpf.eqNullSafe(truth.cpf), links.nome == truth.nome]
    rows = links.join(truth, same).select(truth.posicao, "registry_person", "is").join(registered, ["posicao", "is"], "left").collect()
    linked = [r for r in rows if r.registry_person]
    assert sum(r.registry_person == r["is"] for r in linked) >= 0.98 * len(linked) > 0
    assert sum(r.registry_person is not None for r in rows if r.known) >= 0.95 * sum(bool(r.known) for r in rows)


def test_absences_join_across_months(spark, odd):
    lines = [("a", "2025-01", "30/01/2025", ""), ("a", "2025-02", "30/01/2025", "05/02/2025"), ("a ", "2025-02", "06/02/2025", "06/02/2025"), ("a", "2025-02", "08/02/2025", "09/02/2025")]
    lines += [("a", "2025-02", "08/02/2025", "09/02/2025"), ("b", "2025-02", "31/02/2025", None), ("b", "2025-02", "10/02/2025", "09/02/2025"), (" ", "2025-02", "10/02/2025", None)]
    frame = spark.createDataFrame(lines, "id_servidor_portal string, posicao string, data_inicio_afastamento string, data_fim_afastamento string")
    got = {tuple(r) for r in history.leave_spells(frame).collect()}
    assert got == {("a", date(2025, 1, 30), date(2025, 2, 6), 8, 3, 2), ("a", date(2025, 2, 8), date(2025, 2, 9), 2, 2, 1)}
    assert_same(jobs.leave_spells(spark, odd), duck(odd), history.LEAVE_SPELLS_SQL)

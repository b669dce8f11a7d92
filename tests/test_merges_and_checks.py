"""Month-by-month merges, publication checks and required columns."""

import pytest
from monthpanel.operators.history import occupation_history, person_latest_profile
from monthpanel.operators.standardize import payroll_survivors
from monthpanel.plans import merge
from monthpanel.sources.tables import read_domain
from monthpanel.specs import REGISTRY


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_merge_is_idempotent_and_order_free(spark, tiny, tmp_path):
    reg = read_domain(spark, tiny, REGISTRY)
    months = sorted(r.posicao for r in reg.select("posicao").distinct().collect())
    want = _rows(occupation_history(reg).select("cpf_norm", "grupo_ocupacao", "valid_from", "valid_to", "months"))
    # a late month: 2025-07 arrives last, after a gap has been merged around it; months merged twice
    order = [m for m in months if m != "2025-07"] + ["2025-07", "2025-10"]
    out = None
    for m in order:
        out = merge.merge_occupation_month(spark, reg, m, str(tmp_path))
    got = _rows(out.select("cpf_norm", "grupo_ocupacao", "valid_from", "valid_to", "months"))
    assert got == want


def test_history_merge_splits_runs_on_a_gap(spark, tmp_path):
    # made-up registry lines for one person, with 2025-02 missing at first
    ddl = "posicao string, cpf string, cpf_servidor string, cargo string, descricao_cargo string"
    lines = spark.createDataFrame(
        [("2025-01", "1", None, "A", None), ("2025-02", "1", None, "A", None), ("2025-03", "1", None, "A", None)], ddl)
    for m in ("2025-01", "2025-03"):
        out = merge.merge_occupation_month(spark, lines, m, str(tmp_path))
    assert sorted((r.valid_from, r.valid_to) for r in out.collect()) == [("2025-01", "2025-01"), ("2025-03", "2025-03")]
    out = merge.merge_occupation_month(spark, lines, "2025-02", str(tmp_path))
    assert [(r.valid_from, r.valid_to, r.months) for r in out.collect()] == [("2025-01", "2025-03", 3)]


def test_merge_rewrites_only_buckets_of_changed_persons(spark, tmp_path):
    # made-up registry lines: person 7 gets another occupation, then leaves the month and comes back
    ddl = "posicao string, cpf string, cpf_servidor string, cargo string, descricao_cargo string"
    lines = [(m, str(i), None, "A", None) for m in ("2025-01", "2025-02") for i in range(40)]

    def merged(rows, month="2025-02"):
        out = merge.merge_occupation_month(spark, spark.createDataFrame(rows, ddl), month, str(tmp_path))
        runs = {(r.cpf_norm[-2:], r.grupo_ocupacao, r.valid_from, r.valid_to) for r in out.collect()}
        return runs, {str(f) for f in tmp_path.rglob("*.parquet")}

    merged(lines, "2025-01")
    runs, files = merged(lines)
    assert runs == {(f"{i:02d}", "A", "2025-01", "2025-02") for i in range(40)}
    assert merged(lines) == (runs, files)
    others = [r for r in lines if r[:2] != ("2025-02", "7")]
    changed, new_files = merged([*others, ("2025-02", "7", None, "B", None)])
    assert changed - runs == {("07", "A", "2025-01", "2025-01"), ("07", "B", "2025-02", "2025-02")}
    assert len(new_files - files) == 2  # one bucket of the state and one of the history
    assert merged(others)[0] - runs == {("07", "A", "2025-01", "2025-01")}
    assert merged(lines)[0] == runs
    for month in ("2025-01", "2025-02"):
        left = merged([("2025-03", "1", None, "A", None)], month)[0]
    assert left == set()


def test_profile_merge_equals_full_profile(spark, tiny, tmp_path):
    reg = read_domain(spark, tiny, REGISTRY)
    months = sorted((r.posicao for r in reg.select("posicao").distinct().collect()), reverse=True)
    out = None
    for m in months + months[:2]:
        out = merge.merge_profile_month(spark, reg, m, str(tmp_path))
    cols = ["cpf_norm", "first_posicao", "last_posicao", "grupo_ocupacao", "cod_org_lotacao", "months"]
    assert _rows(out.select(*cols)) == _rows(person_latest_profile(reg).select(*cols))


def test_payroll_without_id_column_raises(spark):
    # made-up payroll lines whose file has no ID column at all
    df = spark.createDataFrame([("2025-01", "1,00")], "posicao string, remuneracao_basica_bruta_r string")
    with pytest.raises(ValueError, match="ID columns"):
        payroll_survivors(df)

import pytest
from support import assert_same, duck

from monthpanel import jobs
from monthpanel.operators.consolidate import (
    GOLD_BY_PORTAL_ID_SQL,
    GOLD_HISTORY_PANEL_SQL,
    GOLD_WINDOW_PANEL_SQL,
    person_month_panel,
)
from monthpanel.operators.window import EmptyPayrollError, window_for
from monthpanel.specs import GOLD_COLUMNS

PANEL = [n for n, _ in GOLD_COLUMNS[:11]]

PAY_DDL = ("posicao string, id_servidor_portal string, cpf string, remuneracao_basica_bruta_r string, "
           "remuneracao_apos_deducoes_obrigatorias_r string, irrf_r string, demais_deducoes_r string, "
           "total_de_verbas_indenizatorias_r string")
REG_DDL = "posicao string, id_servidor_portal string, cpf string, cpf_servidor string, cargo string, descricao_cargo string"
ONE_DDL = "posicao string, id_servidor_portal string, cpf string"


def _scenario(spark):
    """The hand-worked scenario: gross pay only, other amounts empty."""
    pay = [
        ("2025-08", "1", "111.111.111-11", "900,00"),
        ("2025-09", "1", "111.111.111-11", "1.000,00"),
        ("2025-12", "1", "111.111.111-11", "1.234,56"),
        ("2025-12", "1", "11111111111", "1.234,56"),
        ("2025-12", "2", "222", "10.000,00"),
        ("2025-12", "3", None, "5,00"),
        ("2025-12", "3", None, "5,00"),
    ]
    payroll = spark.createDataFrame([p + (None, None, None, None) for p in pay], PAY_DDL)
    registry = spark.createDataFrame([
        ("2025-12", "1", "111.111.111-11", None, "técnico", None),
        ("2025-12", "4", "333.333.333-33", None, "analista", None),
        ("2025-12", "5", None, None, "auditor", None),
        ("2026-01", "1", None, "11111111111", None, "gerente"),
    ], REG_DDL)
    leave = spark.createDataFrame(
        [("2025-12", "1", "11111111111")] * 2 + [("2025-12", "9", None)], ONE_DDL)
    notes = spark.createDataFrame(
        [("2025-12", "2", "000.000.002-22")] * 3 + [("2025-09", "1", "111.111.111-11")], ONE_DDL)
    return payroll, registry, leave, notes


def test_survivor_is_greatest_line(spark):
    rows = [
        ("2025-12", "1", "1", "10,00", "5,00", None, None, None),
        ("2025-12", "1", "1", "10,00", "7,00", None, None, None),
        ("2025-12", "1", "1", None, "99,00", None, None, None),
    ]
    p = spark.createDataFrame(rows, PAY_DDL)
    empty_r = spark.createDataFrame([], REG_DDL)
    empty = spark.createDataFrame([], ONE_DDL)
    out = person_month_panel(p, empty_r, empty, empty).collect()
    assert len(out) == 1
    assert out[0].remuneracao_basica_bruta_r_num == 10.0
    assert out[0].remuneracao_apos_deducoes_obrigatorias_r_num == 7.0


def test_empty_payroll_fails(spark):
    p = spark.createDataFrame([], PAY_DDL)
    with pytest.raises(EmptyPayrollError):
        window_for(p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_matches_sql(spark, folder):
    from support import data_dir

    root = data_dir(folder)
    con = duck(root)
    gold = jobs.gold_person_month(spark, root)
    assert gold.columns == [n for n, _ in GOLD_COLUMNS]
    assert_same(gold, con, GOLD_WINDOW_PANEL_SQL, PANEL)
    assert gold.select("gold_created_ts").distinct().count() == 1
    hist = jobs.gold_full_history(spark, root)
    assert_same(hist, con, GOLD_HISTORY_PANEL_SQL, PANEL)
    assert_same(jobs.gold_by_portal_id(spark, root), con, GOLD_BY_PORTAL_ID_SQL)


def test_gold_keys_are_distinct_payroll_keys(spark, sf001):
    gold = jobs.gold_window(spark, sf001)
    assert gold.count() == gold.select("cpf_norm", "posicao").distinct().count()
    # the flag is 1 exactly when the count is positive
    assert gold.where("(tem_afastamento = 1) <> (qtd_registros_afastamento > 0)").count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from monthpanel.sources.tables import read_domain
    from monthpanel.specs import LEAVE, NOTES, PAYROLL, REGISTRY

    frames = [read_domain(spark, sf001, d) for d in (PAYROLL, REGISTRY, LEAVE, NOTES)]
    months = window_for(frames[0])
    a = person_month_panel(*frames, months)
    b = person_month_panel(*[f.repartition(3).orderBy("nome") for f in frames], months)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

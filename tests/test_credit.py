"""Credit reports, note kinds and the origin of gold, on lines and panels written out by hand."""

import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from support import assert_same, duck

from monthpanel import jobs
from monthpanel.functions.periods import month_range_text
from monthpanel.operators import credit, lineage, note_kinds, reconcile
from monthpanel.operators.consolidate import person_month_panel
from monthpanel.operators.standardize import amount_names
from monthpanel.plans import refresh
from monthpanel.specs import GOLD_AMOUNTS, PAYROLL

SQL = {
    "credit_training_set": credit.CREDIT_TRAINING_SET_SQL,
    "payroll_survival": credit.PAYROLL_SURVIVAL_SQL,
    "note_kinds": note_kinds.NOTE_KINDS_SQL,
    "layer_row_counts": refresh.LAYER_ROW_COUNTS_SQL,
}
PANEL = "id_servidor_portal string, posicao string, grupo_ocupacao string, remuneracao_basica_bruta_r_num double, tem_afastamento int, qtd_observacoes bigint"
PAY = "file_id bigint, posicao string, id_servidor_portal string, cpf string, remuneracao_basica_bruta_r string, remuneracao_apos_deducoes_obrigatorias_r string, irrf_r string, demais_deducoes_r string, total_de_verbas_indenizatorias_r string"
REGISTRY = "file_id bigint, posicao string, cpf string, cpf_servidor string, cargo string, descricao_cargo string"
OTHER = "file_id bigint, posicao string, cpf string"
LANDED = "file_id bigint, file_path string, landed_ts timestamp"


@pytest.mark.parametrize("name", sorted(SQL))
def test_jobs_match_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), SQL[name])


def test_later_lines_change_outcomes_only(spark):
    months = month_range_text("2025-01", "2025-07")
    rows = [("a", m, "X", 100.0 + i, i % 2, 1) for i, m in enumerate(months) if m != "2025-05"]
    rows += [("b", "2025-03", None, None, 0, 0), (None, "2025-03", "X", 5.0, 0, 0)]
    features = lambda extra: {(r[0], r[1]): tuple(r) for r in credit.credit_training_set(spark.createDataFrame(rows + extra, PANEL), ("2025-01", "2025-07")).collect()}
    found = features([])
    assert found["a", "2025-03"] == ("a", "2025-03", "X", 102.0, 3, 101.0, 1, 3, 2, 104.0)
    assert found["b", "2025-03"] == ("b", "2025-03", None, None, 1, None, 0, 0, 0, None)
    assert set(found) == {("a", "2025-03"), ("a", "2025-04"), ("b", "2025-03")}
    later = features([("b", "2025-05", "Y", 70.0, 1, 9)])
    assert later["b", "2025-03"] == found["b", "2025-03"][:8] + (1, 70.0)
    assert credit.credit_training_set(spark.createDataFrame([], PANEL), None).count() == 0


def test_forecast_follows_the_trend_and_ignores_its_own_month(spark):
    rows = []
    for k in range(40):
        for i, m in enumerate(month_range_text("2025-01", "2025-05")):
            rows.append((" 7%02d" % k, m, f"{round((1000 + 10 * k) * (1 + 0.02 * i))},00"))
    rows += [("new", "2025-05", "9,00"), ("one", "2025-04", "500,00"), ("gap", "2025-02", "100,00"), (" ", "2025-02", "1,00"), (None, "2025-02", "1,00"), ("none", "2025-02", "-")]
    schema = "id_servidor_portal string, posicao string, remuneracao_basica_bruta_r string"
    found = {r[0]: r for r in credit.gross_pay_forecast(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {"7%02d" % k for k in range(40)} | {"one", "gap"}
    assert all(abs(found["7%02d" % k].gross_forecast - found["7%02d" % k].gross_actual) < 3 for k in range(40))
    assert found["one"].gross_last == 500 and 505 < found["one"].gross_forecast < 515 and found["one"].gross_actual is None
    assert 104 < found["gap"].gross_forecast < 108
    other = [(a, b, "1,00" if b == "2025-05" else c) for a, b, c in rows]
    again = {r[0]: r.gross_forecast for r in credit.gross_pay_forecast(spark.createDataFrame(other, schema)).collect()}
    assert again == {k: r.gross_forecast for k, r in found.items()}


def test_stability_index_by_hand(spark):
    rng, nums = random.Random(2), amount_names()
    rows = []
    for month, n in (("2025-08", 37), ("2025-09", 23), ("2025-10", 4)):
        for i in range(n):
            values = [rng.choice([None, 1.0, 2.0, float(i), 5.0 * i]) for _ in nums]
            rows.append((str(i), month, *values[:-1], None, rng.choice(["A", "B", None] if month < "2025-10" else ["C"])))
    schema = "cpf_norm string, posicao string, " + ", ".join(f"{c} double" for c in nums) + ", grupo_ocupacao string"
    found = {(r.posicao, r.feature): r for r in credit.population_stability(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 18
    for (month, feature), r in found.items():
        at = schema.split(", ").index(next(c for c in schema.split(", ") if c.startswith(feature + " ")))
        base = [x[at] for x in rows if x[1] == "2025-09"]
        ordered = sorted(v for v in base if v is not None)
        edges = [ordered[math.ceil(k * len(ordered) / 10) - 1] for k in range(1, 10)] if ordered else []
        bin_of = lambda v: v if feature == "grupo_ocupacao" or v is None else sum(e < v for e in edges)
        now, then = [bin_of(x[at]) for x in rows if x[1] == month], list(map(bin_of, base))
        share = lambda values, b: max(values.count(b) / len(values), 0.0001)
        want = sum((share(now, b) - share(then, b)) * math.log(share(now, b) / share(then, b)) for b in {*now, *then})
        assert r.rows == len(now) and abs(r.stability_index - want) < 1e-9


def test_kinds_of_notes(spark):
    texts = ["Devolução em parcela 3 de 12.", " devolução  em\tPARCELA 10 de 2.\n", "A 1.5 b! Só isso?  Fim", None, " ", "x. X. x."]
    notes = spark.createDataFrame([(i // 2, f"2025-0{i + 1}", t) for i, t in enumerate(texts)], "id_servidor_portal long, posicao string, observacao string")
    got = sorted(tuple(r) for r in note_kinds.note_kinds(notes.withColumn("id_servidor_portal", F.col("id_servidor_portal").cast("string"))).collect())
    assert got == [
        ("a #.# b!", 1, 1, "2025-03", "2025-03"),
        ("devolução em parcela # de #.", 2, 1, "2025-01", "2025-02"),
        ("fim", 1, 1, "2025-03", "2025-03"),
        ("só isso?", 1, 1, "2025-03", "2025-03"),
        ("x.", 1, 1, "2025-06", "2025-06"),
    ]


def test_pay_around_notes(spark):
    net = {"a": [100, 150, 110], "b": [100, 130, 100], "c": [100, 100, 120], "d": [0, 5, 5]}
    panel = [(p, m, float(v)) for p, values in net.items() for m, v in zip(month_range_text("2025-01", "2025-03"), values)]
    panel = spark.createDataFrame(panel, "id_servidor_portal string, posicao string, remuneracao_apos_deducoes_obrigatorias_r_num double")
    notes = [("a ", "2025-02", "Paid 1."), ("a", "2025-02", "Paid 2."), ("b", "2025-02", "paid 3. More."), ("d", "2025-02", "paid 4."), (None, "2025-02", "paid 5.")]
    notes = spark.createDataFrame(notes, "id_servidor_portal string, posicao string, observacao string")
    got = {r.kind: (r.cases, round(r.change_in_month, 9), round(r.change_after, 9)) for r in note_kinds.note_pay_effect(notes, panel).collect()}
    assert got == {"paid #.": (2, 0.4, 0.05), "more.": (1, 0.3, 0.0), None: (1, 0.0, 0.2)}


def test_pay_around_notes_reads_notes_once(spark):
    # made-up notes and pay: one person with a note in the middle month
    read = spark.sparkContext.accumulator(0)

    def counted(note):
        read.add(1)
        return note

    notes = spark.createDataFrame(spark.sparkContext.parallelize([("a", "2025-02", "Paid 1.")]).map(counted), "id_servidor_portal string, posicao string, observacao string")
    panel = [("a", "2025-01", 100.0), ("a", "2025-02", 150.0), ("a", "2025-03", 110.0)]
    panel = spark.createDataFrame(panel, "id_servidor_portal string, posicao string, remuneracao_apos_deducoes_obrigatorias_r_num double")
    assert [tuple(r)[:2] for r in note_kinds.note_pay_effect(notes, panel).collect()] == [("paid #.", 1)]
    assert read.value == 1


def test_sums_of_pay_are_exact(spark):
    parts = [("1,12345678", "0,00", "0,00", "0,00", "0,00", "1,12345678"), ("0,10", "0,20", "-0,30", "0", "0", "0,00"), ("100,00", "0", "-10,00", "0", "0", "89,99")]
    parts += [("1,005", "0", "0", "0", "0", "0"), ("9" * 30, "0", "0", "0", "0", "9" * 30), ("1", None, "0", "0", "0", "1"), ("1", "-", "0", "0", "0", "1")]
    names = ", ".join(f"{c} string" for c in (*reconcile.PARTS, reconcile.NET))
    lines = spark.createDataFrame([(i, "2025-09", "p", *x) for i, x in enumerate(parts)], f"line_id long, posicao string, id_servidor_portal string, {names}")
    got = {r[0]: tuple(r)[3:] for r in reconcile.net_pay_reconciliation(lines).collect()}
    assert got == {
        0: (1.12345678, 1.12345678, 0.0, True),
        1: (0.0, 0.0, 0.0, True),
        2: (90.0, 89.99, -0.01, False),
        3: (1.005, 0.0, -1.01, False),
        4: (1e30, 1e30, 0.0, True),
        5: (None, 1.0, None, None),
        6: (None, 1.0, None, None),
    }


@pytest.fixture(scope="module")
def late_file(spark):
    """Lines of two payroll files and a leave file, of which the last two landed later."""
    landed = [(1, "raw/posicao=2025-01/a_Remuneracao.csv", 5), (2, "raw/posicao=2025-02/b_Remuneracao.csv", 20), (3, "raw/posicao=2025-01/c_Afastamentos.csv", 20)]
    landed = spark.createDataFrame([(i, p, datetime(2025, 3, d, tzinfo=timezone.utc)) for i, p, d in landed], LANDED)
    pay = [(1, "2025-01", "p", "1", "10,00", "8,00", "-1,00", "-1,00", None), (1, "2025-01", "p", "1", "10,0", "8,00", "-1,00", "-1,00", None)]
    pay += [(1, "2025-01", "p", "1", "9,00", "8,00", "-1,00", "0,00", None), (1, "2025-01", "q", "2", "7,00", None, None, None, "1,00"), (1, "2025-01", "r", None, "5,00", None, None, None, None)]
    pay += [(2, "2025-02", "r", None, "5,00", None, None, None, None), (2, "2025-02", "q", "2", "7,00", None, None, None, "1,00")]
    lines = {
        "remuneracao": spark.createDataFrame(pay, PAY),
        "cadastro": spark.createDataFrame([(4, "2025-01", "1", None, "Médico", None), (4, "2025-01", None, "1", None, "Zelador")], REGISTRY),
        "afastamento": spark.createDataFrame([(3, "2025-01", "1"), (3, "2025-01", "1"), (3, "2025-01", "9")], OTHER),
        "observacoes": spark.createDataFrame([], OTHER),
    }
    return landed, lines


def test_a_late_file_adds_changes_and_leaves_rows(spark, late_file):
    landed, lines = late_file
    when = [datetime(2025, 3, d, tzinfo=timezone.utc) for d in (10, 30)]
    versions = [person_month_panel(*lineage.lines_landed(landed, lines, t).values()) for t in when]
    got = {tuple(r) for r in lineage.gold_revisions(*versions).collect()}
    assert got == {
        ("00000000001", "2025-01", "changed", "tem_afastamento,qtd_registros_afastamento"),
        ("00000000002", "2025-02", "added", None),
        (None, "2025-02", "added", None),
    }
    assert lineage.months_of(lineage.lines_landed(landed, lines, None, when[0])) == ["2025-01", "2025-02"]
    assert lineage.gold_revisions(versions[1], versions[1]).count() == 0


def test_lines_behind_gold(spark, late_file):
    landed, lines = late_file
    panel = person_month_panel(*lines.values())
    rows = {(r.cpf_norm, r.posicao, r.gold_column, r.source_text): (r.file_id, r.source_file, r.lines) for r in lineage.gold_lineage(panel, lines, landed).collect()}
    one, file = ("00000000001", "2025-01"), "raw/posicao=2025-01/a_Remuneracao.csv"
    assert rows[*one, "remuneracao_basica_bruta_r_num", "10,00"] == rows[*one, "remuneracao_basica_bruta_r_num", "10,0"] == (1, file, 1)
    assert rows[*one, "irrf_r_num", "-1,00"] == rows[*one, "total_de_verbas_indenizatorias_r_num", None] == (1, file, 2)
    assert rows[*one, "grupo_ocupacao", "Médico"] == (4, None, 1) and (*one, "grupo_ocupacao", "Zelador") not in rows
    assert rows[*one, "qtd_registros_afastamento", None] == (3, "raw/posicao=2025-01/c_Afastamentos.csv", 2)
    assert sum(k[0] is None for k in rows) == 10 and len(rows) == 28


def test_lines_behind_gold_are_moved_once(spark, late_file):
    landed, lines = late_file
    # made-up payroll lines: zero and minus zero are the same amount, and a null ID is a key too
    amounts = [f"{c} string" for c in GOLD_AMOUNTS]
    pay = [(1, "2025-01", "1", "0,00"), (1, "2025-01", "1", "-0,00"), (1, "2025-01", None, "5"), (1, "2025-01", None, "7"), (1, "2025-01", None, "7")]
    pay = spark.createDataFrame([(*p, None, None, None, None) for p in pay], ", ".join(["file_id long, posicao string, cpf string", *amounts]))
    lines = {**lines, PAYROLL.name: pay}
    found = lineage.gold_lineage(person_month_panel(*lines.values()), lines, landed)
    rows = {(r.cpf_norm, r.source_text, r.lines) for r in found.where(F.col("gold_column") == f"{GOLD_AMOUNTS[0]}_num").collect()}
    assert rows == {("00000000001", "0,00", 1), ("00000000001", "-0,00", 1), (None, "7", 2)}
    above, union, _ = found._jdf.queryExecution().executedPlan().toString().partition("Union")
    assert union and not [x for x in above.splitlines() if "Exchange hashpartitioning" in x and "posicao" in x]

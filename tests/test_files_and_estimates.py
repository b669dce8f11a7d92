"""Queries without expected-result SQL, checked by brute force in plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from support import duck

from monthpanel import jobs
from monthpanel.operators.analytics import exact_percentiles
from monthpanel.operators.consolidate import GOLD_WINDOW_PANEL_SQL
from monthpanel.sources.manifest import DuplicateInputError, check_unique_inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from support import data_dir

    return data_dir(request.param)


def test_headers_clean_to_the_columns_of_the_parsed_lines(spark, root):
    con = duck(root)
    tables = ("payroll_lines", "registry_lines", "leave_lines", "note_lines")
    columns = {c for t in tables for c in con.sql(f"SELECT * FROM {t} LIMIT 0").columns}
    raw = {fid: line.split(";") for fid, line in con.sql("SELECT file_id, header_line FROM landed_files").fetchall() if line}
    found = jobs.normalize_headers(spark, root).collect()
    assert sorted((r[0], r[1], r[2]) for r in found) == sorted((f, i, n) for f, names in raw.items() for i, n in enumerate(names, 1))
    counts = Counter((r[0], r[3]) for r in found)
    collided = {(f, n, c) for (f, n), c in counts.items() if n == "" or c > 1}
    assert {tuple(r) for r in jobs.header_collisions(spark, root).collect()} == collided
    clashing = {f for f, _, _ in collided}
    assert {r[3] for r in found if r[0] not in clashing} <= columns | {"ano", "mes", "id"}


def test_header_layouts_and_drift(spark, sf001):
    layouts = jobs.header_layouts(spark, sf001).where("domain = 'cadastro'").collect()
    assert len(layouts) == 2
    spans = sorted((r.first_posicao, r.last_posicao) for r in layouts)
    assert spans[0][1] == "2025-08" and spans[1][0] == "2025-09"
    drift = {(r.posicao, r.column_name, r.change) for r in jobs.schema_drift_report(spark, sf001).collect()}
    assert ("2025-09", "cpf_servidor", "added") in drift and ("2025-09", "cargo", "removed") in drift


def test_resolve_aliases(spark, sf001):
    rows = {r.posicao: r for r in jobs.resolve_aliases(spark, sf001).where("domain = 'cadastro'").collect()}
    assert rows["2025-08"].id_column == "cpf" and rows["2025-08"].occupation_column == "cargo"
    assert rows["2025-09"].id_column == "cpf_servidor"
    assert rows["2025-09"].occupation_column == "descricao_cargo"


def test_duplicate_inputs_are_rejected(spark):
    man = spark.createDataFrame(
        [(1, "2025-01", "cadastro", "a"), (2, "2025-01", "cadastro", "b")],
        "file_id long, posicao string, domain string, file_path string",
    )
    with pytest.raises(DuplicateInputError):
        check_unique_inputs(man)


def test_missing_inputs_with_cutoff(spark, sf001):
    from datetime import datetime, timezone

    cutoff = datetime(2026, 2, 12, tzinfo=timezone.utc)
    rows = {tuple(r) for r in jobs.missing_inputs(spark, sf001, cutoff=cutoff).collect()}
    assert ("2025-08", "observacoes") in rows


def _gold_rows(root):
    return duck(root).sql(GOLD_WINDOW_PANEL_SQL).fetchall()


def test_approx_distinct_within_five_percent(spark, root):
    exact = dict(duck(root).sql(
        "SELECT posicao, count(DISTINCT lpad(regexp_replace(cpf, '[^0-9]', '', 'g'), 11, '0')) "
        "FROM payroll_lines GROUP BY 1").fetchall())
    for r in jobs.approx_distinct_persons(spark, root).collect():
        assert abs(r.persons_estimate - exact[r.posicao]) <= 0.05 * exact[r.posicao] + 1e-9


def test_approx_quantiles_within_rank_error(spark, root):
    by_group = defaultdict(list)
    for row in _gold_rows(root):
        if row[2] is not None:
            by_group[row[7]].append(row[2])
    got = {r.grupo_ocupacao: r for r in jobs.approx_pay_quantiles(spark, root).collect()}
    assert set(got) == set(by_group)
    for g, vals in by_group.items():
        vals.sort()
        n = len(vals)
        assert got[g].persons == n
        for q, est in ((0.5, got[g].p50), (0.9, got[g].p90)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= est <= vals[hi - 1]


def test_approx_top_occupations_bounds(spark, root):
    counts = Counter(row[7] for row in _gold_rows(root))
    n = sum(counts.values())
    got = {r.grupo_ocupacao: r.count_estimate for r in jobs.approx_top_occupations(spark, root).collect()}
    for g, c in counts.items():
        if c >= 0.02 * n:
            assert g in got
        if c < 0.005 * n:
            assert g not in got
    for g, est in got.items():
        assert abs(est - counts[g]) <= 0.005 * n


def test_sample_bounds_and_repeatability(spark, root):
    counts = Counter(row[7] for row in _gold_rows(root))
    a = jobs.sample_gold_by_occupation(spark, root, 0.1, 7)
    rows = a.collect()
    assert len({(r.cpf_norm, r.posicao) for r in rows}) == len(rows)
    per = Counter(r.grupo_ocupacao for r in rows)
    for g, n in counts.items():
        assert abs(per[g] - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    b = jobs.sample_gold_by_occupation(spark, root, 0.1, 7).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, b), key=str)


def test_identity_clusters_brute_force(spark, root):
    con = duck(root)
    norm = "lpad(regexp_replace({c}, '[^0-9]', '', 'g'), 11, '0')"
    edges = con.sql(f"""
        SELECT DISTINCT id_servidor_portal, {norm.format(c='cpf')} FROM payroll_lines
        UNION SELECT id_servidor_portal, {norm.format(c='coalesce(cpf, cpf_servidor)')} FROM registry_lines
        UNION SELECT id_servidor_portal, {norm.format(c='cpf')} FROM leave_lines
        UNION SELECT id_servidor_portal, {norm.format(c='cpf')} FROM note_lines""").fetchall()
    persons = {r[0] for t in ("payroll_lines", "registry_lines", "leave_lines", "note_lines")
               for r in con.sql(f"SELECT DISTINCT id_servidor_portal FROM {t}").fetchall() if r[0] is not None}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in persons:
        find(("p", p))
    for p, k in edges:
        if p is not None and k is not None:
            a, b = find(("p", p)), find(("k", k))
            if a != b:
                parent[a] = b
    comp_persons, comp_keys = defaultdict(list), Counter()
    for node in list(parent):
        root_ = find(node)
        if node[0] == "p":
            comp_persons[root_].append(node[1])
        else:
            comp_keys[root_] += 1
    want = {}
    for r, ps in comp_persons.items():
        for p in ps:
            want[p] = (min(ps), len(ps), comp_keys[r])
    got = {r.id_servidor_portal: (r.cluster_id, r.cluster_persons, r.cluster_keys)
           for r in jobs.identity_clusters(spark, root).collect()}
    assert got == want


def test_exact_percentiles_spread_over_partitions(spark):
    # made-up values: one big group spread over many range partitions plus a null group
    rows = [("a", float(i)) for i in range(1000)] + [(None, float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert got["a"].persons == 1000 and got["a"].p50 == 499.5 and abs(got["a"].p90 - 899.1) < 1e-9
    assert got[None].p50 == 3.0 and abs(got[None].p90 - 5.4) < 1e-9

"""Files that are published again, corrected months and odd landing folders, on small made-up inputs."""

import pytest

from monthpanel import jobs
from monthpanel.operators.analytics import paid_without_registry
from monthpanel.operators.identity import identity_clusters
from monthpanel.operators.standardize import payroll_survivors, registry_groups
from monthpanel.plans import refresh
from monthpanel.sources.csv import read_landed_csv
from monthpanel.sources.tables import read_domain, read_table
from monthpanel.specs import DOMAINS, PAYROLL, REGISTRY


def test_month_slice_has_lines_from_every_file(spark, odd):
    lines = read_domain(spark, odd, PAYROLL).where("posicao = '2025-07'").count()
    assert jobs.month_slice(spark, odd, "2025-07").count() == lines


def test_stored_tables_read_the_same_by_name_and_path(spark, tiny, tmp_path):
    store = refresh.Store(str(tmp_path))
    refresh.refresh_all(spark, read_table(spark, tiny, "landed_files"), {d.name: read_domain(spark, tiny, d) for d in DOMAINS}, store)
    refresh.register_catalog(spark, store, "by_name")
    for path in [store.gold, *map(store.bronze, DOMAINS), *map(store.silver, DOMAINS)]:
        rows = spark.table(f"by_name.{path.rsplit('/', 1)[1]}").count()
        assert rows == refresh.read_months(spark, path).count() > 0


def test_landing_folder_and_file_names(spark, tmp_path):
    name = "raw/posicao=2025-08/a+b Cadastro.csv"
    path = tmp_path / "raw/zone" / name
    path.parent.mkdir(parents=True)
    path.write_bytes("CPF;CARGO\n1;x\n".encode("iso-8859-1"))
    file = {"file_id": 5, "posicao": "2025-08", "file_path": name, "layout_columns": ["cpf", "cargo"]}
    row = read_landed_csv(spark, str(tmp_path / "raw/zone"), [file]).first()
    assert (row.file_id, row.posicao, row.source_file, row.cpf) == (5, "2025-08", name, "1")


def test_other_aliases_and_missing_amounts(spark):
    lines = spark.createDataFrame([("1", "2025-08", "analista")], "cpf_beneficiario string, posicao string, ocupacao string")
    assert registry_groups(lines, REGISTRY).first().grupo_ocupacao == "ANALISTA"
    pay = spark.createDataFrame([("1", "2025-08", "1,00")], "cpf string, posicao string, remuneracao_basica_bruta_r string")
    with pytest.warns(UserWarning, match="demais_deducoes_r"):
        row = payroll_survivors(pay).first()
    assert row.remuneracao_basica_bruta_r_num == 1 and row.demais_deducoes_r_num is None


def test_a_registered_person_without_agency_has_none(spark):
    pay = spark.createDataFrame([("1", "2025-08"), ("1", "2025-09"), ("1", "2025-10"), ("2", "2025-10")], "cpf string, posicao string")
    staff = spark.createDataFrame(
        [("1", "2025-08", "A"), ("1", "2025-09", None), ("3", "2025-10", "B")], "cpf string, posicao string, cod_org_lotacao string"
    )
    got = {(r.posicao, r.cod_org_lotacao): (r.paid_persons, r.paid_without_registry) for r in paid_without_registry(pay, staff).collect()}
    assert got == {("2025-08", "A"): (1, 0), ("2025-09", None): (1, 0), ("2025-10", None): (2, 2), ("2025-10", "B"): (0, 0)}


def test_long_chains_of_shared_ids_are_one_cluster(spark):
    rows = [(f"{i:04}", str(i + k)) for i in range(1, 300) for k in (0, 1)]
    found = identity_clusters({PAYROLL: spark.createDataFrame(rows, "id_servidor_portal string, cpf string")}).collect()
    assert len(found) == 299
    assert {(r.cluster_id, r.cluster_persons, r.cluster_keys) for r in found} == {("0001", 299, 300)}

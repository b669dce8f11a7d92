"""Physical plans: pruning reaches the scans and gold stays on the JVM."""

import os

from monthpanel import jobs
from monthpanel.plans.layers import read_months


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_scans_are_pruned_and_jvm_only(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(jobs.gold_window(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 4
    for scan in scans:
        assert "GreaterThanOrEqual(posicao,2025-09)" in scan and "LessThanOrEqual(posicao,2025-12)" in scan
        assert "nome" not in scan.split("ReadSchema:")[1]
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_reports_reuse_one_aggregation_per_domain(spark, sf001):
    plan = _plan(jobs.gold_summary(spark, sf001))
    # one exchange per reduced domain plus the distinct-count steps; no join exchanges
    assert plan.count("Exchange hashpartitioning(cpf_norm") <= 6


def test_stored_gold_reads_prune_months(spark, sf001):
    jobs.gold_person_month(spark, sf001)
    from monthpanel.session import lake_for

    path = os.path.join(lake_for(spark, sf001, "gold"), "gold_siape_servidor_mensal")
    one_month = read_months(spark, path).where("posicao = '2025-12'")
    plan = _plan(one_month)
    assert "PartitionFilters: [isnotnull(posicao" in plan and "(posicao#" in plan
    assert one_month.select("posicao").distinct().count() == 1

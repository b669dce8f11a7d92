import pytest

from monthpanel import jobs
from monthpanel.operators import  window
from monthpanel.operators.consolidate import GOLD_BY_PORTAL_ID_SQL


def test_preview_rows_are_gold_rows(spark, sf001):
    prev = jobs.gold_preview(spark, sf001, 10)
    rows = prev.collect()
    assert len(rows) == 10
    gold = jobs.gold_window(spark, sf001).select(*prev.columns)
    assert prev.exceptAll(gold).count() == 0
    assert len({(r.cpf_norm, r.posicao) for r in rows}) == 10


def test_latest_period_fails_on_empty(spark):
    empty = spark.createDataFrame([], "posicao string")
    with pytest.raises(Exception, match="payroll is empty"):
        window.latest_period_frame(empty).collect()

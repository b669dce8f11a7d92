"""Weights, budgets and order of a mix."""

import math
from collections import Counter

import pytest

from monthpanel.llm.mixing import exponent_for, mix_sources


def rows(spark, sizes, words=10):
    data = [(f"{s}-{i}", s, " ".join(["w"] * words)) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(data, "doc_id string, source string, text string")


def weights(sizes, exponent):
    powers = {s: (n / sum(sizes.values())) ** exponent for s, n in sizes.items()}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


def test_exponent_meets_entropy_and_repeats(spark):
    sizes = {"a": 900, "b": 90, "c": 10}
    table = spark.createDataFrame(list(sizes.items()), "source string, tokens long")
    w = weights(sizes, exponent_for(table, 1000, evenness=0.6, max_repeats=100))
    assert -sum(x * math.log(x) for x in w.values()) == pytest.approx(0.6 * math.log(3), abs=1e-4)
    w = weights(sizes, exponent_for(table, 1000, evenness=1, max_repeats=5))
    assert w["c"] * 1000 / 10 == pytest.approx(5, abs=1e-3)
    assert exponent_for(table, 1000, evenness=0, max_repeats=5) == pytest.approx(1)


def test_budgets_are_met_to_a_document(spark):
    sizes = {"a": 900, "b": 90, None: 10}
    docs = rows(spark, sizes)
    mixed = mix_sources(docs, tokens=10_000, evenness=0.6, max_repeats=100, block_tokens=200).collect()
    table = spark.createDataFrame([(str(s), n) for s, n in sizes.items()], "source string, tokens long")
    want = weights(sizes, exponent_for(table, 1000, 0.6, 100))
    got = Counter(r.source for r in mixed)
    assert all(0 <= got[s] - 1000 * want[s] < 1.01 for s in sizes)
    passes = Counter((r.doc_id, r.epoch) for r in mixed)
    assert max(passes.values()) == 1
    full = {s: int(1000 * want[s] // n) for s, n in sizes.items()}
    assert all(sum(r.source == s and r.epoch == e for r in mixed) == sizes[s] for s in sizes for e in range(full[s]))


def test_every_document_is_used_by_default(spark):
    docs = rows(spark, {"a": 300, "b": 30, "c": 7})
    mixed = Counter(r.doc_id for r in mix_sources(docs, evenness=1, max_repeats=3).collect())
    assert len(mixed) == 337 and {n for d, n in mixed.items() if d[0] == "a"} == {1} and max(mixed.values()) == 3


def test_odd_rows(spark):
    docs = rows(spark, {"a": 5, None: 3}).union(spark.createDataFrame([("x", "a", None), ("y", "empty", ""), (None, "a", "w " * 50_000)], "a string, b string, c string"))
    mixed = mix_sources(docs.withColumnRenamed("doc_id", "Epoch_"), evenness=0.1)
    assert mixed.columns == ["Epoch_", "source", "text", "epoch", "mix_position", "mix_order"]
    assert {r.source for r in mixed.collect()} == {"a", None}
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("source = 'empty'")).count() == 0

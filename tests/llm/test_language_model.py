"""Seating and scores against exact values."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthpanel.llm import language_model
from monthpanel.llm.language_model import DISCOUNT, STRENGTH, score_texts, seat


def test_two_customers_share_a_table_as_often_as_they_should():
    n, prior = 20_000, 0.3
    tables = seat(np.full(n, 2), np.full(n, prior), np.arange(n), np.ones(n), np.random.default_rng(1))
    new = (STRENGTH + DISCOUNT) * prior
    assert tables.mean() - 1 == pytest.approx(new / (new + 1 - DISCOUNT), abs=0.01)
    some = seat(np.array([0, 1, 10**6]), np.full(3, 0.01), np.zeros(3, int), np.ones(1), np.random.default_rng(1))
    assert some[0] == 0 and some[1] == 1 and 1 < some[2] < 1000


def test_scores(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(f"w{i % 50}" for k in range(n) for i in [rng.randrange(50)] for i in (i, i + 1, i + 2))
    rows = [(i, text(rng.randrange(1, 60)), 0.5) for i in range(200)]
    rows += [(300, None, 0.0), (301, "\t \n", 0.0), (None, "É W1 unseen", None), (7, *rows[7][1:]), (302, "w1 w2 " * 50_000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score double")
    held_out = F.col("doc_id") % 5 == 0
    found = score_texts(docs, held_out).collect()
    tokens = [(i, (t or "").encode().lower().split() + [None]) for i, t, _ in rows]
    counts = Counter(w for i, ws in tokens if i is None or i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = [(str(i), len(ws), sum(counts[w] > 0 for w in ws), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), 4)) for i, ws in tokens]
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == sorted(want)
    assert {r.train_tokens for r in found} == {n}
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > 0.75 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in found)
    assert score_texts(docs.limit(0), held_out).count() == 0
    assert score_texts(docs, F.lit(True)).where("n_known > 0").count() == 0


def test_words_are_backed_off_alike_in_all_slices_of_a_large_restaurant(spark):
    rng = random.Random(4)
    after = ["w0"] * 1000 + [f"w{i}" for i in range(1, 2000)]
    rows = [(1, " ".join(f"the {w}" for w in rng.choices(after, k=20_000))) for _ in range(60)]
    rows += [(1, f"rare{i}") for i in range(20)] + [(0, f"the rare{i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(8)
    scores = [r.score for r in score_texts(docs, F.col("doc_id") == 0).where("held_out").collect()]
    assert len(scores) == 20 and max(scores) - min(scores) < 0.001


def test_no_task_holds_many_blocks_at_once(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(200))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    scores = lambda: {r.doc_id: (r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in score_texts(docs, F.col("doc_id") % 7 == 0).collect()}
    whole, each = scores(), language_model._each

    def few(batches):
        for batch in batches:
            assert batch.num_rows < 15 or "tokens" not in batch.schema.names
            yield from each([batch])

    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(language_model, "_each", few)
    assert scores() == whole

"""Collision rates of fingerprints against the exact similarity."""

import random
from collections import Counter

from pyspark.sql import functions as F

from monthpanel.llm.fingerprints import SAMPLES, as_text, likeness, with_signatures


def similarity(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_is_the_generalised_jaccard_similarity(spark):
    """Each pair has words of its own, so that the errors of all pairs are independent."""
    rng = random.Random(3)
    pairs = []
    for k in range(80):
        words = [f"{k}w{i}" for i in range(30)]
        pairs.append([" ".join(rng.choices(words, [1 + (i + j * k) % 9 for i in range(30)], k=60 + 40 * j)) for j in range(2)])
    docs = spark.createDataFrame(pairs, "text string, other string")
    rows = with_signatures(docs, {"one": "text", "two": "other"}).withColumn("near", likeness("one", "two")).collect()
    errors = [r.near - similarity(r.text, r.other) for r in rows]
    assert len(errors) == 80 and abs(sum(errors) / len(errors)) < 0.015
    assert max(map(abs, errors)) < 0.17


def test_odd_texts(spark):
    texts = ["a b", "A\tb ", None, "", " \n", "é " * 100_000, "é"]
    docs = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts)], "id int, term int, text string")
    prints = {r.id: r.print for r in with_signatures(docs, {"found": "text"}).select("id", as_text("found").alias("print")).collect()}
    assert len(prints) == len(texts) and {len(p) for p in prints.values()} == {8 * SAMPLES}
    assert prints[0] == prints[1] and prints[2] == prints[3] == prints[4]
    assert len(set(prints.values())) == 4
    assert with_signatures(docs.limit(0), {"found": "text"}).count() == 0


def test_every_sample_is_hit_without_python_workers(spark):
    """Texts of these lengths often miss a sample with their first darts."""
    docs = spark.range(3000).select(F.concat_ws(" ", F.transform(F.sequence("id", F.col("id") * 2 % 97 + F.col("id")), lambda x: x.cast("string"))).alias("text"))
    found = with_signatures(docs, {"found": "text"})
    assert found.where(F.size("found") != SAMPLES).count() == 0
    assert not {"MapInArrow", "ArrowEvalPython", "BatchEvalPython"} & set(found._jdf.queryExecution().executedPlan().toString().replace("(", " ").split())

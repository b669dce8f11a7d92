"""Runs of repeating words against a search of every period at every place."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthpanel.llm.periodic_runs import MIN_WORDS, REPEATS, find_runs, with_runs


def every_run(words):
    """All maximal stretches with a smallest period, by trying each period."""
    found = {}
    for period in range(1, len(words) // REPEATS + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(MIN_WORDS, REPEATS * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def repeating(rng, n, letters):
    """Words in which stretches of earlier ones return, nested and cut off at will."""
    words = rng.integers(0, letters, n // 4).tolist()
    while len(words) < n:
        period = int(rng.integers(1, max(2, min(len(words), n // 3))))
        words += (words[-period:] * 5)[: int(rng.integers(1, 4 * period + 2))]
        words += rng.integers(0, letters, int(rng.integers(0, 9))).tolist()
    return words[:n]


@pytest.mark.parametrize("letters", [1, 2, 3, 1000])
def test_runs_equal_a_search_of_every_period(letters):
    rng = np.random.default_rng(letters)
    total = 0
    for _ in range(150):
        words = repeating(rng, int(rng.integers(1, 900)), letters)
        want = every_run(words)
        assert [tuple(r) for r in find_runs(np.array(words)).tolist()] == want
        total += len(want)
    assert total > 100


def test_a_period_of_few_letters_with_one_odd_word():
    words = ([7] * 300 + [8] + [7] * 60 + [9]) * 4
    assert [tuple(r) for r in find_runs(np.array(words)).tolist()] == every_run(words)


def test_odd_texts(spark):
    line = "the same line again "
    texts = [None, "", " \n\t", "a b c", line * 10 + "end", "é" + " é" * 200_000, line * 10 + "end", "x " * 23]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "start int, text string, length string")
    rows = {r.start: r for r in with_runs(docs, "runs", "short").collect()}
    assert len(rows) == len(texts) and all(r.length == "kept" for r in rows.values())
    assert [len(rows[i].runs) for i in range(8)] == [0, 0, 0, 0, 1, 1, 1, 0]
    assert [rows[i].short for i in range(4)] == ["", "", "", "a b c"]
    assert tuple(rows[4].runs[0]) == (0, 40, 4) and rows[4].short == line + "end"
    assert tuple(rows[5].runs[0]) == (0, 200_001, 1) and rows[5].short == "é"
    assert with_runs(docs.limit(0), "runs", "short").count() == 0


def test_texts_side_by_side_do_not_touch(spark):
    docs = spark.range(50).coalesce(1).select("id", F.lit("a b " * 11).alias("text"))
    assert with_runs(docs, "runs", "short").where("size(runs) > 0").count() == 0

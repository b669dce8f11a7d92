"""The random field against sums over all label sequences, and on unseen text."""

import itertools
import random

import numpy as np
import pytest

from monthpanel.llm.language_id import Words, fit, forward_backward, keep_known_languages, train, with_language

LETTERS = {"xa": "abcde", "yb": "fghij", "zc": "éüñßø"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randrange(1, 7))) for _ in range(n))


def test_word_probabilities_match_all_sequences():
    rng = np.random.default_rng(1)
    counts, evidence, move = np.array([3, 0, 4, 1]), rng.normal(size=(8, 3)), np.exp(rng.normal(size=(3, 3)))
    ahead, back, _ = forward_backward(evidence, counts, move)
    got = ahead * back / (ahead * back).sum(axis=1, keepdims=True)
    start = 0
    for n in counts:
        want = np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(evidence[start + i, k] for i, k in enumerate(labels)))
            weight *= np.prod([move[a, b] for a, b in itertools.pairwise(labels)])
            for i, k in enumerate(labels):
                want[i, k] += weight
        assert got[start : start + n] == pytest.approx(want / want.sum(axis=1, keepdims=True)) or n == 0
        start += n


def test_unseen_and_switching_text():
    rng = random.Random(1)
    model = fit([(text(rng, lang, 30), lang) for lang in list(LETTERS) * 40])
    unseen = [(text(rng, lang, 20), lang) for lang in list(LETTERS) * 20]
    found = model.identify([t.encode() for t, _ in unseen])
    assert np.mean([f[0] == lang for f, (_, lang) in zip(found, unseen)]) > 0.97
    switching = (text(rng, "xa", 10) + " " + text(rng, "zc", 10)).encode()
    words = model.word_probabilities(Words.of([switching])).argmax(axis=1)
    assert np.mean(words == [0] * 10 + [2] * 10) > 0.9


def test_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, 40), lang, 1) for i in range(60) for lang in [("xa", "yb")[i % 2]]]
    rows += [(90, None, "xa", None), (91, "12 !€", None, None), (None, "b" * 300_000, None, None), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language int")
    found = with_language(docs, train(docs), "found").collect()
    assert len(found) == len(rows) and all(0 <= r.found.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.found.lang == "und"} == {90, 91}
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2
    assert with_language(docs, train(docs.limit(0)), "found").where("found.lang != 'und'").count() == 0
    assert with_language(docs.limit(0), train(docs), "found").count() == 0


def test_text_in_many_known_languages_is_kept(spark):
    rng = random.Random(3)
    word = lambda i: "".join(rng.choices("abcdefghijklmnopqrstuvwx"[4 * i : 4 * i + 4], k=5))
    rows = [(i, " ".join(word(i % 6) for _ in range(40)), f"l{i % 6}") for i in range(240)]
    rows.append((999, " ".join(word(i) for i in range(6) for _ in range(20)), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert keep_known_languages(docs).count() == len(rows)

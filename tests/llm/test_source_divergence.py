"""Divergence of sources against sums over every term with Python's whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from monthpanel.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, min_docs, top):
    n, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]
        n[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = []
    for lang, sources in groups.items():
        kept = [t for t, d in docs[lang].items() if d >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(n[lang, s]) for s in sources}, shares(sum((n[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(apart(p[s][t], q[t]), t) for t in kept if n[lang, s][t] and p[s][t] > q[t]]
            for part, found, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:last])]
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_every_value_and_rank(spark, seed):
    rng = random.Random(seed)
    words = [rng.choice(["Ab", "é", "z", "Zz", "語", "q"]) * rng.randint(1, 3) for _ in range(60)]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["de", "en", "en", None]), rng.choice(["a", "b", "B", "ü", None, "", "c"])
        text = rng.choice([" ", "1", "-"]).join(rng.choices(words, [1 / (1 + (k * (len(source or "") + i % 5)) % 60) for k in range(60)], k=rng.randint(0, 30)))
        rows.append((lang, source, rng.choice([text, text, text, None, ""])))
    rows += [("fr", "only", "one two"), ("fr", "none", None), ("x", "alone", "words")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, source string, text string, term string").repartition(4)
    got = source_divergence(docs, min_docs=4, top=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 4, 5)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence(docs).count() == 0

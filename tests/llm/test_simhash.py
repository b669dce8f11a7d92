"""Fingerprints and components against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from monthpanel.operators.components import connected_components
from monthpanel.llm.simhash import keep_one_of_each, linked_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_match_all_pairs(spark):
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choice(["Ab", "é", "c", "dd\u00a0d", "e"]) + str(rng.randrange(9)) for _ in range(n))
    texts = [make(n) for n in (1, 2, 3, 50, 300)] * 2 + [None, "", " \t"]
    for _ in range(60):
        words = texts[3 + rng.randrange(2)].split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts, 5)), "doc_id int, text string")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 5)}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = classes(prints, pairs)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    kept = sorted(r.doc_id for r in keep_one_of_each(docs).collect())
    assert kept == sorted(set(want.values()))


def test_split_groups_lose_no_link(spark):
    rng = np.random.default_rng(3)
    base = int(rng.integers(1 << 62))
    prints = {base ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 9))) for _ in range(150)}
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), group=10)
    got = classes(prints, [tuple(r) for r in links.collect()])
    want = classes(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3])
    assert got == want


def test_long_chains_and_no_links(spark):
    chain = [(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_without_keys_and_repeated_rows(spark):
    rows = [(None, "one two three four", "x"), (None, "quite another text here", None), (4, "one two three four", "y"), (4, "one two three four", "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, print string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["4", "None"]
    assert [r.component_id for r in near_duplicates(docs).collect()].count(None) == 1
    assert near_duplicates(docs.limit(0)).count() == 0

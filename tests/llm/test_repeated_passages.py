"""Suffix orders and removed bytes against plain comparisons."""

import random

import numpy as np

from monthpanel.llm import repeated_passages
from monthpanel.llm.repeated_passages import remove_repeats, repeated_starts
from monthpanel.llm.suffix_arrays import doubled_order, induced_order


def test_suffix_orders():
    rng = np.random.default_rng(0)
    for _ in range(500):
        symbols = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 40)), 0)
        want = sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        assert induced_order(symbols).tolist() == doubled_order(symbols).tolist() == want


def repeats(texts, size):
    seen = {}
    for k, text in enumerate(texts):
        for i in range(len(text) - size + 1):
            seen.setdefault(text[i : i + size], []).append((k, i))
    return {place for places in seen.values() if len(places) > 1 for place in places}


def test_repeated_starts():
    rng = random.Random(1)
    for size in (3, 9):
        texts = [bytes(rng.choices(b"\x00\xffab", k=rng.randrange(60))) for _ in range(12)] + [b"ab" * 20, b""]
        got = {(k, int(i)) for k, at in enumerate(repeated_starts(texts, size)) for i in at}
        assert got == repeats(texts, size)


def test_repeats_are_compared_by_eight_bytes_at_once():
    """Repeats that differ from their neighbours in a single byte, at every place of a string."""
    text = bytes(random.Random(2).choices(range(256), k=21))
    for size in (8, 13, 21):
        texts = [text, text] + [text[:i] + bytes([text[i] ^ 1]) + text[i + 1 :] for i in range(21)]
        got = {(k, int(i)) for k, at in enumerate(repeated_starts(texts, size)) for i in at}
        assert got == repeats(texts, size)
    assert [int(x) for x in repeated_passages._numbers(np.frombuffer(b"ab\xff", np.uint8), 2)] == [0x6261, 0xFF62, 0xFF]


def test_removed_bytes_match_a_table_of_all_strings(spark):
    rng = random.Random(7)
    make = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passage, loop = make(60), make(7)
    texts = [make(rng.randrange(200)) for _ in range(40)]
    texts += [make(rng.randrange(50)) + passage[rng.randrange(9) : 60 - rng.randrange(9)] + make(30) for _ in range(30)]
    texts += [loop * 9, loop * 3 + make(20), "x" * 500, "x" * 23, None, "", texts[0] * 2, *texts[:3]]
    for _ in range(20):
        edited = list(texts[45])
        edited[rng.randrange(len(edited))] = "Z"
        texts.append("".join(edited))
    rows = [(None if i == 5 else i, t, "x") for i, t in enumerate(texts)]
    rows += rows[-2:]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept string")
    size, found = 24, remove_repeats(docs, size=24, choices=8).collect()
    raw = [(t or "").encode() for _, t, _ in rows]
    want = []
    hit = repeats(raw, size)
    for k, (key, _, _) in enumerate(rows):
        gone = {i + j for at, i in hit if at == k for j in range(size)}
        want.append((str(key), len(raw[k]), bytes(b for i, b in enumerate(raw[k]) if i not in gone)))
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in found) == sorted(want)
    assert all(a.end < b.start for r in found for a, b in zip(r.removed, r.removed[1:]))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_texts_that_repeat_every_so_many_bytes(spark):
    """Every period, also the one at which each string has its anchor once, and copies of such texts."""
    rng, size = random.Random(3), 24
    loops = ["".join(rng.choices("abcdefgh", k=n)) for n in range(1, 40) for _ in range(3)]
    texts = [(x * 80)[: len(x) + size + rng.randrange(40)] for x in loops]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, size=size, choices=8).collect()}
    raw = [t.encode() for t in texts]
    gone = {(k, i + j) for k, i in repeats(raw, size) for j in range(size)}
    assert found == {k: bytes(b for i, b in enumerate(t) if (k, i) not in gone) for k, t in enumerate(raw)}


def test_a_passage_of_many_documents_is_not_sorted_in_one_place(spark, monkeypatch):
    rng, limit = random.Random(5), 1500
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage, pair = make(30), make(40)
    texts = [make(rng.randrange(40, 60)) + passage + make(50) for _ in range(400)]
    texts += [make(30) + pair + make(9), pair + make(30), make(3) * 3000, texts[0], make(200)]
    sort = repeated_passages._sort_shard

    def sort_little(rows, size):
        assert rows["text"].str.len().sum() < 4 * limit
        return sort(rows, size)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeated_passages, "_sort_shard", sort_little)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, size=24, choices=8).collect()}
    raw = [t.encode() for t in texts]
    gone = {(k, i + j) for k, i in repeats(raw, 24) for j in range(24)}
    assert found == {k: bytes(b for i, b in enumerate(t) if (k, i) not in gone) for k, t in enumerate(raw)}

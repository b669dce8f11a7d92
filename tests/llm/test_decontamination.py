"""Benchmark passages against a search of every window in every text."""

import random
import re

from monthpanel.llm.decontamination import remove_contaminated, with_benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, bench, size):
    doc, hit, items = words(text), set(), set()
    for item, phrase in bench:
        w = words(phrase)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            window = w[i : i + size]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    items |= {str(item)} - {"None"}
    return len(doc), sorted(hit), sorted(items)


def odd_texts(rng):
    make = lambda n: " ".join(rng.choice(["a", "B", "c", "é1", "Dd-x"]) for _ in range(n))
    texts = [make(rng.randrange(40)) for _ in range(60)] + [None, "", "!!", "É", make(3000)]
    return texts + texts[:10]


def test_hits_match_a_search_of_every_window(spark):
    rng = random.Random(5)
    texts = odd_texts(rng)
    bench = [(i, " ".join(rng.choice("abc") for _ in range(n))) for i, n in enumerate([9, 5, 12, 2, 1, 7])]
    bench += [(None, "é1 a a"), (7, None), (8, "?"), (0, bench[0][1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    table = spark.createDataFrame(bench, "item_id int, text string")
    for block_words in (1000, 6):
        found = with_benchmark_hits(docs, table, "hits", window=5, block_words=block_words).collect()
        assert len(found) == len(texts)
        for row in found:
            hit = [i for s in row.hits.spans for i in range(s.start, s.end)]
            assert (row.hits.n_words, hit, row.hits["items"]) == expected(row.text, bench, 5), row.text


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = [(1, passage, "x"), (2, passage + " other" * 300, "x"), (3, "clean text", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, benchmark_hits string")
    bench = spark.createDataFrame([(1, passage)], "item_id int, text string")
    kept = remove_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "None"]
    assert remove_contaminated(docs, bench.limit(0)).count() == 4
    assert remove_contaminated(docs.limit(0), bench).count() == 0

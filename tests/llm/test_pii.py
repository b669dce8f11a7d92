"""Strict spans against plain regular expressions, and what the trees add."""

import re

import pytest

from monthpanel.llm.pii import KINDS, redact, train, with_pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in twice) % 10 == 0


def expected(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": lambda: True,
                "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }
            if valid[kind]():
                found.append((kind, m.start(), m.end()))
    return found


#: Invented data: no address or number belongs to anyone.
TEXTS = [
    None,
    "",
    "é a@b.co%d@e.fr x@y z@w..q a@b.c@d.e @a.b a.b-c@d-e.f.g.",
    "1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.255 1.2.3 1234.1.1.1 1.1.1.99999999999",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111 1 2  3",
    "call +49 (30) 123-45 67. +1 2 3 +12345678901234567 ++44.20.7946.0958--",
    "7" * 30_000 + " " + "a" * 30_000 + "@" + "b." * 3000,
    "\u0001 日本 5.5.5.5\n+1 (555) 010-9999\n",
]


def test_strict_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) * 2, "doc_id int, text string")
    for row in with_pii(docs, train(docs.limit(0)), "found").collect():
        assert [(KINDS[s.kind], s.start, s.end) for s in row.found.base] == expected(row.text)
        assert row.found.added == []


@pytest.fixture(scope="module")
def letters(spark):
    """Made-up letters with phone numbers; some lack the leading plus."""
    rows = [(i, f"Please call +1 ({200 + i}) {300 + i}-{4000 + i} today, item {i}.{i % 7}.{i % 5}, order {10**7 + i}") for i in range(400)]
    rows += [(1000 + i, f"Please call 1 ({200 + i}) {300 + i}-{4000 + i} today") for i in range(4)]
    return spark.createDataFrame(rows, "doc_id int, text string")


def test_trees_add_numbers_of_the_same_shape(letters):
    found = with_pii(letters, train(letters), "found").collect()
    added = {r.doc_id for r in found if r.found.added}
    assert len([i for i in added if i >= 1000]) == 4
    assert len([i for i in added if i < 1000]) <= 8


def test_few_letters_teach_among_very_many_texts(spark, letters):
    others = spark.range(2_000_000).selectExpr("cast(id as int) as doc_id", "'nothing' as text")
    found = with_pii(letters, train(letters.union(others)), "found").collect()
    added = {r.doc_id for r in found if r.found.added}
    assert len([i for i in added if i >= 1000]) == 4
    assert len([i for i in added if i < 1000]) <= 8


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "é a@b.co, 5.5.5.5!", "x"), (2, "nothing", None), (None, None, None), (1, "é a@b.co, 5.5.5.5!", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, pii string")
    assert sorted(map(str, (tuple(r) for r in redact(docs).collect()))) == sorted(
        map(str, [(1, "é [email], [ip]!", "x"), (2, "nothing", None), (None, None, None), (1, "é [email], [ip]!", "x")])
    )
    assert redact(docs.limit(0)).count() == 0

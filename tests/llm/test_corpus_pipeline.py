"""Planted documents through all stages."""

import random

from corpus_pipeline import STAGES, run

WORDS = {"en": "the and of to in that is was for with".split(), "de": "der die und in den von zu das mit sich".split()}


def test_planted_documents(spark, tmp_path):
    rng = random.Random(4)
    text = lambda lang, n=200: " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "a", "on", "er"]) for _ in range(n))
    rows = [(i, text(lang), lang, f"s{i % 3}") for i in range(60) for lang in [("en", "de")[i % 2]]]
    passage = text("en", 30)
    rows += [(100, rows[0][1], "en", "s1"), (101, passage + " " + text("en", 100), "en", "s0"), (102, "12 ?", "en", None)]
    # An invented address.
    rows += [(103, text("en") + " mail a.b@example.org now", None, None), (None, None, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.names == docs.schema.names
    mixed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} == set(range(60)) | {103}
    redacted = next(r for r in mixed if r.doc_id == 103)
    assert redacted.text.endswith(" mail [email] now") and redacted.n_chars == len(redacted.text)

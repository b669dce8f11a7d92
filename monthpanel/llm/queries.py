"""The corpus operators over the standard tables ``documents``, ``pages`` and ``benchmark``.

Each function takes the session and the folder that holds the tables, applies
one operator with its usual parameters to the whole table, and reduces the
result to compact columns: counts and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.llm import (
    decontamination,
    language_id,
    language_model,
    mixing,
    packing,
    periodic_runs,
    pii,
    repeated_passages,
    simhash,
    source_divergence,
    url_filter,
)
from monthpanel.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Documents whose ID falls in one of ``parts`` parts by its CRC-32."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    return language_model.score_texts(read_table(spark, root, "documents"), _held_out(7, 2))


def removed_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    found = repeated_passages.remove_repeats(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, root, "pages"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages, and how many of their words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_hits(docs, read_table(spark, root, "benchmark"), "hits")
    return found.select(
        "doc_id",
        "hits.n_words",
        decontamination.hit_words("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("hits").alias("contaminated"),
    )


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The training order of a mix of all sources: which document, which pass, where."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "epoch", "mix_position", "mix_order")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = _held_out(3, 1)
    model = language_id.train(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), model, "language")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = pii.with_pii(docs, pii.train(docs), "pii")
    names = F.array(*[F.lit(k) for k in pii.KINDS])
    places = lambda spans: F.array_join(
        F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ","
    )
    count = lambda i: F.size(F.filter("pii.base", lambda x: x["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(places(F.col("pii.base")), 256).alias("base_sha256"),
        places(F.concat("pii.base", "pii.added")).alias("spans"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with the most repeats, and digests of all runs and of the rest."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text"), "runs", "collapsed")
    # length to period, compared without division; runs come by start, then period, so the first of equals stays
    more = lambda a, b: (a["length"] * b["period"]) > (b["length"] * a["period"])
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(read_table(spark, root, "documents").select("doc_id", "text"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words that set each source apart."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))

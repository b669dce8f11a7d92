"""Raw documents to training text, in stages that each read what the one before wrote.

Language identification, near-duplicate removal, benchmark decontamination and
redaction of personal data return the columns of ``documents``; the last stage
mixes the sources and adds the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.llm import decontamination, language_id, mixing, pii, simhash
from monthpanel.session import stored
from monthpanel.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return language_id.keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mix_sources(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data redaction", without_personal_data),
    ("source mixing", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``, each stored before the next."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs

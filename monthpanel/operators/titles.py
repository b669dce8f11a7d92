"""Grouping free-text job titles and their spelling variants.

A title's key ignores case, accents, surrounding blanks and repeated inner
blanks. Each key's standard label is its most frequent upper-cased spelling
(ties to the smaller text), so accented, correctly spelled forms usually win.
Everything is grouped by distinct spelling first, so the accent folding runs
once per spelling rather than once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.text import strip_marks
from monthpanel.specs import REGISTRY, DomainSpec


def title_key(col) -> F.Column:
    c = F.regexp_replace(F.trim(col), r"\s+", " ")
    return F.upper(strip_marks(c))


def occupation_title_grouping(registry: DataFrame, spec: DomainSpec = REGISTRY) -> DataFrame:
    """Each distinct raw title with its key, standard group and usage."""
    spellings = (
        registry.select(spec.occupation_text(registry).alias("occupation_text"))
        .where(F.col("occupation_text").isNotNull())
        .groupBy("occupation_text")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("title_key", title_key(F.col("occupation_text")))
        .withColumn("_label", F.upper(F.regexp_replace(F.trim("occupation_text"), r"\s+", " ")))
    )
    labels = spellings.groupBy("title_key", "_label").agg(
        F.sum("lines").alias("_uses"), F.count(F.lit(1)).alias("_spellings")
    )
    best = labels.groupBy("title_key").agg(
        F.min(F.struct((-F.col("_uses")).alias("_neg"), F.col("_label"))).alias("_best"),
        F.sum("_uses").alias("group_lines"),
        F.sum("_spellings").alias("variants"),
    )
    return spellings.join(best, "title_key").select(
        "occupation_text",
        "title_key",
        F.col("_best._label").alias("grupo_padrao"),
        "lines",
        "group_lines",
        "variants",
    )

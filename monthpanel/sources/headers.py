"""Header lines of landed files: cleaning, collisions, layouts and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.functions.text import clean_header
from monthpanel.sources.manifest import file_manifest
from monthpanel.specs import ID_ALIASES, MONTH, OCCUPATION_ALIASES


def header_fields(landed: DataFrame) -> DataFrame:
    """One row per header field: ``file_id, position, raw_name, clean_name``.

    The header is split on every ``;`` (quotes do not protect separators);
    positions count from 1.
    """
    fields = landed.where(F.col("header_line").isNotNull()).select(
        "file_id", F.posexplode(F.split("header_line", ";", -1)).alias("pos", "raw_name")
    )
    return fields.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_header(F.col("raw_name")).alias("clean_name"),
    )


def header_collisions(landed: DataFrame) -> DataFrame:
    """Clean names that are empty or used twice within one file."""
    return (
        header_fields(landed)
        .groupBy("file_id", "clean_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("clean_name") == "") | (F.col("occurrences") > 1))
    )


def file_layouts(landed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each domain file with its ordered list of clean column names."""
    man = file_manifest(landed, extra)
    ordered = (
        header_fields(landed)
        .groupBy("file_id")
        .agg(F.array_sort(F.collect_list(F.struct("position", "clean_name"))).alias("_f"))
        .select("file_id", F.transform("_f", lambda x: x["clean_name"]).alias("layout_columns"))
    )
    # a file without a header line has an empty layout
    return man.join(ordered, "file_id", "left").withColumn(
        "layout_columns", F.coalesce("layout_columns", F.array().cast("array<string>"))
    )


def header_layouts(landed: DataFrame) -> DataFrame:
    """Distinct layouts per domain, with the months they span."""
    return file_layouts(landed).groupBy("domain", "layout_columns").agg(
        F.min(MONTH).alias("first_posicao"),
        F.max(MONTH).alias("last_posicao"),
        F.count(F.lit(1)).alias("files"),
    )


def schema_drift(landed: DataFrame) -> DataFrame:
    """Columns added or removed between consecutive months of each domain."""
    sets = (
        file_layouts(landed)
        .groupBy("domain", MONTH)
        .agg(F.array_distinct(F.flatten(F.collect_list(F.coalesce("layout_columns", F.array())))).alias("cols"))
    )
    prev = F.lag("cols").over(Window.partitionBy("domain").orderBy(MONTH))
    paired = sets.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    added = paired.select(
        "domain", MONTH, F.explode(F.array_except("cols", "_prev")).alias("column_name"),
        F.lit("added").alias("change"),
    )
    removed = paired.select(
        "domain", MONTH, F.explode(F.array_except("_prev", "cols")).alias("column_name"),
        F.lit("removed").alias("change"),
    )
    return added.unionByName(removed)


def _first_present(cols, candidates) -> F.Column:
    expr = F.lit(None).cast("string")
    for c in reversed(candidates):
        expr = F.when(F.array_contains(cols, c), F.lit(c)).otherwise(expr)
    return expr


def resolve_aliases(landed: DataFrame) -> DataFrame:
    """Per domain file: the column that supplies the ID and the occupation."""
    lay = file_layouts(landed)
    cols = F.coalesce(F.col("layout_columns"), F.array().cast("array<string>"))
    return lay.select(
        "file_id",
        "domain",
        MONTH,
        _first_present(cols, ID_ALIASES).alias("id_column"),
        F.when(F.col("domain") == "cadastro", _first_present(cols, OCCUPATION_ALIASES))
        .cast("string")
        .alias("occupation_column"),
    )

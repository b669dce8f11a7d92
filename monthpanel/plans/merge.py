"""Month-by-month maintenance of person-level tables.

The durable state is one row per person and month, in folders by a hash of the
person and by month. Merging a month replaces its rows, so merging it twice, or
merging a late month after newer ones, leaves the same state. The person-level
table (occupation runs, latest profile) has the same buckets and is derived anew
only in those whose rows changed. The tables stay plain Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.operators.history import latest_profile_of_months, runs_of_groups
from monthpanel.operators.standardize import cpf_key, registry_groups
from monthpanel.plans.layers import empty_partition, replace_partitions, table_exists
from monthpanel.sources.manifest import file_manifest
from monthpanel.specs import KEY, MONTH, REGISTRY

BUCKET = "bucket"
#: Folders that persons are spread over.
BUCKETS = 8


def arrival_order(landed: DataFrame, domain: str = REGISTRY.name) -> list[str]:
    """Months of a domain's files in the order the files landed."""
    man = file_manifest(landed, ("landed_ts",)).where(F.col("domain") == domain)
    return [r[MONTH] for r in man.orderBy("landed_ts", "file_id").select(MONTH).collect()]


def _digests(rows: DataFrame) -> dict[int, tuple]:
    """Per bucket the number of rows and a hash of them, whatever their order."""
    values = [c for c in sorted(rows.columns) if c != BUCKET]
    row = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
    found = rows.groupBy(BUCKET).agg(F.count(F.lit(1)), F.bit_xor(row)).collect()
    return {r[0]: tuple(r[1:]) for r in found}


def merge_persons(spark: SparkSession, rows: DataFrame, month: str, state: str, table: str,
                  derive: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Put one month's ``rows`` (one per person) in place of those stored, and update ``table``.

    ``derive`` makes the table's rows from all months of some persons. Only
    buckets of persons whose rows differ from the stored ones are rewritten;
    choose ``buckets`` once for a store, so that a bucket suits one task. The
    state is written last: a merge that stops half-way is done again by the next.
    """
    bucket = F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")
    rows = rows.withColumn(BUCKET, bucket)
    before = spark.createDataFrame([], rows.schema)
    if table_exists(spark, state):
        before = spark.read.schema(rows.schema).parquet(state).select(*rows.columns)
    old, new = _digests(before.where(F.col(MONTH) == month)), _digests(rows)
    changed = [b for b in sorted({*old, *new}) if old.get(b) != new.get(b)]
    gone = [b for b in changed if b not in new]
    touched = rows.where(F.col(BUCKET).isin(changed))
    merged = before.where(F.col(BUCKET).isin(changed) & (F.col(MONTH) != month)).unionByName(touched)
    result = derive(merged).withColumn(BUCKET, bucket)
    if changed:
        replace_partitions(result.repartition(BUCKET), table, [BUCKET])
        kept = {r[0] for r in merged.where(F.col(BUCKET).isin(gone)).select(BUCKET).distinct().collect()} if gone else set()
        for b in set(gone) - kept:
            empty_partition(spark, result.drop(BUCKET).schema, os.path.join(table, f"{BUCKET}={b}"))
        replace_partitions(touched.repartition(BUCKET), state, [BUCKET, MONTH])
        for b in gone:
            empty_partition(spark, rows.drop(BUCKET, MONTH).schema, os.path.join(state, f"{BUCKET}={b}", f"{MONTH}={month}"))
    if not table_exists(spark, table):
        return spark.createDataFrame([], result.schema)
    return spark.read.schema(result.schema).parquet(table)


def merge_occupation_month(spark: SparkSession, registry: DataFrame, month: str, root: str) -> DataFrame:
    """Upsert one registry month into the stored occupation history."""
    groups = registry_groups(registry.where(F.col(MONTH) == month), REGISTRY, drop_null_keys=True)
    state, history = (os.path.join(root, n) for n in ("occupation_months", "occupation_runs"))
    return merge_persons(spark, groups, month, state, history, runs_of_groups)


def merge_profile_month(spark: SparkSession, registry: DataFrame, month: str, root: str) -> DataFrame:
    """Upsert one registry month into the stored per-person profile."""
    m = registry.where(F.col(MONTH) == month)
    per_month = (
        m.select(
            cpf_key(REGISTRY, m).alias(KEY),
            MONTH,
            F.upper(REGISTRY.occupation_text(m)).alias("_occ"),
            "cod_org_lotacao",
        )
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, MONTH)
        .agg(F.min("_occ").alias("grupo_ocupacao"), F.min("cod_org_lotacao").alias("cod_org_lotacao"))
    )
    state, profiles = (os.path.join(root, n) for n in ("profile_months", "profiles"))
    return merge_persons(spark, per_month, month, state, profiles, latest_profile_of_months)


def merge_in_arrival_order(spark: SparkSession, landed: DataFrame, registry: DataFrame, root: str,
                           merge=merge_occupation_month) -> DataFrame:
    """Merge every registry month, one at a time, in file arrival order."""
    out = None
    for month in arrival_order(landed):
        out = merge(spark, registry, month, root)
    return out

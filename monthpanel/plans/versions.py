"""Gold as numbered versions: written aside, checked, then made current in one step.

A version's rows lie in a folder of their own. It exists once a line in the
version log says so, and appending that line is the last step of publishing. A
write that stops or fails before leaves the log, and so the current version,
as they were. By name, each version is a table and gold itself a view of the
current one, replaced as a whole.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from monthpanel.operators.analytics import GROSS
from monthpanel.operators.audit import assert_publishable
from monthpanel.plans.layers import read_months, table_exists
from monthpanel.specs import GOLD_COLUMNS, GOLD_DDL, KEY, MONTH, SOURCE_PREFIX

LOG = "version int, published_for timestamp, folder string, content string, inputs string"


def content_of(gold: DataFrame) -> str:
    """A digest of gold's rows in any order, apart from their build time."""
    columns = [F.col(n) for n, _ in GOLD_COLUMNS if n != "gold_created_ts"]
    row = [*columns, *[c.isNull() for c in columns]]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(i), *row).cast("decimal(38,0)")), F.lit(0)).cast("string") for i in range(2)]
    return "-".join(map(str, gold.agg(F.count("*"), *sums).first()))


def files_of(tables: list[DataFrame]) -> str:
    """A digest of the files behind some tables: their names, sizes and times of change."""
    files = [t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct() for t in tables]
    digests = [f.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*f.columns).cast("decimal(38,0)")), F.lit(0)).cast("string")) for f in files]
    return " ".join("-".join(map(str, d.first())) for d in digests)


@dataclass(frozen=True)
class GoldVersions:
    """The versions of gold kept under one folder."""

    spark: SparkSession
    root: str

    @property
    def log(self) -> str:
        return os.path.join(self.root, "_versions")

    def all(self) -> list[Row]:
        """The log's lines by version number; one per version."""
        if not table_exists(self.spark, self.log):
            return []
        return self.spark.read.schema(LOG).parquet(self.log).orderBy("version").collect()

    def read(self, version: Row) -> DataFrame:
        folder = os.path.join(self.root, version.folder)
        return read_months(self.spark, folder, GOLD_DDL).select(*[n for n, _ in GOLD_COLUMNS])

    def publish(self, gold: DataFrame, published_for: datetime | None = None, inputs: str | None = None) -> int | None:
        """Make ``gold`` the current version and return its number.

        Gold without rows, or with the very rows and ``inputs`` of the current
        version, is not published; gold that breaks its dictionary raises an error.
        """
        versions = self.all()
        folder = f"data-{uuid.uuid4().hex}"
        path = os.path.join(self.root, folder)
        kept = False
        try:
            gold.write.partitionBy(MONTH).parquet(path)
            stored = read_months(self.spark, path, GOLD_DDL).select(*[n for n, _ in GOLD_COLUMNS])
            content = content_of(stored)
            same = versions and (versions[-1].content, versions[-1].inputs) == (content, inputs)
            if same or content.startswith("0-"):
                return None
            assert_publishable(stored)
            number = versions[-1].version + 1 if versions else 1
            line = self.spark.createDataFrame([(number, published_for, folder, content, inputs)], LOG)
            line.coalesce(1).write.mode("append").parquet(self.log)
            kept = True
            return number
        finally:
            if not kept:
                self._remove(path)

    def _remove(self, path: str) -> None:
        """Delete a folder that this run wrote and did not publish."""
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)

    def register(self, namespace: str, prefix: str = SOURCE_PREFIX) -> str:
        """Name every version ``gold_<prefix>_v<number>``, and the current one gold; returns gold's full name."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        name = f"`{namespace}`.`gold_{prefix}_servidor_mensal`"
        for v in self.all():
            table = f"`{namespace}`.`gold_{prefix}_v{v.version}`"
            path = os.path.join(self.root, v.folder)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({GOLD_DDL}) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{path}'")
            self.spark.sql(f"MSCK REPAIR TABLE {table}")
            columns = ", ".join(n for n, _ in GOLD_COLUMNS)
            current = f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {table}"
        self.spark.sql(current)
        return name

    def report(self) -> DataFrame:
        """Rows, persons and gross pay per version and month, read back from the stored versions."""
        versions, out = self.all(), None
        for v in versions:
            # gold has one row per person and month, which publishing has checked
            months = self.read(v).groupBy(MONTH).agg(F.count("*").alias("rows"), F.count(KEY).alias("persons"), F.sum(GROSS).alias("gross_total"))
            facts = [F.lit(v.version).alias("version"), F.lit(v.published_for).cast("timestamp").alias("published_for"), F.lit(v is versions[-1]).alias("is_current")]
            part = months.select(*facts, MONTH, "rows", "persons", "gross_total")
            out = part if out is None else out.unionByName(part)
        empty = f"version int, published_for timestamp, is_current boolean, {MONTH} string, rows bigint, persons bigint, gross_total double"
        return self.spark.createDataFrame([], empty) if out is None else out

"""Reading the landed tables and stored layers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from monthpanel.specs import DomainSpec


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of an input folder, such as ``payroll_lines``."""
    return spark.read.parquet(table_path(root, name))


def read_domain(spark: SparkSession, root: str, spec: DomainSpec) -> DataFrame:
    """The parsed lines of one domain: one row per data line of its files."""
    return read_table(spark, root, spec.table)

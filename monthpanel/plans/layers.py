"""Storing month-partitioned layers.

Tables are folders of Parquet files partitioned by ``posicao``; the path is
the table's identity. Three write modes cover every layer:

* :func:`replace_months` overwrites only the months present in the data
  (dynamic partition overwrite), so a rerun or reload never doubles rows and
  never touches other months;
* :func:`replace_partitions` does so for finer partitions (bronze files);
* :func:`replace_table` replaces the whole table, rows and schema.

A month that must become empty is replaced by writing an empty frame to its
own partition folder, because an empty dynamic overwrite replaces nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from monthpanel.specs import MONTH

FORMAT = "parquet"


def replace_months(df: DataFrame, path: str, fmt: str = FORMAT) -> None:
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .save(path)
    )


def replace_partitions(df: DataFrame, path: str, columns: list[str], fmt: str = FORMAT) -> None:
    """Overwrite only the partitions (of ``columns``) present in the data."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .save(path)
    )


def list_partition_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Directories matching a glob, from the file system listing only."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jpath)
    return [str(st.getPath().toString()) for st in (found or []) if st.isDirectory()]


def data_files(spark: SparkSession, folder: str) -> set[str]:
    """Names of a partition folder's data files; none if there is no such folder.

    Every write names its files anew, so a partition whose names stay the same
    across a write got no rows from it. This spares reading the rows again.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return {n for n in names if not n.startswith(("_", "."))}


def empty_partition(spark: SparkSession, schema, path: str) -> None:
    """Overwrite one partition folder with no rows."""
    from pyspark.sql.types import StructType

    empty = spark.createDataFrame([], StructType(list(schema.fields)))
    empty.write.format(FORMAT).mode("overwrite").save(path)


def replace_table(df: DataFrame, path: str, fmt: str = FORMAT) -> None:
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(MONTH)
        .save(path)
    )


def empty_month(spark: SparkSession, df_schema, path: str, month: str, fmt: str = FORMAT) -> None:
    """Make one month of a table empty by overwriting its own folder."""
    fields = [f for f in df_schema.fields if f.name != MONTH]
    from pyspark.sql.types import StructType

    empty = spark.createDataFrame([], StructType(fields))
    empty.write.format(fmt).mode("overwrite").save(os.path.join(path, f"{MONTH}={month}"))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_months(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a stored layer, merging per-month schemas."""
    reader = spark.read.format(FORMAT).option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)

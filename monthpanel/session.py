"""Where a session keeps stored layers and checkpoints.

Both locations are read from the session so that a cluster points them at
shared storage: ``spark.monthpanel.lakeDir`` for stored layers (default: a
folder under ``spark.sql.warehouse.dir``) and ``spark.checkpoint.dir`` for
lineage cuts (default: a folder under the warehouse, set only when unset).
On a cluster all machines must share the warehouse, as for Spark's own tables.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.monthpanel.lakeDir"


def _own_folder(spark: SparkSession, name: str) -> str:
    """A folder under the warehouse, with its file system, which need not be the default one."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), name)


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the stored layers of this session."""
    configured = spark.conf.get(LAKE_CONF, None)
    return configured or _own_folder(spark, "monthpanel_lake")


def lake_for(spark: SparkSession, source_root: str, job: str) -> str:
    """A job's own store for one input folder, so inputs never mix."""
    source_root = source_root if "://" in source_root else os.path.abspath(source_root)
    tag = hashlib.sha1(source_root.encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(source_root)) or "root"
    return os.path.join(lake_dir(spark), f"{base}-{tag}", job)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf or _own_folder(spark, "monthpanel_checkpoints")
    sc.setCheckpointDir(target)
    return target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    The plan starts anew at the files, which survive the loss of an executor, and
    joins of stored tables can be split where a key has many rows.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

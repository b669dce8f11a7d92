"""Streaming jobs fed in several batches, with stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from support import assert_same, duck

from monthpanel import jobs
from monthpanel.operators.consolidate import GOLD_WINDOW_PANEL_SQL
from monthpanel.operators.rollups import LEAVE_ROLLUP_SQL
from monthpanel.plans import refresh
from monthpanel.sources.tables import read_table
from monthpanel.specs import DOMAINS


def _stage(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files, one per batch, in ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        (ranked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}")))
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, parts + 1)]


def _move_in(src_dirs, target):
    """Make staged files visible to the stream, as new arrivals."""
    os.makedirs(target, exist_ok=True)
    for d in src_dirs:
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(target, os.path.basename(d) + "-" + name))


@pytest.fixture()
def staged_landed(spark, tiny, tmp_path):
    landed = read_table(spark, tiny, "landed_files")
    parts = _stage(landed, str(tmp_path / "stage"), 6, ["landed_ts", "file_id"])
    return parts, str(tmp_path / "arrivals")


@pytest.mark.parametrize("job, sql", [
    (jobs.stream_bronze_ingest, refresh.STREAM_BRONZE_INGEST_SQL),
    (jobs.stream_leave_counts, LEAVE_ROLLUP_SQL),
    (jobs.stream_gold_refresh, GOLD_WINDOW_PANEL_SQL),
])
def test_stream_jobs_read_tables_of_several_files(spark, tiny, tmp_path, job, sql):
    for name in ("landed_files", *[d.table for d in DOMAINS]):
        read_table(spark, tiny, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same(job(spark, str(tmp_path)), duck(tiny), sql)

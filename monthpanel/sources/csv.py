"""Reading landed CSV files: Latin-1, ``;``-separated, header-driven.

Files are grouped by header layout and each group is read on its own, so
columns are matched by name within a layout (a multi-file CSV read matches
by position); ``enforceSchema`` is off so a file whose header disagrees with
its group fails loudly. Columns get the layout's cleaned names, lineage
(month, file id and path) is attached before the groups are unioned by name.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthpanel.specs import MONTH

ENCODING = "ISO-8859-1"
SEPARATOR = ";"


class HeaderError(ValueError):
    """Header names that clean to an empty or repeated column name."""


def read_csv_group(spark: SparkSession, root: str, files: list[dict], encoding: str = ENCODING,
                   sep: str = SEPARATOR, multi_line: bool = False, mode: str = "PERMISSIVE",
                   escape: str | None = None) -> DataFrame:
    """Read files that share one header layout; add file id, month and path.

    ``files`` holds manifest rows (file_id, posicao, file_path) with paths
    relative to ``root``.
    """
    for f in files:
        layout = list(f.get("layout_columns") or ())
        bad = [n for n, k in Counter(layout).items() if n == "" or k > 1]
        if bad:
            raise HeaderError(f"{f['file_path']}: header names clean to empty or repeated names {bad}")
    paths = [os.path.join(root, f["file_path"]) for f in files]
    reader = spark.read if escape is None else spark.read.option("escape", escape)
    raw = (
        reader.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
        .csv(paths)
    )
    layout = files[0].get("layout_columns")
    df = raw.toDF(*layout) if layout else raw
    written = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.regexp_extract(written, re.escape(urlsplit(root).path.rstrip("/")) + "/(.*)", 1)
    ids = F.create_map(*[x for f in files for x in (F.lit(f["file_path"]), F.lit(f["file_id"]))])
    months = F.create_map(*[x for f in files for x in (F.lit(f["file_path"]), F.lit(f[MONTH]))])
    depths = {f["file_path"].count("/") + 1 for f in files}
    parts = [F.substring_index(below, "/", n) for n in depths]
    rel = F.coalesce(*[F.when(ids[p].isNotNull(), p) for p in parts])
    return df.select(
        ids[rel].cast("bigint").alias("file_id"),
        months[rel].alias(MONTH),
        rel.alias("source_file"),
        *[F.col(c) for c in df.columns],
    )


def read_landed_csv(spark: SparkSession, root: str, files: list[dict], **options) -> DataFrame:
    """Read every given landed file, one read per header layout, unioned by name."""
    groups: dict[tuple, list[dict]] = {}
    for f in files:
        groups.setdefault(tuple(f.get("layout_columns") or ()), []).append(f)
    out = None
    for group in groups.values():
        part = read_csv_group(spark, root, group, **options)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out

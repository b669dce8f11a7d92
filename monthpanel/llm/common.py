"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


#: Text that a task turns into arrays at once; a longer single text is taken alone.
BLOCK_BYTES = 12 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of at most ``limit`` bytes of text (or one row), with their texts.

    Texts are UTF-8 bytes; a null text is empty.
    """
    for batch in batches:
        texts = batch.column(column)
        sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
        total, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            part = batch.slice(start, end - start)
            yield part, [t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()]
            start = end


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with one more column at the end."""
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def lists(owners: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """A list per row ``0..n-1`` of the values whose (ascending) owner is that row."""
    offsets = np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)

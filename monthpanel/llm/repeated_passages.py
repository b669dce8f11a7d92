"""Remove passages that stand anywhere else in the corpus, by suffix sorting.

Every string of ``size`` bytes is filed under an anchor: the least hash of the
shorter strings in it. Equal strings have equal anchors, so only text round
anchors that occur twice can repeat. Neighbouring strings with one anchor form a
stretch. Equal stretches are found by counting; those that share an anchor but
differ go to a shard whose suffixes are put in order by induced sorting, and
neighbours there with ``size`` bytes in common are repeats. An anchor with more
text than a shard holds, such as that of a passage that many documents quote, is
not sorted in one place: its strings are counted one by one, by their hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.llm.common import text_blocks
from monthpanel.session import stored
from monthpanel.llm.suffix_arrays import induced_order

#: Length in bytes of a string that may stand only once.
SIZE = 400
#: Positions whose hashes compete for being the anchor; a power of two.
CHOICES = 256
BLOCK_BYTES = 2 << 20
SHARD_BYTES = 3_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS, PLACES = np.uint64(24), np.uint64((1 << 24) - 1)

STRETCH = "row long, start long, n long, anchor long, content long, looped boolean"
STRING = "row long, start long, anchor long, copies long, string long"


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, f)), dtype=np.uint64) for f in (FACTOR, inverse))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    while width > 1:
        width //= 2
        x = np.minimum(x[:-width], x[width:]) if len(x) > width else x[:0]
    return x


def _hasher(text: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes of ``text`` between given starts and ends."""
    power, inverse = _powers(1 << max(21, int(len(text)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[: len(text)], dtype=np.uint64)])
    return lambda a, b: _mixed((sums[b] - sums[a]) * inverse[a])


def stretches(text: np.ndarray, size: int, choices: int) -> tuple[np.ndarray, ...]:
    """Stretches of the strings of ``size`` bytes in ``text``: start, number of strings, anchor, content, looped.

    ``looped`` says that the anchor's text stands in the stretch more than once, so
    that the stretch may repeat itself. It need not stand twice in any one string:
    in a text that repeats every ``choices`` bytes each string has it once.
    """
    if len(text) < size:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, bool),)
    hashed = _hasher(text)
    gram = size - choices + 1
    at = np.arange(len(text) - gram + 1)
    values, place = hashed(at, at + gram) >> PLACE_BITS << PLACE_BITS, at.astype(np.uint64) & PLACES
    first, last = _least(values | place, choices), _least(values | (PLACES - place), choices)
    anchor = first >> PLACE_BITS
    start = np.flatnonzero(np.diff(anchor, prepend=anchor[0] + np.uint64(1)))
    n = np.diff(np.append(start, len(anchor)))
    looped = np.minimum.reduceat(first & PLACES, start) != np.maximum.reduceat(PLACES - (last & PLACES), start)
    return start, n, anchor[start].view(np.int64), hashed(start, start + n + size - 1).view(np.int64), looped


def _find_stretches(batches: Iterator[pa.RecordBatch], size: int, choices: int) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches, "text", BLOCK_BYTES):
        found = [stretches(np.frombuffer(t, np.uint8), size, choices) for t in texts]
        rows = np.repeat(part.column("row").to_numpy(), [len(f[0]) for f in found])
        names = [x.split()[0] for x in STRETCH.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(np.concatenate(c)) for c in zip(*found))], names)


def _numbers(text: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes (8 at most) from each place of ``text`` on, as one number."""
    padded = np.append(text, np.zeros(7, np.uint8))
    return np.ndarray(len(text), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * width) - 1)


def repeated_starts(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Where in each text a string of ``size`` bytes starts that also starts elsewhere in any of them."""
    joined = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8)
    lengths = np.array([len(t) for t in texts])
    bounds = np.cumsum(lengths + 1) - lengths - 1
    symbols = joined.astype(np.int32) + 2
    symbols[bounds + lengths] = 1
    symbols[-1] = 0
    order = induced_order(symbols)
    change = np.bincount(bounds, minlength=len(symbols)) - np.bincount(bounds + np.maximum(lengths - size + 1, 0), minlength=len(symbols))
    room = np.cumsum(change) > 0
    order = order[room[order]]
    a, b = order[:-1], order[1:]
    width = min(size, 8)
    numbers = _numbers(joined, width)
    for at in reversed([*range(0, size - width, width), size - width]):
        same = numbers[a + at] == numbers[b + at]
        a, b = a[same], b[same]
    repeated = np.zeros(len(symbols), bool)
    repeated[a] = repeated[b] = True
    return [np.flatnonzero(repeated[b : b + n]) for b, n in zip(bounds, lengths)]


def _sort_shard(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Runs of repeated strings in the stretches that occur once; the others are here to be met."""
    out = []
    for row, start, n, at in zip(rows["row"], rows["start"], rows["copies"], repeated_starts(list(rows["text"]), size)):
        if n == 1 and len(at):
            first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            runs = np.diff(np.append(first, len(at)))
            out += zip([row] * len(first), (start + at[first]).tolist(), runs.tolist())
    return pd.DataFrame(out, columns=["row", "start", "n"]).astype("int64")


def _find_strings(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row for every string of the wanted stretches."""
    names = [x.split()[0] for x in STRING.split(", ")]
    for part, texts in text_blocks(batches, "text", BLOCK_BYTES):
        for row, t, wanted in zip(part.column("row").to_pylist(), texts, part.column("wanted").to_pylist()):
            hashed = _hasher(np.frombuffer(t, np.uint8))
            start, n, anchor, copies = (np.array([x[k] for x in wanted], np.int64) for k in ("start", "n", "anchor", "copies"))
            at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            columns = np.full(len(at), row), at, np.repeat(anchor, n), np.repeat(copies, n), hashed(at, at + size).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _counted_runs(strings: DataFrame) -> DataFrame:
    """Runs of repeated strings in the stretches that occur once, as ``_sort_shard`` has them.

    Counts are added up before they are dealt out, so that a string of many
    documents is no more work for one task than any other.
    """
    name = ["anchor", "string"]
    repeated = stored(strings.groupBy(*name).agg(F.sum("copies").alias("n")).where("n > 1").select(*name))
    met = strings.where("copies = 1").join(repeated, name).select("row", "start")
    run = F.col("start") - F.row_number().over(Window.partitionBy("row").orderBy("start"))
    return met.withColumn("run", run).groupBy("row", "run").agg(F.min("start").alias("start"), F.count("*").alias("n")).drop("run")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs that the (start, end) spans cover."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = SIZE, choices: int = CHOICES) -> DataFrame:
    """One row per document: key, n_bytes, the removed spans, and the bytes that are kept.

    Removed is every byte of a string of ``size`` bytes that also starts anywhere
    else in the input, in the same text or another; spans (start, end) are in bytes.
    Nothing is kept of a passage for its first copy. A null text is empty. Rows
    without a key are texts like any other, and so are repeated rows, which are
    copies of each other. No rows give none.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select(F.xxhash64(F.col("id").isNull(), "id", "text").alias("row"), "id", "text")
    found = stored(rows.select("row", "text").where(F.octet_length("text") >= size).mapInArrow(lambda b: _find_stretches(b, size, choices), STRETCH))
    contents = stored(
        found.groupBy("anchor", "content", "n").agg(
            F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("one"), F.max("looped").alias("looped")
        )
    )
    shared = contents.groupBy("anchor").agg((F.count("*") > 1).alias("differ"), (F.sum(F.col("n") + size) > SHARD_BYTES).alias("large"))
    unclear = contents.join(shared, "anchor").where("differ or looped").select("anchor", "content", "copies", "n", "large", "one.*")
    unclear = stored(unclear)

    sorted_bytes, any_large = unclear.agg(F.sum(F.when(~F.col("large"), F.col("n") + size)), F.max("large")).first()
    shards = 1 + (sorted_bytes or 0) // SHARD_BYTES

    def with_wanted(chosen: Column) -> DataFrame:
        wanted = unclear.where(chosen).groupBy("row").agg(F.collect_list(F.struct("start", "n", "anchor", "copies")).alias("wanted"))
        return rows.select("row", "text").join(wanted, "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text", BLOCK_BYTES):
            taken = [
                (row, x["start"], x["anchor"], x["copies"], t[x["start"] : x["start"] + x["n"] + size - 1])
                for row, t, w in zip(part.column("row").to_pylist(), texts, part.column("wanted").to_pylist())
                for x in w
            ]
            kinds = [pa.int64()] * 4 + [pa.binary()]
            columns = zip(*taken) if taken else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "start", "anchor", "copies", "text"])

    pieces = with_wanted(~F.col("large")).mapInArrow(cut, "row long, start long, anchor long, copies long, text binary")
    differing = (
        pieces.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
        .applyInPandas(lambda x: _sort_shard(x, size), "row long, start long, n long")
    )
    if any_large:
        strings = with_wanted(F.col("large")).mapInArrow(lambda b: _find_strings(b, size), STRING)
        differing = differing.union(_counted_runs(stored(strings)).select("row", "start", "n"))
    copied = stored(contents.where("copies > 1").select("anchor", "content", "n"))
    equal = found.join(copied, ["anchor", "content", "n"]).select("row", "start", "n")
    spans = F.struct(F.col("start"), (F.col("start") + F.col("n") + size - 1).alias("end"))
    removed = stored(equal.union(differing).groupBy("row").agg(F.collect_set(spans).alias("spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text", BLOCK_BYTES):
            runs = [merged([(s["start"], s["end"]) for s in x or []]) for x in part.column("spans").to_pylist()]
            kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in r)], [*(s for s, _ in r), len(t)])) for t, r in zip(texts, runs)]
            out = pa.array([[{"start": s, "end": e} for s, e in r] for r in runs], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), sizes, out, pa.array(kept, pa.binary())], [key, "n_bytes", "removed", "kept"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return rows.join(removed, "row", "left").mapInArrow(keep, schema)

"""SimHash near-duplicates: fingerprints of whole texts, linked at a few differing bits.

Equal fingerprints are one node of the link graph. Fingerprints that differ in
``bits`` bits agree in at least half of ``2 * bits`` bit blocks, so each is filed
under every choice of that many blocks, and only fingerprints filed together
are compared. There, distances to reference fingerprints (pivots), computed once
for each, discard every pair whose distances to some pivot differ by more than
``bits``; the survivors are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthpanel.llm.common import free_name, text_blocks, with_column
from monthpanel.session import stored
from monthpanel.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that one task compares with each other come in two parts of about this size.
GROUP = 2048
PIVOTS = np.random.default_rng(1).integers(0, 1 << 64, 12, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits; each is 1 if set in over half of the hashes of the word shingles.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Fewer
    words than a shingle are one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[part : part + (1 << 15)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, result: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its texts' fingerprints as a signed 64-bit column ``result``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield with_column(part, result, pa.array(values.view(np.int64)))

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(result, T.LongType())]))


def as_hex(fingerprint: str | Column) -> Column:
    """16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def block_masks(bits: int) -> list[int]:
    """Masks of which at least one keeps the differing bits of a linked pair out."""
    edges = [round(64 * i / (2 * bits)) for i in range(2 * bits + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def roots(prints: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint, the place of the first that it is linked to, directly or through others."""
    n = len(prints)
    if n == 2:
        return np.array([0, int(np.bitwise_count(prints[0] ^ prints[1]) > bits)])
    far = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    linked = []
    for i in range(n - 1):
        near = np.arange(i + 1, n)
        for pivot in range(len(PIVOTS)):
            near = near[np.abs(far[near, pivot] - far[i, pivot]) <= bits]
            if len(near) < 8:
                break
        linked.append(near[np.bitwise_count(prints[near] ^ prints[i]) <= bits])
    root = np.arange(n)
    while True:
        before = root.copy()
        for i, near in enumerate(linked):
            if len(near):
                root[near] = np.minimum(root[near], root[i])
                root[i] = min(root[i], root[near].min())
        root = root[root]
        if (root == before).all():
            return root


def _links(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column("prints")
        offsets, prints = groups.offsets.to_numpy(), groups.values.to_numpy().view(np.uint64)
        a, b = [], []
        for start, end in zip(offsets, offsets[1:]):
            root = roots(prints[start:end], bits)
            moved = np.flatnonzero(root != np.arange(len(root)))
            a.append(start + moved)
            b.append(start + root[moved])
        a, b = (prints[np.concatenate([np.zeros(0, np.int64), *x])].view(np.int64) for x in (a, b))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def linked_fingerprints(prints: DataFrame, bits: int = MAX_BITS, group: int = GROUP) -> DataFrame:
    """Links (a, b) that join all of the distinct ``prints`` within ``bits`` bits.

    Not every close pair is a row: those that others join already are left out,
    so a group of n gives fewer than n rows from each comparison. A large group
    is cut into parts, and each pair of parts is compared by a task of its own.
    """
    filed = prints.select("print", F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(block_masks(bits))])).alias("k"))
    filed = filed.select("print", "k.*")
    sizes = stored(filed.groupBy("mask", "shared").agg(F.count("*").alias("n")).where("n > 1"))
    parts = F.ceil(F.col("n") / group).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    groups = (
        filed.join(sizes, ["mask", "shared"])
        .select("mask", "shared", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .groupBy("mask", "shared", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.array_sort(F.collect_list("print")).alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
        .distinct()
    )
    return groups.mapInArrow(lambda batches: _links(batches, bits), "a long, b long")


def fingerprint_components(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """(print, first_id, root) per distinct fingerprint of ``prints`` (id, print)."""
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")))
    joined = connected_components(linked_fingerprints(nodes.select("print"), bits)).withColumnRenamed("node", "print")
    return stored(nodes.join(joined, "print", "left").withColumn("root", F.coalesce("root", "print")))


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: its key, fingerprint (hex) and component.

    ``component_id`` is the smallest key among the documents that links join to
    it, its own included. A null or empty text has fingerprint 0 and is linked
    like any other. A document without a key has its component's ID, which is
    null if no member has a key. Repeated rows stay repeated; no rows give none.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    prints = stored(with_fingerprint(texts, "print", shingle_words=shingle_words).drop("text"))
    found = fingerprint_components(prints, bits)
    ids = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = stored(found.join(ids, "root").select("print", "component_id"))
    return prints.join(known, "print").select(F.col("id").alias(key), as_hex("print").alias("fingerprint"), "component_id")


def keep_one_of_each(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates: that of the smallest key.

    Rows without a key come after those with one. Repeated rows are copies too.
    """
    name, tag = free_name(docs, "print"), free_name(docs, "row_tag")
    printed = with_fingerprint(docs, name, text, shingle_words)
    row_tag = lambda k, p: F.xxhash64(F.col(k).isNull(), k, p).alias(tag)
    prints = stored(printed.select(F.col(key).alias("id"), F.col(name).alias("print")))
    first = F.min_by(F.struct("print", "first_id"), F.struct(F.col("first_id").isNull(), "first_id", "print"))
    kept = fingerprint_components(prints, bits).groupBy("root").agg(first.alias("x")).select("x.*")
    kept = stored(kept.select(F.col("print").alias(name), row_tag("first_id", "print")))
    tagged = printed.select("*", row_tag(key, name))
    return tagged.join(kept, [name, tag], "left_semi").dropDuplicates([name, tag]).select(*docs.columns)

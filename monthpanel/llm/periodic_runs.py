"""Stretches of text that repeat themselves: the same words, period after period.

A run is a stretch of words that repeats with some smallest period at least
``REPEATS`` times, fills at least ``MIN_WORDS`` words and cannot be made longer
on either side. Runs are found at several scales. At a scale of ``w`` words
every window of ``w`` places names the place with the least hash of the ``w``
words that start there, its minimizer. Windows a period apart hold the same
words, so inside a run minimizers return at the distance of the period: pairs
of equal minimizers at distances from ``4 * w`` to ``8 * w`` are seeds, which
comparing words extends to whole runs. Periods too short for the smallest scale
are looked for directly, lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from monthpanel.llm.common import text_blocks, with_column

MIN_WORDS = 24
REPEATS = 3
#: Words of the smallest scale; a stretch that repeats is longer than two of them.
SCALE = 8
#: Text that a task splits into words at once.
BLOCK_BYTES = 4 << 20
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _sliding(values: np.ndarray, w: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every window of ``w`` values, a power of two."""
    reach = 1
    while reach < w:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return values


def _minimizers(hashes: np.ndarray, w: int) -> np.ndarray:
    """Places whose hash is the least in some window of ``w`` places."""
    least = np.pad(_sliding(hashes, w, np.minimum), w - 1)
    return np.flatnonzero(_sliding(least, w, np.maximum) == hashes)


def _seeds_at_scale(hashes: np.ndarray, w: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal minimizers that lie 4 to 8 times ``w`` apart.

    Where words repeat within half a window, equal minimizers follow each other
    closely; only the last of such a chain is kept, and each period has one. So
    equal ones are over half a window apart, and a place has at most 16 partners.
    """
    places = _minimizers(hashes, w)
    places = places[np.argsort(hashes[places], kind="stable")]
    names = hashes[places]
    follows = (names[1:] == names[:-1]) & (places[1:] - places[:-1] <= w // 2)
    kept = np.append(~follows, True)
    places, names = places[kept], names[kept]
    found = []
    for step in range(1, len(places)):
        far = places[step:] - places[:-step]
        near = (names[step:] == names[:-step]) & (far < 8 * w)
        if not near.any():
            break
        hit = near & (far >= 4 * w)
        found.append((places[:-step][hit], far[hit]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def _equal_from(words: np.ndarray, place: int, lag: int, way: int) -> int:
    """How many words from ``place`` on, in direction ``way``, equal those ``lag`` later."""
    total, size = 0, 64
    while True:
        a = place + total if way > 0 else max(0, place - total - size + 1)
        b = min(len(words) - lag, a + size) if way > 0 else place - total + 1
        if b <= a:
            return total
        differ = np.flatnonzero(words[a:b] != words[a + lag : b + lag])
        if len(differ):
            return total + int(differ[0] if way > 0 else b - a - 1 - differ[-1])
        total, size = total + b - a, 2 * size


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in an array of word codes, as rows (start, length, period) by start, then period.

    No run is longer than ``longest`` words, if that is known.
    """
    longest = len(words) if longest is None else longest
    hashes, w, seeds = words.astype(np.uint64), 1, []
    while w < SCALE and len(hashes) > w:
        hashes, w = _mixed(hashes[:-w], hashes[w:]), 2 * w
    if w == SCALE:
        for lag in range(1, min(4 * SCALE, len(hashes))):
            # what repeats covers 16 words or more, so it holds a whole window that starts at a multiple of 8
            at = SCALE * np.flatnonzero(hashes[:-lag:SCALE] == hashes[lag::SCALE])
            seeds.append((at, np.full(len(at), lag)))
    while w >= SCALE and REPEATS * 4 * w <= longest:
        seeds.append(_seeds_at_scale(hashes, w))
        hashes, w = _mixed(hashes[:-w], hashes[w:]), 2 * w
    if not seeds:
        return np.empty((0, 3), np.int64)
    places, lags = map(np.concatenate, zip(*seeds))
    order = np.lexsort((places, lags))
    places, lags = places[order], lags[order]
    runs: dict[tuple[int, int], int] = {}
    i = 0
    while i < len(places):
        place, lag = int(places[i]), int(lags[i])
        after = _equal_from(words, place, lag, 1)
        start = place - _equal_from(words, place - 1, lag, -1)
        end = place + after + lag
        if after and end - start >= max(MIN_WORDS, REPEATS * lag):
            runs.setdefault((start, end), lag)  # lags ascend, so the smallest period comes first
        # further seeds of this lag inside the stretch would only find it again
        last = i + int(np.searchsorted(lags[i:], lag, side="right"))
        i += max(1, int(np.searchsorted(places[i:last], place + after, side="left")))
    return np.array(sorted((a, b - a, q) for (a, b), q in runs.items()), np.int64).reshape(-1, 3)


def repeated_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in some run after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _codes(texts: list[list[bytes]]) -> np.ndarray:
    """One code per distinct word of all texts, and one of its own after each text."""
    known = {word: code for code, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
    parts = []
    for i, words in enumerate(texts):
        parts += [np.fromiter(map(known.__getitem__, words), np.int64, len(words)), [len(known) + i]]
    return np.concatenate(parts)


def with_runs(docs: DataFrame, runs: str, collapsed: str, text: str = "text") -> DataFrame:
    """``docs`` with the runs of each text and the text without their repeats.

    Words are stretches of anything but ASCII white space, numbered from 0.
    ``runs`` lists (start, length, period) by start, then period; ``collapsed``
    holds, joined by single blanks, the words that no run contains after its
    first period. A null or blank text has no runs and collapses to an empty
    one. All other columns and all rows stay.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text, BLOCK_BYTES):
            split = [t.split() for t in texts]
            found = find_runs(_codes(split), max(map(len, split)))
            starts = np.cumsum([0] + [len(words) + 1 for words in split])
            first = np.searchsorted(found[:, 0], starts)
            kept = []
            for i, words in enumerate(split):
                if first[i + 1] > first[i]:
                    mine = found[first[i] : first[i + 1]] - [starts[i], 0, 0]
                    words = [w for w, gone in zip(words, repeated_words(len(words), mine).tolist()) if not gone]
                kept.append(b" ".join(words).decode())
            found[:, 0] -= starts[np.searchsorted(starts, found[:, 0], side="right") - 1]
            columns = [pa.array(np.ascontiguousarray(c)) for c in found.T]
            rows = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), rows)
            yield with_column(with_column(part, runs, lists), collapsed, pa.array(kept, pa.string()))

    fields = [*docs.schema.fields, T.StructField(runs, RUNS), T.StructField(collapsed, T.StringType())]
    return docs.mapInArrow(add, T.StructType(fields))

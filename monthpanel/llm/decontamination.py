"""Find benchmark passages in training text with an FM-index per shard.

A task turns its documents into word codes, indexes them (Burrows-Wheeler
transform, wavelet-matrix ranks, sampled suffix positions) and looks up every
benchmark window by backward search. Only words that stand in a benchmark
word pair (or are a whole benchmark text) are indexed; no other word can be in
a window. Nothing is shuffled: documents meet the benchmark where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthpanel.llm.common import free_name, lists, text_blocks, with_column
from monthpanel.llm.suffix_arrays import doubled_order

#: Words of a window; a shorter benchmark text is one window.
WINDOW = 13
#: Benchmark words that are searched in one pass over the documents.
PHRASE_WORDS = 2_000_000
#: Every so many-th suffix position is kept.
SAMPLE = 8
PAIR_BITS = 22

END, GAP, FIRST_WORD = 0, 1, 2

#: Lower-cases A-Z and turns ASCII that is neither letter nor digit into blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField(
            "spans",
            T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])),
        ),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit plane at a time."""

    def __init__(self, symbols: np.ndarray):
        self.planes = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self.planes.append((bit, zeros_before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its ``end``."""
        start = np.zeros_like(end)
        for bit, zeros_before in self.planes:
            one, zeros = symbol >> bit & 1 == 1, zeros_before[-1]
            a, b = zeros_before[start], zeros_before[end]
            start, end = np.where(one, zeros + start - a, a), np.where(one, zeros + end - b, b)
        return end - start


class FmIndex:
    """Finds phrases in a sequence of word codes that ends with ``END``."""

    def __init__(self, symbols: np.ndarray):
        order = doubled_order(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.ranks = WaveletMatrix(self.last)
        self.sampled = order % SAMPLE == 0
        self.position = np.where(self.sampled, order, -1)

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence. Phrases are rows, right-aligned."""
        known = phrases < len(self.before) - 1
        alive = np.flatnonzero(known[:, -1])
        last = phrases[alive, -1]
        low, high = self.before[last], self.before[last + 1]
        found = []
        for used in range(1, phrases.shape[1] + 1):
            kept = low < high
            alive, low, high = alive[kept], low[kept], high[kept]
            whole = sizes[alive] == used
            found.append((alive[whole], low[whole], high[whole]))
            going = ~whole & (known[alive, -used - 1] if used < phrases.shape[1] else False)
            alive, low, high = alive[going], low[going], high[going]
            if not len(alive):
                break
            symbol = phrases[alive, -used - 1]
            low, high = self.step(symbol, low), self.step(symbol, high)
        phrase, low, high = (np.concatenate(x) for x in zip(*found))
        count = high - low
        first = np.repeat(np.cumsum(count) - count, count)
        return np.repeat(phrase, count), self.locate(np.repeat(low, count) + np.arange(count.sum()) - first)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of index rows: walk back to the next sampled one."""
        steps = np.zeros(len(row), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[row])):
            at = row[walking]
            row[walking] = self.step(self.last[at], at)
            steps[walking] += 1
        return self.position[row] + steps


class Phrases:
    """Distinct windows of a block of benchmark texts, as word codes."""

    def __init__(self, texts: list[tuple[str | None, list[bytes]]], window: int):
        self.codes: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        pairs, single = [], []
        for item, words in texts:
            coded = tuple(self.codes.setdefault(w, len(self.codes) + FIRST_WORD) for w in words)
            pairs += zip(coded, coded[1:])
            single += coded if len(coded) == 1 else ()
            for i in range(max(1, len(coded) - window + 1)):
                owners.setdefault(coded[i : i + window], set()).update([] if item is None else [item])
        self.sizes = np.array([len(p) for p in owners])
        self.table = np.array([(GAP,) * (window - len(p)) + p for p in owners], np.int64)
        self.items = [sorted(x) for x in owners.values()]
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        if pairs:
            self.pairs[self.slot(*np.array(pairs, np.uint64).T)] = True
        self.single = np.zeros(len(self.codes) + FIRST_WORD, bool)
        self.single[single] = True

    @staticmethod
    def slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A pair's place in the table of pairs; a shared place only costs time."""
        mixed = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xD6E8FEB86659FD93)
        return mixed >> np.uint64(64 - PAIR_BITS)

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word of each text, then (phrase, first word, end word) of all occurrences."""
        split, get = [words_of(t) for t in texts], self.codes.get
        starts = np.concatenate([[0], np.cumsum([len(x) for x in split])]).astype(np.int64)
        code = np.fromiter((get(w, GAP) for x in split for w in x), np.int64, starts[-1])
        none = np.zeros(0, np.int64)
        paired = self.pairs[self.slot(code[:-1].astype(np.uint64), code[1:].astype(np.uint64))]
        kept = self.single[code]
        kept[:-1] |= paired
        kept[1:] |= paired
        at = np.flatnonzero(kept & (code != GAP))
        if not len(at):
            return starts, none, none, none
        first = np.zeros(len(code) + 1, bool)
        first[starts] = True
        breaks = first[at] | (np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) + np.cumsum(breaks)
        symbols = np.full(place[-1] + 2, GAP)
        symbols[place], symbols[-1] = code[at], END
        word = np.zeros(len(symbols), np.int64)
        word[place] = at
        phrase, position = FmIndex(symbols).search(self.table, self.sizes)
        return starts, phrase, word[position], word[position] + self.sizes[phrase]


def _merged(starts: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint covered runs; runs of different texts are kept apart by a spare word each."""
    size = int(starts[-1]) + len(starts)
    change = np.bincount(begin, minlength=size) - np.bincount(end, minlength=size)
    covered = np.concatenate([[0], np.cumsum(change) > 0, [0]])
    edges = np.diff(covered)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, text: str, result: str) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches, text):
        n = part.num_rows
        starts, phrase, begin, end = phrases.find(texts)
        doc = np.searchsorted(starts, begin, side="right") - 1
        items = {(d, i) for d, p in set(zip(doc.tolist(), phrase.tolist())) for i in phrases.items[p]}
        sizes, earlier = np.diff(starts), None
        if result in part.schema.names:
            earlier = part.column(result).to_pylist()
            part = part.drop_columns([result])
            old = [(d, s["start"], s["end"]) for d, x in enumerate(earlier) for s in x["spans"]]
            if old:
                d, s, e = np.array(old).T
                doc, begin, end = np.append(doc, d), np.append(begin, starts[d] + s), np.append(end, starts[d] + e)
            items |= {(d, i) for d, x in enumerate(earlier) for i in x["items"]}
        begin, end = _merged(starts, begin + doc, end + doc)
        owner = np.searchsorted(starts + np.arange(n + 1), begin, side="right") - 1
        shift = starts[owner] + owner
        spans = pa.StructArray.from_arrays([pa.array(begin - shift), pa.array(end - shift)], ["start", "end"])
        ordered = sorted(items)
        hits = [
            pa.array(sizes),
            lists(owner, n, spans),
            lists(np.array([d for d, _ in ordered], np.int64), n, pa.array([i for _, i in ordered], pa.string())),
        ]
        yield with_column(part, result, pa.StructArray.from_arrays(hits, HITS.names))


def phrase_blocks(
    benchmark: DataFrame, item: str, text: str, window: int, block_words: int
) -> Iterator[Phrases]:
    """The benchmark's windows in blocks of about ``block_words`` words, at least one block."""
    block, size, none = [], 0, True
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if words := words_of((row[1] or "").encode()):
            block.append((row[0], words))
            size += len(words)
        if size >= block_words:
            yield Phrases(block, window)
            block, size, none = [], 0, False
    if block or none:
        yield Phrases(block, window)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    result: str,
    *,
    text: str = "text",
    item: str = "item_id",
    phrase_text: str = "text",
    window: int = WINDOW,
    block_words: int = PHRASE_WORDS,
) -> DataFrame:
    """``docs`` with a struct column ``result``: word count, hit spans, items found.

    A window is ``window`` consecutive words of a benchmark text. ``spans`` are
    the merged runs of words inside any occurrence, as word positions, end
    exclusive; ``items`` the benchmark rows with an occurring window. A larger
    benchmark takes one more pass over the documents per block of words, so
    what is sent to a task is bounded.

    A null text has no words. Benchmark rows without words find nothing, those
    without an ID hit words but name no item, repeated ones count once. Without
    a benchmark or documents there are no hits or rows. Other columns pass
    through; ``result`` must be a new name.
    """
    sc, schema = docs.sparkSession.sparkContext, T.StructType([*docs.schema.fields, T.StructField(result, HITS)])
    for phrases in phrase_blocks(benchmark, item, phrase_text, window, block_words):
        shared = sc.broadcast(phrases)
        docs = docs.mapInArrow(lambda it, shared=shared: _search(it, shared.value, text, result), schema)
    return docs


def hit_words(result: str):
    """Words inside any span of ``result``."""
    return F.aggregate(f"{result}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(result: str):
    """At least a twentieth of a document's words are hit."""
    hit = hit_words(result)
    return (hit > 0) & (20 * hit >= F.col(f"{result}.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; every other row stays as it is."""
    result = free_name(docs, "benchmark_hits")
    return with_benchmark_hits(docs, benchmark, result).where(~is_contaminated(result)).drop(result)

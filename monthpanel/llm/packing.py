"""Packing tokenized documents into as few sequences of fixed size as possible.

A plan is made from how many pieces there are of each length, which is never
more than one count per length up to the size of a sequence. Starting with the
longest piece, a gap is closed exactly where one, two or three of the lengths
still left add up to it; otherwise the longest piece that fits goes in and the
search goes on with the smaller gap. A combination is used as often as its
lengths last, so the plan stays small however many pieces there are. Spark
numbers the pieces of each length and looks up where each number goes.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from monthpanel.llm.common import free_name, text_blocks
from monthpanel.session import stored

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Distinct words whose tokens a task remembers; once there are more, it starts anew.
KNOWN_WORDS = 500_000
#: A token as little-endian bytes.
TOKEN = struct.Struct("<I").pack
#: Words that are tokenized as one text, and how many such texts at once.
JOINED_WORDS, BATCH_GROUPS = 50, 100
#: What stands between the words of such a text: a token of its own.
BETWEEN = b"|"
#: ASCII punctuation right after a Latin letter or a digit.
AFTER_LETTER = re.compile(r"[!-/:-@\[-`{-~](?<=[0-9A-Za-zÀ-ÖØ-öø-ɏ].)")
#: Text that a task turns into tokens at once.
BLOCK_BYTES = 2 << 20
#: What a plan says of one length: pieces from number ``first`` on go ``each`` to a sequence, from ``sequence`` on, at ``offset``.
PLACES = np.dtype([(n, np.int64) for n in ("length", "first", "each", "sequence", "offset")])


class WordTokens:
    """Tokens of whole texts, each distinct word being tokenized once.

    Holds for tokenizers that drop white space and never join what it separates.
    Where the tokenizer also ignores case and divides words before punctuation,
    so does this, which leaves fewer distinct words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        letters, marks = string.ascii_lowercase, string.punctuation
        both, *apart = (self.ids(t) for t in (letters.upper() + marks, letters, marks))
        self.divides = both.tolist() == np.concatenate(apart).tolist()
        self.direct = self.divides and [t.id for t in self.tokenizer.model.tokenize(letters)] == apart[0].tolist()
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        between = self.ids(BETWEEN.decode())
        self.between = int(between[0]) if len(between) == 1 else None

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def evened(self, text: bytes) -> bytes:
        """A text with the same tokens but fewer distinct words: small letters, and a space before punctuation."""
        small = text.lower()
        if not self.divides or any(token in small for token in self.added):
            return text
        if b"\xcc" not in text and b"\xcd" not in text:  # U+0300 to U+037F: some join small letters but not capital ones
            text = small
        return AFTER_LETTER.sub(r" \g<0>", text.decode()).encode()

    def learn(self, words: list[bytes]) -> None:
        """Tokenize words: those of small letters a to z by the model alone, others joined and cut at the tokens between."""
        if self.direct:
            model, plain = self.tokenizer.model, [w for w in words if w.isalpha() and w.islower()]
            self.known.update((w, b"".join(TOKEN(t.id) for t in model.tokenize(w.decode()))) for w in plain)
            words = [w for w in words if w not in self.known]
        alone = [w for w in words if self.between is None or BETWEEN in w]
        others = [w for w in words if self.between is not None and BETWEEN not in w]
        groups = [[w] for w in alone] + [others[i : i + JOINED_WORDS] for i in range(0, len(others), JOINED_WORDS)]
        for some in (groups[i : i + BATCH_GROUPS] for i in range(0, len(groups), BATCH_GROUPS)):
            texts = [(b" " + BETWEEN + b" ").join(group).decode() for group in some]
            for group, found in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(found.ids, "<u4")
                cuts = 4 * np.flatnonzero(ids == self.between) if len(group) > 1 else np.empty(0, int)
                starts, ends = [0, *(cuts + 4).tolist()], [*cuts.tolist(), 4 * len(ids)]
                data = ids.tobytes()
                self.known.update((w, data[start:end]) for w, start, end in zip(group, starts, ends, strict=True))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The tokens of each text as little-endian unsigned 32-bit numbers."""
        split = [self.evened(text).split() for text in texts]
        words = set(chain.from_iterable(split))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(list(words.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """Kept by a Python worker for all its tasks, each of which has a core to itself."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """The other columns of ``docs`` with (piece, start, length, ids) for each piece of each text.

    ``ids`` holds the tokens as little-endian unsigned 32-bit numbers. Every text
    ends in the token ``end``, which is all that a null or blank one has. Only
    texts of more than ``size`` tokens are cut, into pieces of that size and a rest.
    ``tokenizer`` is the path of a tokenizer file that every machine can read.
    """
    others = [f for f in docs.schema.fields if f.name != text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for part, texts in text_blocks(batches, text, BLOCK_BYTES):
            rows, pieces = [], []
            for row, ids in enumerate(tokens(texts)):
                ids += struct.pack("<I", end)
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    mine = ids[start : start + 4 * size]
                    rows.append(row)
                    pieces.append((piece, start // 4, len(mine) // 4, mine))
            kept = part.select([f.name for f in others]).take(pa.array(rows, pa.int64()))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*pieces), kinds)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "piece", "start", "length", "ids"])

    added = "piece int, start long, length long, ids binary"
    return docs.mapInArrow(cut, T.StructType([*others, *T._parse_datatype_string(added).fields]))


class Complements:
    """Which one, two or three of the available lengths add up to a gap."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.by_sum: dict[int, tuple[int, ...]] = {}

    def lasts(self, lengths: tuple[int, ...]) -> int:
        """How many times all of ``lengths`` can be taken."""
        return min(int(self.counts[x]) // lengths.count(x) for x in set(lengths))

    def pair(self, total: int) -> tuple[int, ...] | None:
        low = np.arange(total // 2, 0, -1)
        both = (self.counts[low] > 0) & (self.counts[total - low] > (total - low == low))
        return (int(total - low[both][-1]), int(low[both][-1])) if both.any() else None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """The combination with the longest piece; a sum once found is looked up while it lasts."""
        if self.counts[gap]:
            return (gap,)
        found = self.by_sum.get(gap)
        if found is not None and (not found or self.lasts(found)):
            return found or None  # lengths only get fewer, so a sum without a combination stays so
        found = self.pair(gap)
        for longest in () if found else np.flatnonzero(self.counts[:gap])[::-1].tolist():
            if 3 * longest < gap:
                break
            rest = self.pair(gap - longest) if gap - longest > 1 else None
            if rest and self.lasts((longest, *rest)):
                found = (longest, *rest)
                break
        self.by_sum[gap] = found or ()
        return found


def plan(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where pieces go, as ``PLACES``, when there are ``counts[n]`` pieces of length n."""
    left = Complements(counts.astype(np.int64))
    used, places, sequence = np.zeros(size + 1, np.int64), [], 0
    while left.counts.any():
        taken: list[int] = []
        gap = size
        while gap:
            fits = np.flatnonzero(left.counts[: gap + 1])
            if not len(fits):
                break
            found = (taken and left.exact(gap)) or (int(fits[-1]),)
            taken += found
            gap -= sum(found)
            left.counts[list(set(found))] -= [found.count(x) for x in set(found)]
        each = {x: taken.count(x) for x in taken}
        for x, n in each.items():
            left.counts[x] += n
        times, offset = left.lasts(tuple(taken)), 0
        for x, n in each.items():
            places.append((x, used[x], n, sequence, offset))
            used[x] += times * n
            left.counts[x] -= times * n
            offset += x * n
        sequence += times
    return np.sort(np.array(places, PLACES), order=["length", "first"])


def _numbered(pieces: DataFrame) -> DataFrame:
    """(row, piece, length, number) with the pieces of each length numbered from 0, without gaps.

    Rows are numbered within the task that wrote them, then moved up by what all earlier tasks hold.
    """
    sized = pieces.select("row", "piece", "length", F.shiftrightunsigned("row", 33).alias("task"))
    inside = F.row_number().over(Window.partitionBy("length", "task").orderBy("row", "piece"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.groupBy("length", "task").count()
    before = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return sized.withColumn("inside", inside).join(before, ["length", "task"]).select("row", "piece", "length", (F.col("before") + F.col("inside") - 1).alias("number"))


def pack(docs: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """:func:`token_pieces` of ``docs``, each with its ``sequence_id`` and its ``offset`` there.

    Sequences have at most ``size`` tokens and no gaps between their pieces.
    Repeated rows are packed like any others; no rows give none. Columns of
    ``docs`` that are named like an added one are left out.
    """
    added = {"piece", "start", "length", "ids", "row", "sequence_id", "offset"}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added and c != text])
    if text.lower() in added:
        docs, text = docs.withColumnRenamed(text, free_name(docs, "text")), free_name(docs, "text")
    pieces = stored(token_pieces(docs.withColumn("row", F.monotonically_increasing_id()), tokenizer, text, size, end))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = plan(counts, size)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(counts.max()) + 1
        firsts = places["length"] * span + places["first"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = places[np.searchsorted(firsts, length * span + number, side="right") - 1]
            turn, place = np.divmod(number - at["first"], at["each"])
            columns = [pa.array(at["sequence"] + turn), pa.array(at["offset"] + place * length)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("piece"), *columns], ["row", "piece", "sequence_id", "offset"])

    placed = _numbered(pieces).mapInArrow(look_up, "row long, piece int, sequence_id long, offset long")
    return pieces.join(placed, ["row", "piece"]).select(*[c for c in pieces.columns if c != "row"], "sequence_id", "offset")

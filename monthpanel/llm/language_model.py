"""Log probabilities of texts under a hierarchical Pitman-Yor model of word pairs.

Each word has a restaurant for what follows it, and all of them share one parent:
the restaurant of single words, whose base is uniform over the vocabulary. Gibbs
sampling seats the customers (training tokens) of every dish (word) again and
again; predictive probabilities are linear in the numbers of tables, so their
average over the samples is that of the average tables. The parent counts every
training token, the "maximal path" form of the hierarchy.

Tasks work on blocks of texts. A block sends its distinct words, and then its
distinct pairs, as packed arrays to the bucket that owns them, and gets their
statistics back, so what moves grows with the distinct pairs of blocks and no
frequent word meets in one place: a restaurant with many customers is split into
slices of its dishes. These are seated in rounds, each given the tables that all
slices together had in the round before, until that total stands still.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthpanel.llm.common import text_blocks
from monthpanel.session import stored

STRENGTH, DISCOUNT = 1.0, 0.75
SWEEPS, BURN_IN = 6, 2
#: Text of a block: a block with all that is known of its words and pairs is one row, so this bounds a task's memory.
BLOCK_BYTES = 8 << 20
#: Distinct words or pairs that one task brings together, about.
BUCKET_ENTRIES = 3_000_000
#: Customers of a slice of a large restaurant.
SLICE_CUSTOMERS = 1_000_000
#: Slices are seated again until their restaurant's tables change by less than this share.
SETTLED, MOST_ROUNDS = 0.01, 20
END_HASH = np.uint64(0x51ED270B7A3C4D21)

MESSAGE = "bucket int, block long, names binary, counts binary, priors binary, sizes binary"
REPLY = "bucket int, block long, counts binary, tables binary, customers long, types long, all_tables double, large binary"
SLICE = "place long, tables double"


def seat(
    counts: np.ndarray,
    prior: np.ndarray,
    restaurant: np.ndarray,
    slices: np.ndarray,
    rng: np.random.Generator,
    whole: np.ndarray | None = None,
) -> np.ndarray:
    """Mean number of tables per dish over Gibbs sweeps.

    ``counts`` are a dish's customers, ``prior`` its probability in the parent,
    ``restaurant`` where it is served and ``slices`` (per restaurant) into how many
    parts of the same kind that was split, or ``whole`` its tables in all parts, if
    they are known. A sweep takes away all customers of a dish and seats them
    again given the other dishes' tables: one by one at first, later in parties of
    an eighth of those seated.
    """
    order = np.argsort(-counts, kind="stable")
    c, p, r = counts[order], prior[order], restaurant[order]
    tables, mean = (c > 0).astype(float), np.zeros(len(c))
    for sweep in range(SWEEPS):
        others = np.maximum((slices * np.bincount(r, tables, len(slices)) if whole is None else whole)[r] - tables, 0)
        tables, seated = (c > 0).astype(float), 1
        while n := int(np.searchsorted(-c, -seated)):
            party = np.minimum(c[:n] - seated, max(1, seated // 8))
            new = (STRENGTH + DISCOUNT * (others[:n] + tables[:n])) * p[:n]
            tables[:n] += rng.binomial(party, new / (new + seated - DISCOUNT * tables[:n]))
            seated += max(1, seated // 8)
            np.minimum(tables[:n], np.minimum(c[:n], seated), out=tables[:n])
        if sweep >= BURN_IN:
            mean += tables / (SWEEPS - BURN_IN)
    result = np.empty(len(c))
    result[order] = mean
    return result


def _packed(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all values together, then the second ones, and so on."""
    width = values.dtype.itemsize
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T.tobytes(), 1)


def _unpacked(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed_names(names: np.ndarray) -> bytes:
    """Ascending names as their differences, which are small within a restaurant."""
    return _packed(np.diff(names, prepend=np.uint64(0)))


def _unpacked_names(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [x.split() for x in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


BLOCK = "block long, texts long, held_out binary, sizes binary, tokens binary, words binary, trained binary, entries long"


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, because a row holds a whole block."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _tokenized(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """A row per block of texts: tokens as places in the block's distinct words."""
    block = TaskContext.get().partitionId() << 32
    for part, texts in text_blocks(batches, "text", limit):
        split = [t.lower().split() for t in texts]
        sizes = np.array([len(x) + 1 for x in split], np.int64)
        coded = pa.array([w for x in split for w in x], pa.binary()).dictionary_encode()
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
        tokens = np.zeros(sizes.sum(), np.int32)
        inner = np.ones(len(tokens), bool)
        inner[np.cumsum(sizes) - 1] = False
        tokens[inner] = coded.indices.to_numpy() + 1
        held = part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        trained = np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(hashes) + 1)
        words = np.append(END_HASH, hashes)
        values = (_packed(x) for x in (held, sizes, tokens, words, trained))
        facts = _rows([(block, len(texts), *values, len(words))], BLOCK)
        ids = part.column("id")
        ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        yield pa.RecordBatch.from_arrays([*facts.columns, ids], [*facts.schema.names, "ids"])
        block += 1


def _owned(owner: np.ndarray, names: np.ndarray) -> dict[int, np.ndarray]:
    """The places of every bucket's entries, by ascending name."""
    order = np.lexsort((names, owner))
    first = np.flatnonzero(np.diff(owner[order], prepend=-1))
    return dict(zip(owner[order][first].tolist(), np.split(order, first[1:])))


def _word_owner(words: np.ndarray, buckets: int) -> np.ndarray:
    return (words % np.uint64(buckets)).astype(np.int64)


def _send(block: int, owner: np.ndarray, names: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """A message to every bucket with the names, counts, priors and sizes of its entries."""
    for bucket, at in _owned(owner, names).items():
        yield bucket, block, _packed_names(names[at]), *(_packed(x[at]) for x in columns)


def _send_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for row in _each(batches):
        words, trained = _unpacked(row["words"], np.uint64), _unpacked(row["trained"], np.int64)
        one = np.ones(len(words), np.float16)
        yield _rows(list(_send(row["block"], _word_owner(words, buckets), words, trained, one, one)), MESSAGE)


def _split(customers: np.ndarray) -> np.ndarray:
    """Into how many slices a restaurant is cut, as a power of two."""
    return np.log2(1 + customers // SLICE_CUSTOMERS).round().astype(np.uint64)


def _place(word: np.ndarray, part: np.ndarray) -> np.ndarray:
    """32 bits that name a slice of a word's restaurant."""
    return (word + part * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


@dataclass
class _Slices:
    """Tables of the restaurants that are cut: those that seating went by, and those that came of it."""

    places: np.ndarray  # of all slices, ascending
    given: np.ndarray
    tables: np.ndarray

    def seated(self, names: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tables of a bucket's entries in slices, the same whenever it is asked, and of their restaurants."""
        places, served = np.unique(names >> np.uint64(32), return_inverse=True)
        at = np.searchsorted(self.places, places)
        rng = np.random.default_rng(int(names[0]))
        return seat(counts, prior, served, np.ones(len(places)), rng, self.given[at]), self.tables[at][served]


def _merged(messages: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """A bucket's distinct names, their counts, priors and sizes, and where each block's entries are among them."""
    column = lambda name, kind: np.concatenate([_unpacked(x, kind) for x in messages[name]])
    sent = [_unpacked_names(x) for x in messages["names"]]
    lengths = np.cumsum([len(x) for x in sent])[:-1]
    names, first, entry = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
    del sent
    counts = np.bincount(entry, column("counts", np.int64), len(names)).astype(np.int64)
    return names, counts, *(column(x, np.float16)[first] for x in ("priors", "sizes")), np.split(entry, lengths)


def _gathered(messages: pd.DataFrame) -> pd.DataFrame:
    """One message with all entries of a bucket."""
    names, *entries, _ = _merged(messages)
    return pd.DataFrame([(messages["bucket"].iloc[0], 0, _packed_names(names), *map(_packed, entries))], columns=[x.split()[0] for x in MESSAGE.split(", ")])


def _slice_tables(batches: Iterator[pa.RecordBatch], slices: _Slices) -> Iterator[pa.RecordBatch]:
    """The tables of every slice in the gathered messages."""
    for row in _each(batches):
        names, counts, prior = _unpacked_names(row["names"]), _unpacked(row["counts"], np.int64), _unpacked(row["priors"], np.float16)
        tables, _ = slices.seated(names, counts, 10.0 ** prior.astype(float))
        places, served = np.unique(names >> np.uint64(32), return_inverse=True)
        yield _rows(list(zip(places.tolist(), np.bincount(served, tables).tolist())), SLICE)


def _settled(gathered: DataFrame, words: np.ndarray, customers: np.ndarray) -> _Slices:
    """Seat the slices of the large restaurants of ``words`` until their tables agree."""
    parts = 1 << _split(customers).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), parts)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    places = _place(words[owner], part.astype(np.uint64))
    order = np.argsort(places)
    places, owner, total = places[order], owner[order], customers**DISCOUNT
    for _ in range(MOST_ROUNDS):
        slices = _Slices(places, total[owner], total[owner])
        found = gathered.mapInArrow(lambda b, s=slices: _slice_tables(b, s), SLICE).collect()
        at = np.searchsorted(places, np.array([r["place"] for r in found], np.uint64))
        before, total = total, np.bincount(owner[at], [r["tables"] for r in found], len(words))
        if np.all(abs(total - before) <= SETTLED * before):
            break
    return _Slices(places, before[owner], total[owner])


def _bucket(messages: pd.DataFrame, buckets: int, of_words: bool, slices: _Slices | None = None) -> pd.DataFrame:
    """Customers and mean tables of all entries of a bucket, sent back to the blocks that asked."""
    names, counts, priors, sizes, sent = _merged(messages)
    types = int((counts > 0).sum())
    tables, whole, large = np.zeros(len(names)), np.zeros(len(names)), counts[:0]
    if of_words:
        prior, served, parts = np.full(len(names), 1 / (buckets * types + 1)), np.zeros(len(names), np.int64), np.array([buckets])
        large, inner = np.flatnonzero(_split(counts)), np.ones(len(names), bool)
    else:
        prior, inner = 10.0 ** priors.astype(float), sizes == 0
        served = np.unique(names >> np.uint64(32), return_inverse=True)[1]
        parts = np.ones(served.max() + 1)
        if not inner.all():
            tables[~inner], whole[~inner] = slices.seated(names[~inner], counts[~inner], prior[~inner])
    tables[inner] = seat(counts[inner], prior[inner], served[inner], parts, np.random.default_rng(int(names[0])))
    whole[inner] = (parts * np.bincount(served[inner], tables[inner], len(parts)))[served[inner]]
    rows = [
        (bucket, block, _packed(counts[e]), _packed(np.stack([tables[e], whole[e]]).astype(np.float32)), 0, 0, 0.0, None)
        for bucket, block, e in zip(messages["bucket"], messages["block"], sent)
    ]
    rows[0] = (*rows[0][:4], int(counts.sum()), types, float(tables.sum()), np.append(names[large], counts[large].astype(np.uint64)).tobytes())
    return pd.DataFrame(rows, columns=[x.split()[0] for x in REPLY.split(", ")])


def _answers(replies: list[dict], owner: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts and (tables of the entry, of its restaurant) in the order of the block's entries."""
    counts, tables, owned = np.zeros(len(owner), np.int64), np.zeros((2, len(owner)), np.float32), _owned(owner, names)
    for reply in replies:
        at = owned[reply["bucket"]]
        counts[at], tables[:, at] = _unpacked(reply["counts"], np.int64), _unpacked(reply["tables"], np.float32).reshape(2, -1)
    return counts, tables


class _Block:
    """A block's tokens with the statistics of its words, and its distinct pairs."""

    def __init__(self, row: dict, buckets: tuple[int, int], customers: int, types: int, all_tables: float):
        self.tokens, self.sizes = _unpacked(row["tokens"], np.int32), _unpacked(row["sizes"], np.int64)
        self.held, self.words = _unpacked(row["held_out"], bool), _unpacked(row["words"], np.uint64)
        self.counts, tables = _answers(row["word_replies"], _word_owner(self.words, buckets[0]), self.words)
        base = (STRENGTH + DISCOUNT * all_tables) / (types + 1)
        self.single = (self.counts - DISCOUNT * tables[0].astype(float) + base) / (STRENGTH + customers)
        before = np.roll(self.tokens, 1).astype(np.int64)
        before[np.cumsum(self.sizes) - self.sizes] = 0
        pairs, self.pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.context, self.word = pairs // len(self.words), pairs % len(self.words)
        split = _split(self.counts)
        word = self.words[self.word] >> np.uint64(32)
        part = word & ((np.uint64(1) << split[self.context]) - np.uint64(1))
        place = _place(self.words[self.context], part)
        self.names, self.split = place << np.uint64(32) | word, split[self.context].astype(np.float16)
        self.owner = ((place * np.uint64(0x9E3779B1) >> np.uint64(8)) % np.uint64(buckets[1])).astype(np.int64)

    def messages(self, block: int, only_slices: bool = False) -> Iterator[tuple]:
        trained = np.bincount(self.pair_of[np.repeat(~self.held, self.sizes)], minlength=len(self.word))
        prior = np.log10(self.single[self.word]).astype(np.float16)
        chosen = self.split > 0 if only_slices else slice(None)
        return _send(block, *(x[chosen] for x in (self.owner, self.names, trained, prior, self.split)))

    def scores(self, replies: list[dict], customers: int, types: int) -> list[np.ndarray]:
        """Per text: tokens, known tokens, base score and score."""
        counts, tables = _answers(replies, self.owner, self.names)
        back = (STRENGTH + DISCOUNT * tables[1].astype(float)) * self.single[self.word]
        chance = (np.maximum(counts - DISCOUNT * tables[0], 0) + back) / (STRENGTH + self.counts[self.context])
        base = np.log10((self.counts + 1) / (customers + types + 1))
        starts = np.cumsum(self.sizes) - self.sizes
        of_tokens = ((self.counts > 0).astype(np.int64)[self.tokens], base[self.tokens], np.log10(chance)[self.pair_of])
        return [self.sizes, *(np.add.reduceat(x, starts) for x in of_tokens)]


def score_texts(docs: DataFrame, held_out: Column, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, by a model of the texts that are not ``held_out``.

    Tokens are words at ASCII white space, A-Z lower-cased, and one end per text.
    Returned are the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (single words with one
    added to each count) and ``score`` (this model). A null text is empty: one end.
    Rows without a key and repeated rows are texts like any other. Words are told
    apart by 64-bit hashes, pairs by two 32-bit ones. The tokens stay persisted on
    the executors' disks until the session ends or its cache is cleared.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = rows.schema["id"].dataType
    schema = T.StructType([*T.StructType.fromDDL(BLOCK).fields, T.StructField("ids", T.ArrayType(kind))])
    # about as many partitions as blocks, so that no task gets more than a few, however many there are
    n = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    blocks = rows.mapInArrow(lambda b, limit=BLOCK_BYTES: _tokenized(b, limit), schema).repartition(n, "block")
    # what is persisted keeps its partitions: blocks move once, and later only the replies are brought to them
    blocks = blocks.persist(StorageLevel.DISK_ONLY)
    entries = blocks.agg(F.sum("entries")).first()[0] or 0

    few = 1 + entries // BUCKET_ENTRIES
    sent = blocks.select("block", "words", "trained").mapInArrow(lambda b: _send_words(b, few), MESSAGE)
    replies = stored(sent.groupBy("bucket").applyInPandas(lambda m: _bucket(m, few, True), REPLY))
    totals = [x or 0 for x in replies.agg(F.sum("customers"), F.sum("types"), F.sum("all_tables")).first()]
    gathered = lambda r, name: r.repartition(n, "block").groupBy("block").agg(F.collect_list(F.struct("bucket", "counts", "tables")).alias(name))
    known = blocks.drop("trained", "entries").join(gathered(replies, "word_replies"), "block")

    many = 1 + 6 * entries // BUCKET_ENTRIES

    def ask(batches: Iterator[pa.RecordBatch], only_slices: bool = False) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            yield _rows(list(_Block(row, (few, many), *totals).messages(row["block"], only_slices)), MESSAGE)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            for i, row in enumerate(_each([batch.drop_columns(["ids"])])):
                block = _Block(row, (few, many), *totals)
                values = [block.held, *block.scores(row.pop("pair_replies"), *totals[:2])]
                yield pa.RecordBatch.from_arrays([ids[i].values, *map(pa.array, values)], [key, *SCORES])

    large = [np.frombuffer(r["large"], np.uint64).reshape(2, -1) for r in replies.where(F.length("large") > 0).select("large").collect()]
    slices = None
    if large:
        words, customers = np.concatenate(large, axis=1)
        asked = known.mapInArrow(lambda b: ask(b, only_slices=True), MESSAGE)
        slices = _settled(stored(asked.groupBy("bucket").applyInPandas(_gathered, MESSAGE)), words, customers.astype(np.int64))
    pairs = known.mapInArrow(ask, MESSAGE).groupBy("bucket").applyInPandas(lambda m: _bucket(m, many, False, slices), REPLY)
    result = T.StructType([T.StructField(key, kind), *[T.StructField(n, t) for n, t in SCORES.items()]])
    scored = known.join(gathered(pairs, "pair_replies"), "block").mapInArrow(score, result)
    return scored.withColumn("train_tokens", F.lit(totals[0]).cast("long"))


SCORES = {
    "held_out": T.BooleanType(),
    "n_tokens": T.LongType(),
    "n_known": T.LongType(),
    "base_score": T.DoubleType(),
    "score": T.DoubleType(),
}

"""How the sources of each language differ in the words they use.

A term's row holds its count in every source that has it, by source. The rows of
a language form a frequent-pattern tree: rows that begin with the same sources
and counts share a path, and a node knows how many rows pass through it. The
divergence of two sources is a sum over all terms, most of which one or both of
them lack. So it starts from the case in which no source has any term, is
corrected for each source by itself, and then once for each node and each of
its ancestors, however many terms share them.

Shares are whole numbers of billionths and all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.llm.common import text_blocks
from monthpanel.session import stored

MIN_DOCS = 10
TOP_TERMS = 10
#: Bytes that belong to no term become blanks, and A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Distinct terms of one group that a task counts before it passes them on.
COUNTED_TERMS = 500_000


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) from (lang, source, text): uses of a term, and documents with it.

    Each task adds up what it reads; a term's rows from several tasks are still to be summed.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in groups.items():
                terms = [t.decode() for t in n]
                columns = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
                columns += [pa.array(terms, pa.string()), pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, n), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)
            groups.clear()

        for part, texts in text_blocks(batches, "text"):
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(TERM_BYTES).split()
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in groups.values()) > COUNTED_TERMS:
                yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(n: Column, total: Column) -> Column:
    """A term's share of ``total`` in billionths, with two uses added to it, rounded down, plus one.

    Three digits are worked out at a time, so that no product outgrows a long.
    """
    div = lambda x: F.call_function("div", x * 1000, total)
    first = n + 2
    second = first * 1000 % total
    return div(first) * 1_000_000 + div(second) * 1000 + div(second * 1000 % total) + 1


def _difference(p, q):
    """Squared difference of two shares by their sum, rounded down; for columns of Spark."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _term_rows(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, n, row) for each term of enough documents; ``row`` lists (source, n) by source."""
    dealt = term_counts(docs).repartition("lang", "term")
    by_source = dealt.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    row = F.array_sort(F.collect_list(F.struct("source", "n")))
    rows = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), row.alias("row"))
    return rows.where(F.col("docs") >= min_docs).drop("docs")


def _languages(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(lang, terms, total, sources): its number of terms, and each source with its total and its share of a term it lacks."""
    found = rows.select("lang", F.explode("row").alias("r")).groupBy("lang", "r.source").agg(F.sum("r.n").alias("n"))
    terms = rows.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    total = F.greatest(F.col("n") + 2 * F.col("terms"), F.lit(1))
    source = F.struct("source", total.alias("total"), _share(F.lit(0), total).alias("none"))
    return groups.groupBy("lang").agg(
        F.first("terms").alias("terms"),
        (F.sum("n") + 2 * F.first("terms")).alias("total"),
        F.array_sort(F.collect_list(source)).alias("sources"),
    )


def tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, a, b, value): what terms that both sources have add to their sum, beyond each source's own correction.

    Takes (lang, path, times) in order, where a path lists (source, share, none).
    In sorted paths the nodes of the tree are stretches of rows with the same beginning.
    """
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for batch in batches:
        if not batch.num_rows:
            continue
        lang, path, times = batch.column("lang"), batch.column("path"), batch.column("times").to_numpy()
        sizes = path.value_lengths().to_numpy()
        deepest = int(sizes.max())
        inside = np.arange(deepest) < sizes[:, None]
        source, share, none = (np.full(inside.shape, -1, np.int64) for _ in range(3))
        for table, name in ((source, "source"), (share, "share"), (none, "none")):
            table[inside] = path.flatten().field(name).to_numpy()
        codes = lang.dictionary_encode()
        code = codes.indices.to_numpy()
        # whether a row's beginning, up to each depth, differs from that of the row before
        differs = np.ones(inside.shape, bool)
        differs[1:] = (source[1:] != source[:-1]) | (share[1:] != share[:-1]) | (code[1:] != code[:-1])[:, None]
        differs = np.logical_or.accumulate(differs, axis=1)
        sums = np.zeros((len(codes.dictionary), source.max() + 1, source.max() + 1), np.int64)
        for depth in range(1, deepest):
            through = np.flatnonzero(inside[:, depth])
            first = np.flatnonzero(differs[through, depth])
            node, passed = through[first], np.add.reduceat(times[through], first)
            p, p0 = share[node, depth], none[node, depth]
            for above in range(depth):
                q, q0 = share[node, above], none[node, above]
                value = apart(p, q) - apart(p, q0) - apart(p0, q) + apart(p0, q0)
                np.add.at(sums, (code[node], source[node, above], source[node, depth]), passed * value)
        where = np.nonzero(sums)
        columns = [codes.dictionary.take(pa.array(where[0])), *(pa.array(x.astype(np.int32)) for x in where[1:]), pa.array(sums[where])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])


def _pair_sums(rows: DataFrame, languages: DataFrame) -> DataFrame:
    """(lang, a, b, value): the divergence of each two sources, given by their places, over all terms."""
    paths = rows.groupBy("lang", "path").agg(F.count("*").alias("times"))
    both = paths.sortWithinPartitions("lang", "path").mapInArrow(tree_corrections, "lang string, a int, b int, value long")
    others = languages.select("lang", "terms", F.posexplode("sources").alias("b", "other"), "sources")
    none = _difference(F.col("one.none"), F.col("other.none"))
    neither = others.select("lang", "terms", F.posexplode("sources").alias("a", "one"), "b", "other").where("a < b")
    neither = neither.select("lang", "a", "b", (F.col("terms") * none).alias("value"))
    alone = paths.select("lang", "times", F.explode("path").alias("one")).groupBy("lang", "one").agg(F.sum("times").alias("times"))
    alone = alone.join(others.select("lang", "b", "other"), "lang").where("one.source != b")
    alone = alone.select(
        "lang",
        F.least("one.source", "b").alias("a"),
        F.greatest("one.source", "b").alias("b"),
        (F.col("times") * (_difference(F.col("one.share"), F.col("other.none")) - none)).alias("value"),
    )
    return neither.union(alone).union(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = MIN_DOCS, top: int = TOP_TERMS
) -> DataFrame:
    """(lang, source, part, item, value, rank): how far apart sources are, and by which terms.

    Terms are stretches of A-Z, a-z and non-ASCII characters, with A-Z in lower
    case; each language keeps those that ``min_docs`` of its documents have. A
    share is a term's uses, plus two, among all uses in a group. Part ``pair`` has
    each other source of the language with the sum, over all kept terms, of the
    squared difference of both shares by their sum. Part ``term`` has the ``top``
    terms that the source uses more than its language does, by the same measure.
    Ranks start at 1 with the largest value; equal ones are in order of their item.

    A null text, language or source is an empty one. Repeated rows count as
    often as they stand there. No rows give none. Other columns are not read.
    """
    known = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    docs = docs.select(known(lang, "lang"), known(source, "source"), known(text, "text"))
    rows = stored(_term_rows(docs, min_docs))
    languages = stored(_languages(docs, rows))
    placed = F.transform("row", lambda r: F.struct(r["n"], F.array_position("sources.source", r["source"]).cast("int").alias("place")))
    of = lambda r: F.element_at("sources", r["place"])
    path = F.transform(placed, lambda r: F.struct((r["place"] - 1).alias("source"), _share(r["n"], of(r)["total"]).alias("share"), of(r)["none"].alias("none")))
    shares = rows.join(languages, "lang").select("lang", "term", path.alias("path"), _share(F.col("n"), F.col("total")).alias("q"))
    shares, names = stored(shares), languages.select("lang", "sources.source")

    terms = shares.select("lang", F.explode("path").alias("p"), F.col("term").alias("item"), "q").where("p.share > q")
    terms = terms.join(names, "lang").select("lang", F.get("source", "p.source").alias("source"), "item", _difference(F.col("p.share"), F.col("q")).alias("value"))
    pairs = _pair_sums(shares, languages).join(names, "lang")
    pairs = pairs.select("lang", "source", "value", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    pairs = pairs.select("lang", F.get("source", "p.a").alias("source"), F.get("source", "p.b").alias("item"), "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    pairs = pairs.withColumn("rank", rank).select(*columns("pair"))
    return pairs.union(terms.withColumn("rank", rank).where(F.col("rank") <= top).select(*columns("term")))

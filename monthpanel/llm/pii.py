"""Personal data in text: strict patterns, and look-alikes that boosted trees accept.

Strict patterns with their checks give the base spans. Wider patterns propose
more spans, which may overlap. Gradient-boosted trees learn from the proposals
that strict spans confirm how such data looks and where it stands, without the
marks that the strict patterns ask for, and accept further proposals above a
threshold calibrated on rows kept out of training.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.llm.common import free_name
from monthpanel.session import stored

KINDS = ("email", "ip", "card", "phone")

#: Repeated groups are possessive: the same matches, without a stack frame for each repeat.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"[^\s@]{1,64}+\x20?(?:@|[(\[]at[)\]])\x20?[^\s@]{3,255}+",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:[.,:-][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20./_-]?[0-9]){14,18}(?![0-9])",
    "phone": r"[+(]?[0-9](?:[\x20()./-]{0,3}[0-9]){6,14}(?![0-9])",
}
#: What a text must hold for a pattern to be tried.
HINT = {"email": "@|[(\\[]at[)\\]]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

FEATURES = ("kind", "length", "digits", "letters", "marks", "groups", "longest", "blank_before", "blank_after")
#: Matches whose places are added up in one array.
BLOCK_MATCHES = 128
#: Margins are told apart in steps of this size.
MARGIN_STEP = 0.001
TREES, DEPTH = 8, 3
PRECISION = 0.98


def matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches (start, end, value, and the characters before and after), leftmost first.

    Positions are in characters, end exclusive.

    Places are added up block by block, because each entry added to an array copies it.
    """
    span = "struct<start:int,end:int,value:string,before:string,after:string>"
    none = F.lit("")

    def neighbours(values: Column, gaps: Column) -> Column:
        """Each match with the gap before it, and with what stands on both sides."""
        n, earlier = F.size(gaps), F.concat(F.array(none), values)
        later = F.slice(values, 2, F.greatest(F.size(values), F.lit(1)))
        return F.arrays_zip(values.alias("value"), gaps.alias("gap"), earlier.alias("earlier"), F.slice(gaps, 2, n).alias("next"), later.alias("later"))

    pairs = neighbours(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        before = F.right(F.concat(x["earlier"], x["gap"]), F.lit(1))
        after = F.left(F.concat(x["next"], F.coalesce(x["later"], none)), F.lit(1))
        found = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"), after.alias("after"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    nothing = F.expr(f"cast(array() as array<{span}>)")
    after = lambda at: F.struct(at.alias("at"), nothing.alias("found"))
    within = lambda done, block: F.concat(done, F.array(F.aggregate(block, after(F.element_at(done, -1)["at"]), step)))

    def placed(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK_MATCHES))
        blocks = F.transform(firsts, lambda i: F.slice(pairs, i, BLOCK_MATCHES))
        return F.flatten(F.aggregate(blocks, F.array(after(F.lit(0))), within)["found"])

    found = F.transform(F.array(F.filter(pairs, lambda x: x["value"].isNotNull())), placed)[0]
    return F.coalesce(F.when(text.rlike(hint), found), nothing)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check digit of a card number is right."""
    digit = lambda i: F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
    twice = lambda x: F.when(x > 4, 2 * x - 9).otherwise(2 * x)
    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.aggregate(places, F.lit(0), lambda n, i: n + F.when(i % 2 == 1, twice(digit(i))).otherwise(digit(i))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    size = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.when(size.between(16, 19), passes_luhn(digits(value))).otherwise(False),
        "phone": size.between(8, 15),
    }[kind]


SPAN, BESIDE = ("start", "end", "value"), ("before", "after")


def spans_of(text: Column, patterns: dict[str, str], valid=is_valid, fields: tuple[str, ...] = SPAN) -> Column:
    """Spans (kind, start, end, value) of every pattern, by kind and then start; kinds by number."""

    def of_kind(i: int, kind: str) -> Column:
        found = F.filter(matches(text, patterns[kind], HINT[kind]), lambda x: valid(kind, x["value"]))
        return F.transform(found, lambda x: F.struct(F.lit(i).alias("kind"), *[x[f] for f in fields]))

    return F.concat(*[of_kind(i, kind) for i, kind in enumerate(KINDS)])


def features(span: Column) -> list[Column]:
    """Format and surroundings of a span, as in ``FEATURES``; a leading plus, which strict phones need, is left out."""
    value = F.ltrim(span["value"], F.lit("+"))
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    runs = F.transform(F.split(value, "[^0-9]+"), lambda x: F.length(x))
    blank = lambda character: character.rlike(r"^[\s\p{Punct}]?$").cast("double")
    return [
        span["kind"].cast("double"),
        F.length(value).cast("double"),
        count("[0-9]"),
        count(r"\p{L}"),
        count("[.@]"),
        F.size(runs).cast("double"),
        F.array_max(runs).cast("double"),
        *[blank(span[side]) for side in BESIDE],
    ]


def tree_score(model, values: Column) -> Column:
    """The margin of boosted trees as nested conditions on an array of features."""

    def branch(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        low = values[split.featureIndex()] <= F.lit(float(split.threshold()))
        return F.when(low, branch(node.leftChild())).otherwise(branch(node.rightChild()))

    trees = [branch(t._call_java("rootNode")) * w for t, w in zip(model.trees, model.treeWeights)]
    return reduce(lambda a, b: a + b, trees)


def overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda x: (x["kind"] == span["kind"]) & (x["start"] < span["end"]) & (span["start"] < x["end"]))


class PiiModel:
    """Which proposals to accept: those whose margin is at least ``threshold``."""

    def __init__(self, trees=None, threshold: float = 0.0):
        self.trees, self.threshold = trees, threshold

    def accepts(self, span: Column) -> Column:
        if self.trees is None:
            return F.lit(False)
        scored = F.transform(F.array(F.array(*features(span))), lambda x: tree_score(self.trees, x))
        return scored[0] >= self.threshold


def train(docs: DataFrame, *, text: str = "text", precision: float = PRECISION) -> PiiModel:
    """Learn from the proposals in all ``docs``.

    The threshold is the lowest at which, among a quarter of the proposals that
    the trees did not learn from, ``precision`` of those accepted are confirmed.
    Proposals all or none of which are confirmed teach nothing; then none is accepted.
    """
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9]|" + HINT["email"]))
    text = F.col("text")
    proposed = (
        texts.select(spans_of(text, STRICT).alias("base"), spans_of(text, WIDE, lambda k, v: F.lit(True), SPAN + BESIDE).alias("wide"))
        .select("base", F.explode("wide").alias("x"))
        .select(
            *[f.alias(n) for n, f in zip(FEATURES, features(F.col("x")))],
            overlaps(F.col("base"), F.col("x")).cast("double").alias("label"),
            (F.pmod(F.xxhash64("x.kind", *[f"x.{f}" for f in SPAN]), F.lit(4)) == 0).alias("held_out"),
        )
        .where(" and ".join(f"{n} is not null" for n in FEATURES))
    )
    # proposals that look alike are one row, which weighs as much as they do together
    rows = stored(proposed.groupBy(*FEATURES, "label", "held_out").agg(F.count("*").cast("double").alias("n")))
    learned = rows.where("not held_out")
    if learned.select("label").distinct().count() < 2:
        return PiiModel()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="n").fit(vectors.transform(learned))
    step = F.floor(tree_score(trees, F.array(*FEATURES)) / MARGIN_STEP).alias("step")
    by_step = rows.where("held_out").select(step, "label", "n").groupBy("step").agg(F.sum(F.col("label") * F.col("n")), F.sum("n"))
    confirmed, accepted, threshold = 0, 0, float("inf")
    for value, right, n in sorted(by_step.collect(), reverse=True):
        confirmed, accepted = confirmed + right, accepted + n
        if confirmed >= precision * accepted:
            threshold = value * MARGIN_STEP
    return PiiModel(trees, threshold - 1e-9)


def with_pii(docs: DataFrame, model: PiiModel, result: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``result``: ``base`` and ``added`` spans.

    A span has its kind (as a place in ``KINDS``), start, end and value. Added
    spans overlap no base span of their kind. A null text has no spans; other
    columns pass through; ``result`` must be a new name. No rows give none.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    wide = free_name(docs, "proposed_spans")
    found = docs.withColumn(result, spans_of(column, STRICT)).withColumn(wide, spans_of(column, WIDE, lambda k, v: F.lit(True), SPAN + BESIDE))
    added = F.filter(wide, lambda x: ~overlaps(F.col(result), x) & F.coalesce(model.accepts(x), F.lit(False)))
    added = F.transform(added, lambda x: F.struct(x["kind"], *[x[f] for f in SPAN]))
    return found.withColumn(result, F.struct(F.col(result).alias("base"), added.alias("added"))).drop(wide)


def redacted(text: str, spans: Column) -> Column:
    """``text`` with the kind's name in brackets in place of every span; overlapping spans give one."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    by_place = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    step = lambda done, x: F.struct(
        F.greatest(done["at"], x["end"]).alias("at"),
        F.when(x["start"] < done["at"], done["out"])
        .otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), names[x["kind"]]))
        .alias("out"),
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_place, start, step, end)).otherwise(F.col(text))


def redact(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind."""
    result = free_name(docs, "pii")
    found = with_pii(docs, train(docs, text=text), result, text)
    return found.withColumn(text, redacted(text, F.concat(f"{result}.base", f"{result}.added"))).drop(result)

"""Mix sources to target weights by temperature, and lay the mix out in blocks.

A source's weight is its share of all tokens to the power of an exponent from 1
(as they come) to 0 (all alike). The exponent is found by bisection: the
smallest at which the weights are no more even than asked and no source is
repeated too often. Weights times the budget say how many tokens each source
gives: whole passes over it, then part of one more. In every pass the blocks of
a source, and the documents in a block, are permuted anew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.llm.common import free_name
from monthpanel.session import stored

#: Entropy of the weights, as a share of that of equal weights.
EVENNESS = 0.9
#: Passes over the most repeated source.
MAX_REPEATS = 4.0
BLOCK_TOKENS = 100_000
BISECTIONS = 24


def token_count(text: str) -> Column:
    """Words at ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def exponent_for(sources: DataFrame, budget: float | None = None, evenness: float = EVENNESS, max_repeats: float = MAX_REPEATS) -> float:
    """The smallest exponent from 0 to 1 that keeps within ``evenness`` and ``max_repeats``.

    ``sources`` has ``tokens``, above 0, per source. If even the given shares are
    too even or the budget too large, it is 1. Without a budget, the largest
    source is passed over once.
    """
    total, n = sources.agg(F.sum("tokens"), F.count("*")).first()
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS if n else 0):
        exponent = (low + high) / 2
        share = F.col("tokens") / F.lit(float(total))
        power = F.pow(share, F.lit(exponent))
        rate = power / F.col("tokens")
        norm, logs, most, least = sources.agg(F.sum(power), F.sum(power * F.ln(share)), F.max(rate), F.min(rate)).first()
        entropy = math.log(norm) - exponent * logs / norm
        fits = entropy <= evenness * math.log(n) and most * (1 / least if budget is None else budget / norm) <= max_repeats
        low, high = (low, exponent) if fits else (exponent, high)
    return high


def _place(source: str, block: Column | str, epoch: Column | str) -> Column:
    """Where a block stands in a pass over its source."""
    return F.xxhash64(source, F.lit("block"), block, epoch)


def mix_sources(
    docs: DataFrame,
    *,
    source: str = "source",
    text: str = "text",
    tokens: float | None = None,
    evenness: float = EVENNESS,
    max_repeats: float = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """``docs`` repeated or cut to the mix, with the columns of its order.

    ``tokens`` is the budget, by default the smallest that passes over every source
    at least once, so that no document is lost. Added are ``epoch``
    (the pass over the source, from 0), ``mix_position`` (where its block stands in
    the whole mix, from 0 to about 1) and ``mix_order`` (its place in the block);
    sorting by these three gives the training order. Each source's last pass stops
    at the document that meets its budget.

    Rows without a source form a source of their own. Null and empty texts have no
    tokens and ride along; a source without any token is left out. Equal rows are
    separate rows with the same place. No rows give none. Input columns that have
    one of the added names are replaced.
    """
    added = ["epoch", "mix_position", "mix_order"]
    docs = docs.drop(*added)
    own, size = free_name(docs, "row_hash"), free_name(docs, "row_tokens")
    hashed = docs.withColumn(own, F.xxhash64(*docs.columns))
    sized = stored(hashed.select(F.col(source).alias("source"), F.col(own).alias("own"), token_count(text).alias(size)).withColumnRenamed(size, "tokens"))
    totals = stored(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    exponent = exponent_for(totals, tokens, evenness, max_repeats)
    power = F.pow("tokens", F.lit(exponent))
    norm, least = totals.agg(F.sum(power), F.min(power / F.col("tokens"))).first()
    scale = 1 / (least or 1.0) if tokens is None else tokens / (norm or 1.0)
    passes = F.round(power / F.col("tokens") * F.lit(float(scale)), 9)

    plan = totals.select("source", "tokens", passes.alias("passes")).select(
        "source",
        "passes",
        F.floor("passes").alias("whole"),
        ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("rest"),
        F.ceil(F.col("tokens") / block_tokens).alias("blocks"),
    )
    planned = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        plan["*"], "own", "tokens", F.pmod("own", "blocks").alias("block")
    )
    planned = planned.withColumn("place", _place("source", "block", "whole"))
    blocks = stored(planned.groupBy("source", "place", "rest").agg(F.sum("tokens").alias("tokens")))
    before = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        blocks.withColumn("left", F.col("rest") - F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .where("left > 0")
        .groupBy("source")
        .agg(F.max("place").alias("place"), F.min("left").alias("left"))
    )
    last = stored(last)
    within = Window.partitionBy("source").orderBy("own").rangeBetween(Window.unboundedPreceding, -1)
    cut = (
        planned.join(last, planned["source"].eqNullSafe(last["source"]) & (planned["place"] == last["place"]))
        .select(last["*"], "own", "tokens")
        .withColumn("used", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .where("used < left")
        .groupBy("source", "place")
        .agg(F.max("own").alias("own"))
    )
    cut = cut.select(F.col("source").alias("cut_source"), F.col("place").alias("cut_place"), F.col("own").alias("cut_own"))
    plan = plan.join(cut, plan["source"].eqNullSafe(cut["cut_source"]), "left").drop("cut_source", "rest")
    name = free_name(docs, "mix_plan")
    plan = stored(plan.select(F.struct("*").alias(name)))

    at = F.col(name)
    block = F.pmod(own, at["blocks"])
    place = F.xxhash64(source, F.lit("block"), block, at["whole"])
    partly = (place < at["cut_place"]) | ((place == at["cut_place"]) & (F.col(own) <= at["cut_own"]))
    copies = at["whole"] + F.coalesce(partly.cast("int"), F.lit(0))
    placed = F.xxhash64(source, F.lit("block"), block, F.col("epoch").cast("long"))
    return (
        hashed.join(plan, F.col(source).eqNullSafe(F.col(f"{name}.source")))
        .where(copies > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), copies.cast("int") - 1)))
        .withColumn("mix_position", (F.col("epoch") + placed / F.lit(2.0**64) + 0.5) / at["passes"])
        .withColumn("mix_order", F.xxhash64(own, "epoch"))
        .select(*docs.columns, *added)
    )

"""Estimates with stated error bounds, and stratified sampling.

Sketches merge across tasks (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so each
group costs a fixed amount of memory however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.operators.standardize import cpf_key
from monthpanel.session import cut_lineage
from monthpanel.specs import KEY, MONTH, PAYROLL

GROSS = "remuneracao_basica_bruta_r_num"


def approx_distinct_persons(payroll: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null keys per payroll month, estimated by HyperLogLog++.

    A relative standard deviation of 1% keeps every month well within a 5%
    error at any volume.
    """
    return (
        payroll.select(MONTH, cpf_key(PAYROLL, payroll).alias(KEY))
        .groupBy(MONTH)
        .agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("persons_estimate"))
    )


def approx_pay_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of gross pay per occupation group.

    ``accuracy`` bounds the rank error by ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx(GROSS, [0.5, 0.9], accuracy)
    return (
        panel.where(F.col(GROSS).isNotNull())
        .groupBy("grupo_ocupacao")
        .agg(F.count(F.lit(1)).alias("persons"), q.alias("_q"))
        .select("grupo_ocupacao", "persons", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_occupations(panel: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Occupation groups holding at least ``min_share`` of gold rows.

    Counts per group are exact (one partial aggregation per task, one small
    shuffle) and materialized once; the share threshold, between the 2% that
    must be reported and the 0.5% that must not, is applied against their
    total, so every estimate has zero error.
    """
    counts = cut_lineage(
        panel.groupBy("grupo_ocupacao").agg(F.count(F.lit(1)).alias("count_estimate"))
    )
    total = counts.agg(F.sum("count_estimate")).first()[0] or 0
    return counts.where(F.col("count_estimate") >= F.lit(total * min_share))


def sample_by_group(
    df: DataFrame, group: str, fraction: float = 0.1, seed: int = 42, keys: tuple[str, ...] = (KEY, MONTH)
) -> DataFrame:
    """Bernoulli sample of about ``fraction`` of the rows of every group.

    Each row is kept when a seeded hash of its key falls below the fraction,
    so every group is sampled at the same rate, the same seed gives the same
    rows whatever the partitioning, and no group is counted or collected.
    """
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)
    return df.where(u < F.lit(fraction))

"""Where gold comes from: versions of it as of a date, and the landed lines behind each of its values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.text import upper_label
from monthpanel.operators.standardize import amount_names, amount_of, cpf_key
from monthpanel.sources.manifest import file_manifest
from monthpanel.specs import DOMAINS, GOLD_AMOUNTS, KEY, KEYS, LEAVE, MONTH, NOTES, PAYROLL, REGISTRY

COMPARED = (*amount_names(), "grupo_ocupacao", "tem_afastamento", "qtd_registros_afastamento", "qtd_observacoes")


# --- revisions ----------------------------------------------------------------------------


def lines_landed(landed: DataFrame, lines: dict[str, DataFrame], by: datetime | None = None, after: datetime | None = None) -> dict[str, DataFrame]:
    """Each domain's lines from its own files that landed until ``by`` and later than ``after``."""
    files = file_manifest(landed, ("landed_ts",))
    if by is not None:
        files = files.where(F.col("landed_ts") <= F.lit(by))
    if after is not None:
        files = files.where(F.col("landed_ts") > F.lit(after))
    return {d.name: lines[d.name].join(files.where(F.col("domain") == d.name), "file_id", "left_semi") for d in DOMAINS}


def months_of(lines: dict[str, DataFrame]) -> list[str]:
    """The months that lines of any domain record."""
    months = [df.select(MONTH) for df in lines.values()]
    return sorted(r[0] for r in months[0].union(months[1]).union(months[2]).union(months[3]).distinct().collect())


def gold_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Person-months that ``after`` adds to gold or that differ there, with the names of the columns that do."""
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in (*KEYS, *COMPARED)])
    same_key = F.col(KEY).eqNullSafe(F.col(f"old_{KEY}")) & (F.col(MONTH) == F.col(f"old_{MONTH}"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), c) for c in COMPARED]))
    added = F.col(f"old_{MONTH}").isNull()
    rows = after.join(old, same_key, "left").select(*KEYS, added.alias("added"), differing.alias("differing"))
    return rows.where(F.col("added") | (F.size("differing") > 0)).select(
        *KEYS,
        F.when(F.col("added"), "added").otherwise("changed").alias("change"),
        F.when(~F.col("added"), F.array_join("differing", ",")).alias("changed_columns"),
    )


# --- lines behind values --------------------------------------------------------------------


def gold_lineage(panel: DataFrame, lines: dict[str, DataFrame], landed: DataFrame) -> DataFrame:
    """Per gold value, the files and raw texts that it was taken from, and how many lines say so.

    Behind the amounts stand all payroll lines of the key that carry the very
    amounts of gold; behind the occupation, registry lines with that title;
    behind the two counts, the lines they count. Hot keys are spread, because
    payroll lines are joined on their amounts too. Rows are counted where the
    joins have put them, so each is moved once.
    """
    none = F.lit(None).cast("string")

    pay, nums = lines[PAYROLL.name], amount_names()
    # the amounts as one text, with 0 for -0, and an empty key for a null one: plain columns to join and to count by
    amounts = lambda values: F.concat_ws("|", *[F.coalesce((v + F.lit(0.0)).cast("string"), F.lit("")) for v in values])
    by = [*KEYS, "amounts"]
    parsed = pay.select(F.coalesce(cpf_key(PAYROLL, pay), F.lit("")).alias(KEY), MONTH, "file_id", *GOLD_AMOUNTS, amounts([amount_of(pay, c) for c in GOLD_AMOUNTS]).alias("amounts"))
    gold = panel.select(F.coalesce(KEY, F.lit("")).alias(KEY), MONTH, amounts([F.col(n) for n in nums]).alias("amounts"))
    texts = F.explode(F.array(*[F.struct(F.lit(n).alias("gold_column"), F.col(c).alias("source_text")) for c, n in zip(GOLD_AMOUNTS, nums)]))
    paid = parsed.join(gold, by).select(*by, "file_id", texts.alias("v")).select(*by, "file_id", "v.*")
    paid = paid.groupBy(*by, "gold_column", "file_id", "source_text").agg(F.count("*").alias("lines"))
    parts = [paid.withColumn(KEY, F.nullif(F.col(KEY), F.lit(""))).drop("amounts")]

    reg, group = lines[REGISTRY.name], [*KEYS, "grupo_ocupacao"]
    title = REGISTRY.occupation_text(reg)
    titled = reg.select(cpf_key(REGISTRY, reg).alias(KEY), MONTH, "file_id", upper_label(title).alias("grupo_ocupacao"), title.alias("source_text"))
    named = titled.join(panel.select(*group), group).groupBy(*group, "file_id", "source_text").agg(F.count("*").alias("lines"))
    parts.append(named.drop("grupo_ocupacao").withColumn("gold_column", F.lit("grupo_ocupacao")))

    for spec, column in ((LEAVE, "qtd_registros_afastamento"), (NOTES, "qtd_observacoes")):
        df = lines[spec.name]
        counted = df.select(cpf_key(spec, df).alias(KEY), MONTH, "file_id").groupBy(*KEYS, "file_id").agg(F.count("*").alias("lines"))
        parts.append(counted.join(panel.select(*KEYS), list(KEYS)).withColumns({"gold_column": F.lit(column), "source_text": none}))

    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    files = landed.select("file_id", F.col("file_path").alias("source_file"))
    return rows.join(files, "file_id", "left").select(*KEYS, "gold_column", "file_id", "source_text", "source_file", "lines")

"""Itemized pay statements: do their parts add up to pay after deductions?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.amounts import PLAIN_DECIMAL, parse_amount

#: Parts of pay after deductions; deductions carry their own sign.
PARTS = (
    "remuneracao_basica_bruta_r",
    "gratificacao_natalina_r",
    "irrf_r",
    "pss_rpgs_r",
    "demais_deducoes_r",
)
NET = "remuneracao_apos_deducoes_obrigatorias_r"


def exact_amount(column: str) -> Column:
    """Money text as an exact decimal, by the rules of ``parse_amount``.

    Null if it has more than 20 digits before the decimal mark or 12 after it.
    """
    plain = F.translate(column, ",.", ".")
    fits = r"^[+-]?0*[0-9]{1,20}(\.[0-9]{1,12}0*)?\z"
    return F.when(plain.rlike(PLAIN_DECIMAL) & plain.rlike(fits), plain.try_cast("decimal(32,12)"))


def net_pay_reconciliation(statements: DataFrame) -> DataFrame:
    """One row per statement line: the sum of its parts against its net pay.

    A missing part leaves the sum and everything computed from it null. Sums are
    exact; only lines with an amount that no decimal holds are added as doubles.
    """
    sums = {}
    for kind, amount in (("exact", exact_amount), ("near", parse_amount)):
        total = sum((amount(c) for c in PARTS[1:]), amount(PARTS[0]))
        sums |= {f"{kind}_total": total, f"{kind}_net": amount(NET), f"{kind}_difference": F.round(amount(NET) - total, 2)}
    known = statements.select("line_id", "posicao", "id_servidor_portal", *[c.alias(n) for n, c in sums.items()])
    value = lambda name: F.coalesce(F.col(f"exact_{name}").cast("double"), F.col(f"near_{name}"))
    return known.select(
        "line_id",
        "posicao",
        "id_servidor_portal",
        value("total").alias("parts_total"),
        value("net").alias("net_pay"),
        value("difference").alias("difference"),
        (value("difference") == 0).alias("adds_up"),
    )


def _amount_sql(column: str) -> str:
    plain = f"replace(replace({column}, '.', ''), ',', '.')"
    return f"CASE WHEN regexp_full_match({plain}, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST({plain} AS DECIMAL(30, 6)) END"


NET_PAY_RECONCILIATION_SQL = f"""
WITH s AS (SELECT line_id, posicao, id_servidor_portal, {" + ".join(map(_amount_sql, PARTS))} AS total,
                  {_amount_sql(NET)} AS net FROM payroll_statements)
SELECT line_id, posicao, id_servidor_portal, total::DOUBLE AS parts_total, net::DOUBLE AS net_pay,
       round(net - total, 2)::DOUBLE AS difference, round(net - total, 2) = 0 AS adds_up
FROM s"""

"""SQL fragments (DuckDB dialect) that state what queries return.

These texts are never run by the library; the test suite runs them on DuckDB
over the same tables and compares with the Spark results.
"""

from __future__ import annotations


def cpf_norm_sql(expr: str) -> str:
    """ASCII digits, left-padded with zeros or cut to 11; null stays null."""
    return f"lpad(regexp_replace({expr}, '[^0-9]', '', 'g'), 11, '0')"


def amount_sql(col: str) -> str:
    """pt-BR money text to double; anything but a plain numeral gives null."""
    s = f"replace(replace({col}, '.', ''), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST({s} AS DOUBLE) END"
    )


REGISTRY_ID_SQL = "coalesce(cpf, cpf_servidor)"
REGISTRY_OCC_SQL = "upper(coalesce(cargo, descricao_cargo))"

# The window: newest payroll month and the three calendar months before it.
WINDOW_BOUNDS_SQL = (
    "SELECT max(posicao) AS hi, "
    "strftime(strptime(max(posicao) || '-01', '%Y-%m-%d') - INTERVAL 3 MONTH, '%Y-%m') AS lo "
    "FROM payroll_lines"
)


def month_index_sql(col: str) -> str:
    return f"(CAST(substr({col}, 1, 4) AS INTEGER) * 12 + CAST(substr({col}, 6, 2) AS INTEGER) - 1)"

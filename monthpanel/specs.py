"""What each record domain looks like.

One frozen :class:`DomainSpec` per domain drives standardization, so the
operators work on any monthly snapshot data whose columns are declared here.
The preset below describes the federal payroll extracts: payroll, staff
registry, leave and notes, one file per domain and month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH = "posicao"
KEY = "cpf_norm"
KEYS = (KEY, MONTH)


@dataclass(frozen=True)
class DomainSpec:
    """Columns and rules of one record domain.

    ``id_columns`` are ID aliases; the ID text of a line is the first
    non-null of them. ``occupation_columns`` likewise give the occupation
    text; lines that have none of these columns use ``other_occupation_columns``. ``amount_columns`` are the money columns that gold keeps, in the
    order that picks the surviving line of a duplicated key;
    ``all_amount_columns`` are every money column checked for parse errors.
    """

    name: str
    table: str
    id_columns: tuple[str, ...] = ("cpf",)
    occupation_columns: tuple[str, ...] = ()
    amount_columns: tuple[str, ...] = ()
    all_amount_columns: tuple[str, ...] = ()
    other_occupation_columns: tuple[str, ...] = ()

    def id_text(self, df=None) -> Column:
        cols = [c for c in self.id_columns if df is None or c in df.columns]
        if not cols:
            raise ValueError(f"{self.name}: none of the ID columns {self.id_columns} exists")
        return F.coalesce(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])

    def occupation_text(self, df=None) -> Column:
        cols = [c for c in self.occupation_columns if df is None or c in df.columns]
        cols = cols or [c for c in self.other_occupation_columns if c in df.columns]
        if not cols:
            return F.lit(None).cast("string")
        return F.coalesce(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])


# Gold's five amounts, in the data dictionary's order; this order also picks
# the surviving payroll line of a key (greatest first).
GOLD_AMOUNTS = (
    "remuneracao_basica_bruta_r",
    "remuneracao_apos_deducoes_obrigatorias_r",
    "irrf_r",
    "demais_deducoes_r",
    "total_de_verbas_indenizatorias_r",
)

# Every money column of a payroll file, in file order.
PAYROLL_AMOUNTS = (
    "remuneracao_basica_bruta_r",
    "gratificacao_natalina_r",
    "irrf_r",
    "demais_deducoes_r",
    "remuneracao_apos_deducoes_obrigatorias_r",
    "total_de_verbas_indenizatorias_r",
)

PAYROLL = DomainSpec(
    name="remuneracao",
    table="payroll_lines",
    id_columns=("cpf",),
    amount_columns=GOLD_AMOUNTS,
    all_amount_columns=PAYROLL_AMOUNTS,
)
REGISTRY = DomainSpec(
    name="cadastro",
    table="registry_lines",
    id_columns=("cpf", "cpf_servidor", "cpf_beneficiario"),
    occupation_columns=("cargo", "descricao_cargo"),
    other_occupation_columns=("funcao", "descricao_funcao", "ocupacao"),
)
LEAVE = DomainSpec(name="afastamento", table="leave_lines", id_columns=("cpf",))
NOTES = DomainSpec(name="observacoes", table="note_lines", id_columns=("cpf",))

DOMAINS = (PAYROLL, REGISTRY, LEAVE, NOTES)
DOMAIN_BY_NAME = {d.name: d for d in DOMAINS}

# Header aliases used when a landed file's own columns are resolved:
# ID candidates in priority order, then occupation candidates.
ID_ALIASES = ("cpf", "cpf_servidor", "cpf_beneficiario")
OCCUPATION_ALIASES = ("cargo", "descricao_cargo", "funcao", "descricao_funcao", "ocupacao")

# Default short name of the data source; gold's origin tags are
# "<prefix>/<domain>" and stored tables are "<layer>_<prefix>_<domain>".
SOURCE_PREFIX = "siape"

# Gold's 16 columns in data-dictionary order.
GOLD_COLUMNS = (
    ("cpf_norm", "string"),
    ("posicao", "string"),
    ("remuneracao_basica_bruta_r_num", "double"),
    ("remuneracao_apos_deducoes_obrigatorias_r_num", "double"),
    ("irrf_r_num", "double"),
    ("demais_deducoes_r_num", "double"),
    ("total_de_verbas_indenizatorias_r_num", "double"),
    ("grupo_ocupacao", "string"),
    ("tem_afastamento", "int"),
    ("qtd_registros_afastamento", "bigint"),
    ("qtd_observacoes", "bigint"),
    ("source_remuneracao", "string"),
    ("source_cadastro", "string"),
    ("source_afastamento", "string"),
    ("source_observacoes", "string"),
    ("gold_created_ts", "timestamp"),
)
GOLD_DDL = ", ".join(f"{n} {t}" for n, t in GOLD_COLUMNS)

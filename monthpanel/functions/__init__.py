"""Column expressions shared by every layer.

All of them are built from Spark's own SQL functions so they stay inside
whole-stage code generation; only accent folding needs Python's Unicode
tables and runs as an Arrow-batched pandas UDF.
"""

from monthpanel.functions.amounts import PLAIN_DECIMAL, amount_is_unparsable, parse_amount
from monthpanel.functions.ids import id_format, normalize_id, strip_blanks
from monthpanel.functions.periods import (
    month_index,
    month_start,
    months_between_text,
    shift_month,
    shift_month_text,
    month_range_text,
)

__all__ = [
    "PLAIN_DECIMAL",
    "amount_is_unparsable",
    "id_format",
    "month_index",
    "month_range_text",
    "month_start",
    "months_between_text",
    "normalize_id",
    "parse_amount",
    "shift_month",
    "shift_month_text",
    "strip_blanks",
]

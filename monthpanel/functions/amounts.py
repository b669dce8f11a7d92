"""Brazilian-Portuguese money text such as ``1.234,56``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral after the separators are swapped: optional sign,
# digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _swapped(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    # translate drops '.' (no replacement) and maps ',' to '.'
    return F.translate(c.cast("string"), ",.", ".")


def parse_amount(col: Column | str, strict: bool = False) -> Column:
    """Parse pt-BR money text into a double.

    Every ``.`` is a grouping mark and is dropped, ``,`` is the decimal mark.
    The result must then be a plain decimal numeral, else the value is null
    (``R$ 1,00``, ``-`` and ``1,2,3`` are null; ``1234.56`` reads as 123456).
    With ``strict=True`` a non-null text that does not parse raises instead.
    """
    s = _swapped(col)
    ok = s.rlike(PLAIN_DECIMAL)
    value = F.when(ok, s.try_cast("double"))
    if strict:
        c = F.col(col) if isinstance(col, str) else col
        value = F.when(
            c.isNotNull() & ~ok,
            F.raise_error(F.concat(F.lit("unparsable amount: "), c)).cast("double"),
        ).otherwise(value)
    return value


def amount_is_unparsable(col: Column | str) -> Column:
    """True when the text is non-null but gives no amount."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.coalesce(_swapped(c).rlike(PLAIN_DECIMAL), F.lit(False))

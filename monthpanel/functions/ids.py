"""Person identifiers: the 11-digit join key and spelling classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_WIDTH = 11


def normalize_id(col: Column | str, width: int = ID_WIDTH) -> Column:
    """Keep the ASCII digits of an ID text and left-pad them with zeros.

    Longer digit strings are cut to their first ``width`` digits, text with
    no digit becomes all zeros and null stays null. Masked spellings such as
    ``***.456.789-**`` keep only their visible digits, so different people
    can share a key; callers that need a safer key use the portal number.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c.cast("string"), "[^0-9]", "")
    return F.lpad(digits, width, "0")


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing spaces; an empty result becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t != "", t)


def id_format(col: Column | str) -> Column:
    """Classify how an ID text is spelled, first matching class wins.

    Classes: ``null`` (null or empty), ``masked`` (has ``*``), ``formatted``
    (``ddd.ddd.ddd-dd``), ``bare`` (11 digits), ``short`` (1 to 10 digits),
    ``no_digits`` and ``other``. Spaces and tabs around the text are ignored.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    return (
        F.when(t.isNull() | (t == ""), F.lit("null"))
        .when(t.contains("*"), F.lit("masked"))
        .when(t.rlike(r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\z"), F.lit("formatted"))
        .when(t.rlike(r"^[0-9]{11}\z"), F.lit("bare"))
        .when(t.rlike(r"^[0-9]{1,10}\z"), F.lit("short"))
        .when(~t.rlike(r"[0-9]"), F.lit("no_digits"))
        .otherwise(F.lit("other"))
    )

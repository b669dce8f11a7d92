import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthpanel.functions import (
    id_format,
    month_range_text,
    normalize_id,
    parse_amount,
    shift_month,
    shift_month_text,
)


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_id_vectors(spark):
    values = ["123.456.789-00", "222", "***.456.789-**", "12345678000195", "n/d", None, " 719.673.143-31 "]
    assert _map(spark, normalize_id, values) == [
        "12345678900", "00000000222", "00000456789", "12345678000", "00000000000", None, "71967314331",
    ]


def test_parse_amount_vectors(spark):
    values = ["1.234.567,89", "-987,10", "0,00", "1234.56", "R$ 1,00", "1,2,3", "-", None, "+5,5", "1,00\n"]
    assert _map(spark, parse_amount, values) == [
        1234567.89, -987.1, 0.0, 123456.0, None, None, None, None, 5.5, None,
    ]


def test_parse_amount_strict_raises(spark):
    df = spark.createDataFrame([("R$ 1,00",)], "v string")
    with pytest.raises(Exception, match="unparsable amount"):
        df.select(parse_amount("v", strict=True)).collect()


def _id_brute_force(s):
    if s is None:
        return None
    digits = "".join(ch for ch in s if ch in "0123456789")
    return digits[:11] if len(digits) >= 11 else digits.rjust(11, "0")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.-*/ abcé٣", max_size=20)), min_size=1, max_size=40))
def test_normalize_id_matches_brute_force(spark, values):
    # non-ASCII digits such as '٣' are not digits of the key
    assert _map(spark, normalize_id, values) == [_id_brute_force(v) for v in values]


def test_normalize_id_idempotent(spark):
    values = ["123.456.789-00", "222", "n/d", "123456789012345"]
    once = _map(spark, normalize_id, values)
    assert _map(spark, normalize_id, once) == once


def test_id_format(spark):
    values = [None, "", "***.000.000-**", "123.456.789-00", "12345678900", "222", "n/d", "12.3", " 12345678900\t"]
    assert _map(spark, id_format, values) == [
        "null", "null", "masked", "formatted", "bare", "short", "no_digits", "other", "bare",
    ]


def test_months(spark):
    assert shift_month_text("2025-02", 3) == "2024-11"
    assert shift_month_text("2025-12", -1) == "2026-01"
    assert month_range_text("2025-11", "2026-02") == ["2025-11", "2025-12", "2026-01", "2026-02"]
    assert _map(spark, lambda c: shift_month(c, 3), ["2025-02", "2025-12", "bad"]) == ["2024-11", "2025-09", None]


def test_reporting_periods(spark):
    from datetime import date

    from monthpanel.operators.window import reporting_periods

    got = [r[0] for r in reporting_periods(spark, date(2026, 2, 10)).collect()]
    assert got == ["2025-12", "2025-11", "2025-10", "2025-09"]

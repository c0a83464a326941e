"""Column expressions: strict dates, key trimming, part status and lenient conversions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from onhand.functions import convert
from onhand.functions.dates import RunPeriod, parse_yyyymmdd, text_date_prefilter
from onhand.functions.keys import normalize_keys, trim_text
from onhand.functions.status import part_status


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_yyyymmdd_is_strict(spark):
    values = ["20260320", " 20260305 ", "20260231", "2026035", "2026-03-05", "", "  ", None,
              "202603051", "20261301"]
    got = [r[0] for r in _one_col(spark, values).select(parse_yyyymmdd("x")).collect()]
    assert got == [dt.date(2026, 3, 20), dt.date(2026, 3, 5), None, None, None, None, None,
                   None, None, None]


def test_prefilter_keeps_every_row_the_exact_check_keeps(spark):
    values = ["20260301", "20260320", "20260321", " 20260310", "20260228", "2026031 ", None,
              "20260320  "]
    df = _one_col(spark, values)
    first, last = dt.date(2026, 3, 1), dt.date(2026, 3, 20)
    d = parse_yyyymmdd("x")
    exact = {r[0] for r in df.where((d >= F.lit(first)) & (d <= F.lit(last))).collect()}
    pre = {r[0] for r in df.where(text_date_prefilter("x", first, last)).collect()}
    assert exact <= pre
    assert exact == {"20260301", "20260320", " 20260310", "20260320  "}


def test_normalize_keys_drops_unusable_and_keeps_blank_variant(spark):
    rows = [("P1 ", " "), ("P2", ""), ("  ", "A"), (None, "A"), ("P3", None), ("P4", "A ")]
    df = spark.createDataFrame(rows, "part_no string, cm string")
    got = sorted(tuple(r) for r in normalize_keys(df).collect())
    assert got == [("P1", ""), ("P2", ""), ("P4", "A")]


def test_trim_keeps_inner_spaces(spark):
    got = _one_col(spark, ["  A B  "]).select(trim_text("x")).first()[0]
    assert got == "A B"


def test_part_status_labels(spark):
    period = RunPeriod.of(dt.date(1998, 3, 20))
    rows = [("1", None), ("2", "19980101"), ("3", "19980320"), ("3", "19980321"), ("3", None),
            ("3", "        "), (" 3 ", " 19980301 "), ("0", "19980101"), (None, None)]
    df = spark.createDataFrame(rows, "code string, stop string")
    got = [r[0] for r in df.select(part_status("code", "stop", period)).collect()]
    assert got == ["OBSOLETE", "DEAD STOCK", "NOT USE 19980320", " ", " ", " ",
                   "NOT USE 19980301", " ", " "]


def test_text_to_int(spark):
    got = [r[0] for r in _one_col(spark, [" 12 ", "12.5", "", None, "3000000000", "-7"])
           .select(convert.text_to_int("x")).collect()]
    assert got == [12, 0, 0, 0, 0, -7]


def test_text_to_double_and_decimal(spark):
    df = _one_col(spark, ["1,234.5", "1e3", "abc"])
    doubles = [r[0] for r in df.select(convert.text_to_double("x")).collect()]
    decimals = [r[0] for r in df.select(convert.text_to_decimal("x")).collect()]
    assert doubles == [1234.5, 1000.0, 0.0]
    assert decimals == [Decimal("1234.5000"), Decimal("0.0000"), Decimal("0.0000")]


def test_decimal_to_int_truncates(spark):
    df = spark.createDataFrame([(Decimal("12.7"),), (Decimal("-12.7"),), (None,)],
                               "x decimal(18,4)")
    assert [r[0] for r in df.select(convert.decimal_to_int("x")).collect()] == [12, -12, 0]


def test_zero_pad_never_truncates(spark):
    got = [r[0] for r in _one_col(spark, ["42", "-42", "1234567", "A1", None])
           .select(convert.zero_pad("x", 5)).collect()]
    assert got == ["00042", "-00042", "1234567", "A1", "00000"]


def test_convert_columns_flags_defaults(spark):
    df = spark.createDataFrame([("12", "19980320"), ("12.5", "19980231"), ("", None)],
                               "n string, d string")
    out = convert.convert_columns(df, {"n": "int", "d": "date"}).collect()
    assert [tuple(r) for r in out] == [
        (12, False, dt.date(1998, 3, 20), False),
        (0, True, None, True),
        (0, False, None, False),
    ]

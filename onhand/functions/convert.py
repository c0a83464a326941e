"""Lenient conversions for dirty text columns of staged extracts.

Each rule is a column expression, applied to whole tables in one ``select``. A value the
rule cannot convert becomes its default (0, or the text itself for padding), and
:func:`convert_columns` flags every defaulted value, so nothing is silently lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onhand.functions.dates import parse_yyyymmdd
from onhand.functions.keys import trim_text

ASCII_SPACE = " \t\n\x0b\x0c\r"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal text after thousands separators are removed: no exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _whole_number(col: Column | str) -> Column:
    """The 32-bit value of whole-number text, NULL for any other text."""
    t = F.btrim(_c(col), F.lit(ASCII_SPACE))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(T.IntegerType()))


def text_to_int(col: Column | str) -> Column:
    """Whole-number text to int; blank, malformed, fractional or overflowing text gives 0."""
    return F.coalesce(_whole_number(col), F.lit(0))


def text_to_double(col: Column | str) -> Column:
    """Number text to double, thousands separators accepted; blank or malformed gives 0."""
    t = F.regexp_replace(trim_text(_c(col)), ",", "")
    return F.coalesce(t.try_cast(T.DoubleType()), F.lit(0.0))


def text_to_decimal(col: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """As :func:`text_to_double`, to a decimal; text with an exponent gives 0."""
    t = F.regexp_replace(trim_text(_c(col)), ",", "")
    dec = T.DecimalType(precision, scale)
    return F.coalesce(F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dec)), F.lit(0).cast(dec))


def decimal_to_int(col: Column | str) -> Column:
    """Truncates toward zero; NULL or overflow gives 0."""
    return F.coalesce(_c(col).try_cast(T.IntegerType()), F.lit(0))


def zero_pad(col: Column | str, width: int) -> Column:
    """The digits of a whole-number code, sign excluded, with leading zeros up to ``width``.

    Codes keyed with and without leading zeros become equal. Nothing is cut, other text stays
    exactly as it is, and NULL counts as 0.
    """
    raw = _c(col)
    value = F.coalesce(_whole_number(raw), F.when(raw.isNull(), F.lit(0))).cast("long")
    digits = F.abs(value).cast("string")
    padded = F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), "0")
    return F.coalesce(F.concat(F.when(value < 0, F.lit("-")).otherwise(F.lit("")), padded), raw)


def text_to_date(col: Column | str) -> Column:
    """Exact ``yyyyMMdd`` text to a date; anything else gives NULL (and is flagged)."""
    return parse_yyyymmdd(_c(col))


RULES: dict[str, Callable[..., Column]] = {
    "int": text_to_int,
    "double": text_to_double,
    "decimal": text_to_decimal,
    "date": text_to_date,
    "code": zero_pad,
}


def convert_columns(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Convert ``{column: rule}`` in one pass, adding ``<column>_defaulted`` flags.

    A value is defaulted when its text is neither NULL nor blank and the rule could not
    convert it (for dates the result is NULL; for numbers the text did not parse). The rule
    ``code:5`` pads whole-number codes to five digits and flags the others.
    """
    out = []
    for name in df.columns:
        rule, _, width = rules.get(name, "").partition(":")
        if not rule:
            out.append(F.col(name))
            continue
        raw = F.col(name)
        blank = raw.isNull() | (F.btrim(raw, F.lit(ASCII_SPACE)) == "")
        converted = RULES[rule](raw, *map(int, filter(None, [width])))
        if rule == "date":
            failed = converted.isNull()
        elif rule in ("int", "code"):
            failed = _whole_number(raw).isNull()
        else:
            failed = F.regexp_replace(trim_text(raw), ",", "").try_cast("double").isNull()
            if rule == "decimal":
                number = F.regexp_replace(trim_text(raw), ",", "")
                failed = ~number.rlike(DECIMAL_TEXT) | number.try_cast(T.DecimalType(18, 4)).isNull()
        out.append(converted.alias(name))
        out.append((~blank & F.coalesce(failed, F.lit(True))).alias(f"{name}_defaulted"))
    return df.select(*out)

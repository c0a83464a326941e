"""Key cleaning.

Codes arrive as the source stores them: CHAR-style trailing blanks, a blank ``cm`` as ``' '``
or ``''``. Keys are trimmed of surrounding white space and then match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed from both ends of codes: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"


def trim_text(col: Column | str) -> Column:
    """Trim surrounding white space; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def clean_text(col: Column | str) -> Column:
    """Trimmed text, NULL when blank."""
    t = trim_text(col)
    return F.when(t != "", t)


def normalize_keys(df: DataFrame, part_col: str = "part_no", cm_col: str = "cm") -> DataFrame:
    """Trim the part key and drop rows that cannot name a part.

    A NULL or blank part number and a NULL ``cm`` are dropped; a blank ``cm`` is a valid
    variant and becomes ``''``.
    """
    return (df.withColumn(part_col, trim_text(part_col))
              .withColumn(cm_col, trim_text(cm_col))
              .where(F.col(part_col).isNotNull() & (F.col(part_col) != "")
                     & F.col(cm_col).isNotNull()))


def key_ok(part_col: str = "part_no", cm_col: str = "cm") -> Column:
    """True when the raw part key names a part (see :func:`normalize_keys`)."""
    p = trim_text(part_col)
    return p.isNotNull() & (p != "") & F.col(cm_col).isNotNull()

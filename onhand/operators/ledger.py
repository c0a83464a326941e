"""The movement ledger: receipts and issues as one typed, deduplicated table.

Both extracts carry hand-keyed ``yyyyMMdd`` text dates, padded codes and about 1% of lines
extracted twice (same ``entry_id``, every column equal). A line counts once per
``(source, entry_id)``; ``entry_id`` values never overlap between the two sources.

Deduplication is one shuffle hashed on ``(source, entry_id)``, which spreads evenly however
skewed the part numbers are; every later aggregation runs map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod, parse_yyyymmdd, text_date_prefilter
from onhand.functions.keys import key_ok, trim_text

RECEIPT = "receipt"
ISSUE = "issue"
MAIN = "main"
EXTRA = "extra"

# Quarantine reasons, in the order the checks run.
BAD_DATE = "bad_date"
BAD_KEY = "bad_key"
NULL_QTY = "null_qty"


def raw_lines(receipts: DataFrame | None, issues: DataFrame | None) -> DataFrame:
    """The extracts stacked with a ``source`` column and the date text as ``date_text``.

    Either side may be None to read one ledger only.
    """
    none = F.lit(None).cast("string")
    parts = []
    if receipts is not None:
        parts.append(receipts.select(
            F.lit(RECEIPT).alias("source"), "entry_id", F.col("receipt_date").alias("date_text"),
            "part_no", "cm", "warehouse", "qty", none.alias("reject_flag"),
            none.alias("ledger"), "entry_ts"))
    if issues is not None:
        parts.append(issues.select(
            F.lit(ISSUE).alias("source"), "entry_id", F.col("issue_date").alias("date_text"),
            "part_no", "cm", "warehouse", "qty", "reject_flag", "ledger", "entry_ts"))
    if not parts:
        raise ValueError("need receipts, issues or both")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failure_reason() -> Column:
    """The first failing check of a raw line, NULL when it passes."""
    return (F.when(parse_yyyymmdd("date_text").isNull(), F.lit(BAD_DATE))
             .when(~key_ok(), F.lit(BAD_KEY))
             .when(F.col("qty").isNull(), F.lit(NULL_QTY)))


def _typed(lines: DataFrame, *more: Column) -> DataFrame:
    return lines.select(
        "source", "entry_id",
        parse_yyyymmdd("date_text").alias("movement_date"),
        trim_text("part_no").alias("part_no"), trim_text("cm").alias("cm"),
        trim_text("warehouse").alias("warehouse"), "qty",
        trim_text("reject_flag").alias("reject_flag"), "ledger", "entry_ts", *more)


def dedupe_lines(df: DataFrame) -> DataFrame:
    """One row per ``(source, entry_id)``.

    Copies of a ledger line are identical in every column, so ``DISTINCT`` over the line's
    columns (``source`` and ``entry_id`` among them) keeps exactly one row per line. It runs
    as a hash aggregate with map-side partial deduplication, where keeping the first row per
    id would need a sort-based aggregate over the string columns.
    """
    return df.distinct()


# Columns of a typed line that the balance jobs use; the booking time is left out so the
# deduplication shuffle carries no more than needed.
LINE_COLUMNS = ["source", "entry_id", "movement_date", "part_no", "cm", "warehouse", "qty",
                "reject_flag", "ledger"]


def period_lines(receipts: DataFrame | None, issues: DataFrame | None, first: dt.date | None,
                 last: dt.date, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated lines with a valid key dated ``first <= movement_date <= last``.

    ``first`` None takes all earlier lines too.

    Lines with NULL ``qty`` stay (they count as lines and add nothing). The text-range
    prefilter is pushed to the parquet scan; the exact check follows. ``columns`` chooses
    the typed columns kept (default :data:`LINE_COLUMNS`); ``source`` and ``entry_id`` are
    always kept.
    """
    lines = raw_lines(
        None if receipts is None else receipts.where(
            text_date_prefilter("receipt_date", first, last)),
        None if issues is None else issues.where(
            text_date_prefilter("issue_date", first, last)))
    # Eight-digit dates sort like their texts, so each text is parsed once for the check, not per bound.
    text, digits = trim_text("date_text"), lambda day: F.lit(day.isoformat().replace("-", ""))
    in_period = text <= digits(last) if first is None else text.between(digits(first), digits(last))
    kept = lines.where(in_period & parse_yyyymmdd("date_text").isNotNull() & key_ok())
    cols = ["source", "entry_id"] + [c for c in (columns or LINE_COLUMNS)
                                     if c not in ("source", "entry_id")]
    return dedupe_lines(_typed(kept).select(*cols))


def movement_lines(movements: DataFrame, first: dt.date, last: dt.date,
                   columns: list[str] | None = None) -> DataFrame:
    """Lines of the typed movement table dated ``first <= movement_date <= last``.

    The table written by the intake job is partitioned by month (``ym``), so the month
    filter prunes partitions and the lines need no parsing or deduplication again. Lines
    with a NULL quantity were quarantined at intake; sums are the same, line counts omit
    them.
    """
    months, d = [], first.replace(day=1)
    while d <= last:
        months.append(d.strftime("%Y%m"))
        d = RunPeriod(d).next_month
    rows = movements
    if "ym" in movements.columns:
        rows = rows.where(F.col("ym").isin(*months))
    rows = rows.where((F.col("movement_date") >= F.lit(first))
                      & (F.col("movement_date") <= F.lit(last)))
    cols = ["source", "entry_id"] + [c for c in (columns or LINE_COLUMNS)
                                     if c not in ("source", "entry_id")]
    return rows.select(*cols)


def mtd_lines(receipts: DataFrame | None, issues: DataFrame | None,
              period: RunPeriod) -> DataFrame:
    """Month-to-date lines of one run: ``month_start <= movement_date <= run_date``."""
    return period_lines(receipts, issues, period.month_start, period.run_date)


def month_lines(receipts: DataFrame | None, issues: DataFrame | None,
                period: RunPeriod) -> DataFrame:
    """Lines dated anywhere in the calendar month of ``period``."""
    return period_lines(receipts, issues, period.month_start,
                        period.next_month - dt.timedelta(days=1))


def ledger_intake(receipts: DataFrame | None = None,
                  issues: DataFrame | None = None) -> DataFrame:
    """The typed movement table: one row per distinct passing ``(source, entry_id)``.

    ``movement_date`` is the parsed date, keys and store trimmed, ``reject_flag`` trimmed,
    receipts carry NULL ``reject_flag`` and ``ledger``.
    """
    lines = raw_lines(receipts, issues)
    return dedupe_lines(_typed(lines.where(failure_reason().isNull())))


def checked_lines(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Every line once, typed, with the ``reason`` why it cannot be used (NULL if it can)."""
    lines = raw_lines(receipts, issues)
    return dedupe_lines(_typed(lines, failure_reason().alias("reason")))


def ledger_validation(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """Lines that cannot be used, one row per distinct ``(source, entry_id)``, with the reason."""
    lines = raw_lines(receipts, issues).select("source", "entry_id",
                                               failure_reason().alias("reason"))
    return dedupe_lines(lines.where(F.col("reason").isNotNull()))


def ledger_duplicates(receipts: DataFrame, issues: DataFrame) -> DataFrame:
    """``(source, entry_id)`` carried by more than one raw row, with the number of copies."""
    ids = (receipts.select(F.lit(RECEIPT).alias("source"), "entry_id")
           .unionByName(issues.select(F.lit(ISSUE).alias("source"), "entry_id")))
    return (ids.groupBy("source", "entry_id").agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1))


def late_ledger_entries(movements: DataFrame, min_delay_days: int = 1) -> DataFrame:
    """Kept lines booked at least ``min_delay_days`` days after their movement date."""
    entry_date = F.to_date("entry_ts")
    return (movements
            .withColumn("entry_date", entry_date)
            .withColumn("delay_days", F.datediff("entry_date", "movement_date").cast("int"))
            .where(F.col("delay_days") >= F.lit(min_delay_days))
            .select("source", "entry_id", "movement_date", "entry_date", "delay_days",
                    (F.trunc("entry_date", "month") > F.trunc("movement_date", "month"))
                    .alias("crosses_month"),
                    "part_no", "cm", "qty"))

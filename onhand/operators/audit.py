"""Explaining balances line by line: stock cards, late corrections and unusual quantities."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.operators import ledger as L
from onhand.operators import parts as P
from onhand.operators.history import months_between, net_change, openings_of_months
from onhand.sources.schemas import SUM_QTY

KEYS = ["part_no", "cm"]
OPENING = "opening"


def _balance_lines(receipts: DataFrame, issues: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The lines that part balances count, with their effect on the stock and booking time."""
    lines = L.period_lines(receipts, issues.where(F.col("ledger") == L.MAIN), first, last,
                           [*KEYS, "movement_date", "qty", "ledger", "entry_ts"])
    change = F.coalesce(net_change(F.col("source"), F.col("ledger"), F.col("qty")), F.lit(0))
    return lines.select("source", "entry_id", *KEYS, "movement_date", "entry_ts",
                        change.cast(SUM_QTY).alias("change_qty"))


def stock_card(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
               period: RunPeriod) -> DataFrame:
    """The opening of each reported part and every line since month start, with the running balance.

    Lines go by movement date, then booking time, receipts before issues, then entry. A part with
    very many lines is cut into days: each day is numbered and added up on its own, and starts from
    the totals of the days before it. The last row of a part shows its balance.
    """
    opening = P.opening_balance(part_opening, period).select(*KEYS, "opening_qty")
    lines = _balance_lines(receipts, issues, period.month_start, period.run_date)
    before = (Window.partitionBy(*KEYS).orderBy("movement_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    days = (lines.groupBy(*KEYS, "movement_date")
            .agg(F.count("*").alias("lines"), F.sum("change_qty").alias("change"))
            .join(opening, KEYS)
            .select(*KEYS, "movement_date",
                    F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
                    (F.col("opening_qty") + F.coalesce(F.sum("change").over(before), F.lit(0)))
                    .alias("balance_before")))
    in_day = Window.partitionBy(*KEYS, "movement_date").orderBy(
        "entry_ts", F.col("source") == L.ISSUE, "entry_id")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    numbered = lines.select("*", F.row_number().over(in_day).alias("line"),
                            F.sum("change_qty").over(so_far).alias("change"))
    card = numbered.join(days, [*KEYS, "movement_date"]).select(
        *KEYS, (F.col("lines_before") + F.col("line")).alias("line_no"), "source", "entry_id",
        "movement_date", "change_qty",
        (F.col("balance_before") + F.col("change")).cast(SUM_QTY).alias("balance_qty"))
    first = opening.select(*KEYS, F.lit(0).cast("long").alias("line_no"), F.lit(OPENING).alias("source"),
                           F.lit(None).cast("long").alias("entry_id"),
                           F.lit(None).cast("date").alias("movement_date"),
                           P.zero().alias("change_qty"), F.col("opening_qty").alias("balance_qty"))
    return first.unionByName(card)


def late_stock_corrections(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                           first: dt.date, last: dt.date) -> DataFrame:
    """Daily part stocks of ``first..last`` that lines booked after the day have changed since.

    ``stock_then`` counts the lines booked by the end of the day, ``stock_now`` all of them. A late
    line opens a difference on its movement date and closes it on its booking date, or when the
    month ends, as each month starts from its own opening. These steps are added up per day, and
    only days with a difference are written out.
    """
    months = months_between(first, last)
    lines = _balance_lines(receipts, issues, months[0], last).where("change_qty <> 0")
    day, booked = F.col("movement_date"), F.to_date("entry_ts")
    month_over = F.date_add(F.last_day(day), 1)

    def step(on, now, late, count):
        return F.struct(on.alias("day"), now.alias("now"), late.alias("late"), F.lit(count).alias("lines"))

    none, change, is_late = P.zero(), F.col("change_qty"), booked > day
    steps = F.array(F.when(is_late, step(day, change, change, 1)).otherwise(step(day, change, none, 0)),
                    F.when(is_late, step(F.least(booked, month_over), none, -change, -1)))
    by_day = (lines.select(*KEYS, F.date_format(day, "yyyyMM").alias("ym"),
                           F.explode(steps).alias("step")).where("step is not null")
              .groupBy("ym", *KEYS, F.col("step.day").alias("day"))
              .agg(*[F.sum(f"step.{c}").alias(c) for c in ("now", "late", "lines")]))
    in_month = Window.partitionBy("ym", *KEYS).orderBy("day")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, 0)
    spans = by_day.select(
        "ym", *KEYS, *[F.sum(c).over(so_far).alias(c) for c in ("now", "late", "lines")],
        F.greatest("day", F.lit(first)).alias("from_day"),
        F.least(F.date_sub(F.lead("day").over(in_month), 1), F.lit(last)).alias("to_day"))
    opening = openings_of_months(part_opening, [m.strftime("%Y%m") for m in months])
    changed = (spans.where("late <> 0 and from_day <= to_day")
               .join(opening.where("opening_qty is not null"), ["ym", *KEYS]))
    now = F.col("opening_qty") + F.col("now")
    return changed.select(
        F.explode(F.sequence("from_day", "to_day")).alias("stock_date"), *KEYS,
        (now - F.col("late")).cast(SUM_QTY).alias("stock_then"), now.cast(SUM_QTY).alias("stock_now"),
        F.col("late").cast(SUM_QTY).alias("correction"), F.col("lines").cast("long").alias("late_lines"))


def unusual_quantities(lines: DataFrame, factor: float) -> DataFrame:
    """Lines of at least ``factor`` times the median quantity of their source and part.

    The median is exact: equal quantities are counted, and the middle is found by a running count
    over the distinct quantities of a part. Quantities are judged without their sign, zeros are left
    out. Unusual quantities are then looked up by part and quantity, which also spreads the lines
    of a part that has very many. ``lines`` are those of :func:`onhand.operators.ledger.ledger_intake`.
    """
    keys = ["source", *KEYS]
    sized = lines.where("qty <> 0").withColumn("size", F.abs("qty"))
    part = Window.partitionBy(*keys)
    through = F.sum("lines").over(part.orderBy("size").rowsBetween(Window.unboundedPreceding, 0))
    counts = (sized.groupBy(*keys, "size").agg(F.count("*").alias("lines"))
              .select(*keys, "size", through.alias("through"), F.sum("lines").over(part).alias("total")))
    # The middle line, or the two middle ones of an even number.
    lower = F.min(F.when(F.col("through") * 2 >= F.col("total"), F.col("size"))).over(part)
    upper = F.min(F.when(F.col("through") * 2 > F.col("total"), F.col("size"))).over(part)
    usual = counts.select(*keys, "size", ((lower + upper) / 2).cast("decimal(28,5)").alias("usual_qty"))
    unusual = usual.where(F.col("size") >= F.col("usual_qty") * F.lit(Decimal(str(factor))))
    return sized.join(unusual, [*keys, "size"]).select(
        "source", "entry_id", "movement_date", *KEYS, "warehouse", "qty", "usual_qty")

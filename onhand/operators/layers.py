"""Stock as layers of receipts, first in first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.operators import ledger as L
from onhand.sources.schemas import SUM_QTY

KEYS = ["part_no", "cm"]


def stock_ageing(balance: DataFrame, receipts: DataFrame, period: RunPeriod) -> DataFrame:
    """Since when the stock on hand of each part has been lying.

    The oldest goods leave first, so what is left are the newest receipts: going back from the
    newest day, each day's received quantity covers stock until ``balance_qty`` is used up. Receipts
    of all earlier months count; rejects sent back do not. Stock that no receipt covers gives a row
    without a date. ``balance`` is :func:`onhand.operators.parts.part_balance`.

    Lines are added up per day first, so a part with very many lines has one row per day in its
    window.
    """
    lines = L.period_lines(receipts.where(F.col("qty") > 0), None, None, period.run_date,
                           [*KEYS, "movement_date", "qty"])
    days = lines.groupBy(*KEYS, F.col("movement_date").alias("received_date")).agg(
        F.sum("qty").alias("received_qty"))
    rows = balance.where(F.col("balance_qty") > 0).select(*KEYS, "balance_qty").join(days, KEYS, "left")

    newest_first = Window.partitionBy(*KEYS).orderBy(F.desc("received_date"))
    received = F.coalesce("received_qty", F.lit(0))
    through = F.sum(received).over(newest_first.rowsBetween(Window.unboundedPreceding, 0))
    is_oldest = F.lead(F.lit(True)).over(newest_first).isNull()
    rows = rows.select("*", received.alias("received"), through.alias("through"),
                       is_oldest.alias("is_oldest"))
    left = F.col("balance_qty") - F.col("through")
    layer = F.struct("received_date", F.least("received", left + F.col("received"))
                     .cast(SUM_QTY).alias("remaining_qty"))
    uncovered = F.struct(F.lit(None).cast("date").alias("received_date"),
                         left.cast(SUM_QTY).alias("remaining_qty"))
    layers = rows.select(*KEYS, F.explode(F.array(layer, F.when(F.col("is_oldest"), uncovered)))
                         .alias("layer")).where("layer.remaining_qty > 0")
    return layers.select(*KEYS, "layer.received_date",
                         F.datediff(F.lit(period.run_date), "layer.received_date").alias("age_days"),
                         "layer.remaining_qty")

"""Balances over many days and months, computed in one pass over the ledger.

Instead of re-running the balance once per day or month, the ledger is aggregated to one
net change per key and day (or month) and accumulated with a running-sum window per key.
A window partition then holds at most one row per day of a month (or per month), so even
a part carrying a tenth of all ledger lines stays small after the map-side aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod, wall_time
from onhand.functions.keys import normalize_keys, trim_text
from onhand.operators import ledger as L
from onhand.operators import parts as P
from onhand.sources.schemas import SUM_QTY


def _q(col: Column) -> Column:
    return col.cast(SUM_QTY)


def net_change(source: Column, ledger: Column, qty: Column) -> Column:
    """A line's effect on the part balance: receipts add, main-ledger issues subtract."""
    return (F.when(source == L.RECEIPT, qty)
             .when((source == L.ISSUE) & (ledger == L.MAIN), -qty))


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of the months that ``first..last`` touches."""
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = RunPeriod(d).next_month
    return out


def openings_of_months(part_opening: DataFrame, yms: list[str]) -> DataFrame:
    """Opening rows of several months, one per ``(ym, part_no, cm)`` after trimming.

    Merging follows :func:`onhand.operators.parts.opening_balance`.
    """
    rows = part_opening.withColumn("ym", trim_text("ym")).where(F.col("ym").isin(*yms))
    rows = normalize_keys(rows)
    return rows.groupBy("ym", "part_no", "cm").agg(
        F.min("division").alias("division"),
        _q(F.when(F.count("opening_qty") == F.count(F.lit(1)), F.sum("opening_qty")))
        .alias("opening_qty"))


def daily_balances(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                   first: dt.date, last: dt.date) -> DataFrame:
    """Part balance at the end of every day ``first..last``, as the morning job sees it.

    Each day uses its own month's opening and the lines dated from that month's first day
    to the day itself. Returns ``stock_date, ym, part_no, cm, division, balance_qty``; a NULL
    opening gives NULL on every day.
    """
    months, keys = months_between(first, last), ["ym", "part_no", "cm"]
    # A line of the extra issue ledger changes no part balance.
    lines = L.period_lines(receipts, issues.where(F.col("ledger") == L.MAIN), months[0], last,
                           ["part_no", "cm", "movement_date", "qty"])
    change = F.when(F.col("source") == L.RECEIPT, F.col("qty")).otherwise(-F.col("qty"))
    moves = lines.groupBy("part_no", "cm", F.col("movement_date").alias("day")).agg(F.sum(change).alias("change"))
    opening = openings_of_months(part_opening, [m.strftime("%Y%m") for m in months])
    # A month's opening comes before the changes of its first day.
    rows = (opening.select(*keys, F.to_date(F.concat("ym", F.lit("01")), "yyyyMMdd").alias("day"),
                           F.lit(0).alias("step"), F.struct("division", "opening_qty").alias("opening"))
            .unionByName(moves.select(F.date_format("day", "yyyyMM").alias("ym"), "part_no", "cm", "day",
                                      F.lit(1).alias("step"), "change"), allowMissingColumns=True))
    in_month = Window.partitionBy(*keys).orderBy("day", "step")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_day = F.coalesce(F.lead("day").over(in_month), F.date_add(F.last_day("day"), 1))
    spans = rows.select(
        *keys, F.first("opening").over(so_far).alias("opening"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("running"),
        F.greatest("day", F.lit(first)).alias("from_day"),
        F.least(F.date_sub(next_day, 1), F.lit(last)).alias("to_day"))
    # The balance stays the same from one change to the next; only the result has a row per day.
    return (spans.where(F.col("opening").isNotNull() & (F.col("from_day") <= F.col("to_day")))
            .select(F.explode(F.sequence("from_day", "to_day")).alias("stock_date"), *keys, "opening.division",
                    _q(F.col("opening.opening_qty") + F.col("running")).alias("balance_qty")))


def stock_by_day(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                 period: RunPeriod) -> DataFrame:
    """Balance of each reported part at the end of every day from month start to run date."""
    return daily_balances(part_opening, receipts, issues, period.month_start,
                          period.run_date).select("part_no", "cm", "stock_date", "balance_qty")


def day_over_day_change(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                        period: RunPeriod) -> DataFrame:
    """Parts whose balance on the run date differs from the day before, with the change.

    The day before a first of month uses the previous month's opening; a key missing on
    one side counts as NULL there.
    """
    prev = period.previous_day()
    if prev.ym == period.ym:
        # Same month: one aggregation over the run's lines gives the month-to-date totals
        # and the run date's own change, so the ledger is read once.
        lines = L.period_lines(receipts, issues, period.month_start, period.run_date,
                               P.PART_LINE_COLUMNS + ["movement_date"])
        change = net_change(F.col("source"), F.col("ledger"), F.col("qty"))
        today = F.sum(F.when(F.col("movement_date") == F.lit(period.run_date), change))
        totals = P.part_totals(lines, {"today": today})
        now = P.balance_rows(P.opening_balance(part_opening, period), totals)
        j = now.select(
            "part_no", "cm", F.col("balance_qty").alias("balance_now"),
            _q(F.col("balance_qty") - F.coalesce(F.col("today"), F.lit(0))).alias("balance_prev"))
    else:
        now = P.part_balance(part_opening, receipts, issues, period)
        before = P.part_balance(part_opening, receipts, issues, prev)
        j = (before.select("part_no", "cm", F.col("balance_qty").alias("balance_prev"))
             .join(now.select("part_no", "cm", F.col("balance_qty").alias("balance_now")),
                   ["part_no", "cm"], "full"))
    return (j.where(~F.col("balance_prev").eqNullSafe(F.col("balance_now")))
             .select("part_no", "cm", "balance_prev", "balance_now",
                     _q(F.col("balance_now") - F.col("balance_prev")).alias("change")))


def monthly_net(lines: DataFrame) -> DataFrame:
    """Net change per part and month (``ym``) of movement date."""
    return (lines.groupBy("part_no", "cm",
                          F.date_format("movement_date", "yyyyMM").alias("ym"))
            .agg(F.sum(net_change(F.col("source"), F.col("ledger"), F.col("qty")))
                 .alias("net")))


def month_end_closing(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                      ym: str) -> DataFrame:
    """Closing stock per part for a whole month: opening + every line dated in the month."""
    period = RunPeriod.of_ym(ym)
    opening = P.opening_balance(part_opening, period)
    net = monthly_net(L.month_lines(receipts, issues, period)).drop("ym")
    j = opening.join(net, ["part_no", "cm"], "left")
    return j.select("part_no", "cm", F.lit(ym).alias("ym"),
                    _q(F.col("opening_qty") + F.coalesce(F.col("net"), F.lit(0)))
                    .alias("closing_qty"))


def opening_reconciliation(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                           ym: str, booked_before: dt.datetime | None = None) -> DataFrame:
    """Stated opening of ``ym`` against the previous month's opening rolled forward.

    With ``booked_before`` only lines booked (``entry_ts``) before it count, which shows
    what late bookings did to the opening.
    """
    period = RunPeriod.of_ym(ym)
    prev = period.previous_month()
    r, i = receipts, issues
    if booked_before is not None:
        r = r.where(F.col("entry_ts") < wall_time(booked_before))
        i = i.where(F.col("entry_ts") < wall_time(booked_before))
    net = monthly_net(L.month_lines(r, i, prev)).drop("ym")
    expected = (P.opening_balance(part_opening, prev).join(net, ["part_no", "cm"], "left")
                .select("part_no", "cm", _q(F.col("opening_qty") + F.coalesce(F.col("net"),
                                                                               F.lit(0)))
                        .alias("expected_qty")))
    stated = P.opening_balance(part_opening, period).select(
        "part_no", "cm", F.col("opening_qty").alias("stated_qty"))
    j = expected.join(stated, ["part_no", "cm"], "full")
    return (j.where(~F.col("expected_qty").eqNullSafe(F.col("stated_qty")))
             .select("part_no", "cm", "expected_qty", "stated_qty",
                     _q(F.col("stated_qty") - F.col("expected_qty")).alias("difference")))


def rollforward_openings(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                         base_ym: str, months: int) -> DataFrame:
    """Openings of ``months`` consecutive months derived from the base month's opening.

    One pass: net change per key and month, then a running sum over months per key. Later
    openings stated in ``part_opening`` are not used.
    """
    base = RunPeriod.of_ym(base_ym)
    starts = [base.month_start]
    for _ in range(months - 1):
        starts.append(RunPeriod(starts[-1]).next_month)
    yms = [d.strftime("%Y%m") for d in starts]
    opening = P.opening_balance(part_opening, base).select("part_no", "cm", "opening_qty")
    if months > 1:
        last_day = starts[-1] - dt.timedelta(days=1)
        net = monthly_net(L.period_lines(receipts, issues, starts[0], last_day))
    else:
        net = None
    grid = opening.select("*", F.explode(F.array(*[F.lit(y) for y in yms])).alias("ym"))
    if net is None:
        return grid.select("part_no", "cm", "ym", "opening_qty")
    # The opening of month m carries the net change of every month before m.
    shifted = net.select("part_no", "cm", "ym", "net")
    j = grid.join(shifted, ["part_no", "cm", "ym"], "left")
    w = (Window.partitionBy("part_no", "cm").orderBy("ym")
         .rowsBetween(Window.unboundedPreceding, -1))
    carried = F.coalesce(F.sum(F.coalesce(F.col("net"), F.lit(0))).over(w), F.lit(0))
    return j.select("part_no", "cm", "ym", _q(F.col("opening_qty") + carried)
                    .alias("opening_qty"))


def monthly_movement_summary(movements: DataFrame) -> DataFrame:
    """Received and issued quantity per part and calendar month over the typed movement table."""
    is_r = F.col("source") == L.RECEIPT
    is_i = F.col("source") == L.ISSUE

    def total(cond: Column) -> Column:
        return _q(F.coalesce(F.sum(F.when(cond, F.col("qty"))), F.lit(0)))

    return movements.groupBy("part_no", "cm",
                             F.date_format("movement_date", "yyyyMM").alias("ym")).agg(
        total(is_r).alias("received_qty"),
        total(is_i & (F.col("ledger") == L.MAIN)).alias("issued_main_qty"),
        total(is_i & (F.col("ledger") == L.EXTRA)).alias("issued_extra_qty"),
        F.count(F.when(is_r, F.lit(1))).cast("bigint").alias("receipt_lines"),
        F.count(F.when(is_i, F.lit(1))).cast("bigint").alias("issue_lines"))


def store_daily_movements(movements: DataFrame) -> DataFrame:
    """Received and issued quantity and line counts per store and day (both ledgers)."""
    is_r = F.col("source") == L.RECEIPT
    is_i = F.col("source") == L.ISSUE
    return movements.groupBy("warehouse", "movement_date").agg(
        _q(F.coalesce(F.sum(F.when(is_r, F.col("qty"))), F.lit(0))).alias("received_qty"),
        _q(F.coalesce(F.sum(F.when(is_i, F.col("qty"))), F.lit(0))).alias("issued_qty"),
        F.count(F.when(is_r, F.lit(1))).cast("bigint").alias("receipt_lines"),
        F.count(F.when(is_i, F.lit(1))).cast("bigint").alias("issue_lines"))


def demand_forecast(movements: DataFrame, period: RunPeriod,
                    half_life_days: float = 30.0) -> DataFrame:
    """Forecast of next month's main-ledger issued quantity per part, from its whole history.

    The daily demand is a weighted mean over the days since the part's first issue; a day's
    weight halves every ``half_life_days`` before the run date. Steady demand is thus forecast
    exactly, however young the part and wherever the ledger starts. Returns can outweigh
    issues; the forecast is then 0.
    """
    issued = movements.where((F.col("source") == L.ISSUE) & (F.col("ledger") == L.MAIN)
                             & (F.col("movement_date") <= F.lit(period.run_date))
                             ).select("part_no", "cm", "movement_date", "qty")
    keep = 0.5 ** (1 / half_life_days)
    age = F.date_diff(F.lit(period.run_date), F.col("movement_date"))
    days = (RunPeriod(period.next_month).next_month - period.next_month).days
    per_part = issued.groupBy("part_no", "cm").agg(
        F.sum(F.col("qty").cast("double") * F.pow(F.lit(keep), age)).alias("demand"),
        F.max(age).alias("oldest"),
        F.size(F.collect_set(F.date_format("movement_date", "yyyyMM"))).cast("bigint")
        .alias("months_with_issues"))
    weights = (1 - F.pow(F.lit(keep), F.col("oldest") + 1)) / (1 - keep)
    forecast = F.greatest(F.coalesce(F.col("demand"), F.lit(0.0)) / weights * days, F.lit(0.0))
    return per_part.select("part_no", "cm",
                           F.lit(RunPeriod(period.next_month).ym).alias("forecast_ym"),
                           F.round(forecast, 4).cast(SUM_QTY).alias("forecast_qty"),
                           "months_with_issues")


def store_stock_by_day(warehouse_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                       period: RunPeriod) -> DataFrame:
    """Stock of each part in each store at the end of every day from month start to run date.

    Store balances count both issue ledgers; the run date's row equals the store balance.
    One aggregation per part, store and day, then a running sum per part and store.
    """
    lines = L.mtd_lines(receipts, issues, period)
    store_change = F.when(F.col("source") == L.RECEIPT, F.col("qty")).otherwise(-F.col("qty"))
    deltas = (lines.where(F.col("warehouse").isNotNull() & (F.col("warehouse") != ""))
              .groupBy("part_no", "cm", "warehouse",
                       F.col("movement_date").alias("stock_date"))
              .agg(F.sum(store_change).alias("delta")))
    days = F.sequence(F.lit(period.month_start), F.lit(period.run_date))
    grid = P.store_opening(warehouse_opening, period).select(
        "*", F.explode(days).alias("stock_date"))
    j = grid.join(deltas, ["part_no", "cm", "warehouse", "stock_date"], "left")
    w = (Window.partitionBy("part_no", "cm", "warehouse").orderBy("stock_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w)
    return j.select("part_no", "cm", "warehouse", "stock_date",
                    _q(F.col("opening_qty") + running).alias("balance_qty"))


def part_turnover(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                  period: RunPeriod) -> DataFrame:
    """Month-to-date stock turnover and days of cover per reported part.

    ``average_stock`` is the mean of the end-of-day balances from month start to the run
    date; ``turnover = issued_qty / average_stock`` (NULL unless the average is positive);
    ``days_of_cover = balance_qty / (issued_qty / days elapsed)`` (NULL unless parts were
    issued). Issues are main-ledger, as in the part balance. One pass over the ledger.
    """
    lines = L.period_lines(receipts, issues, period.month_start, period.run_date,
                           ["movement_date", "part_no", "cm", "qty", "ledger"])
    is_main = (F.col("source") == L.ISSUE) & (F.col("ledger") == L.MAIN)
    deltas = (lines.groupBy("part_no", "cm", F.col("movement_date").alias("stock_date"))
              .agg(F.sum(net_change(F.col("source"), F.col("ledger"), F.col("qty")))
                   .alias("delta"),
                   F.sum(F.when(is_main, F.col("qty"))).alias("issued")))
    days = F.sequence(F.lit(period.month_start), F.lit(period.run_date))
    grid = P.opening_balance(part_opening, period).select(
        "part_no", "cm", "opening_qty", F.explode(days).alias("stock_date"))
    j = grid.join(deltas, ["part_no", "cm", "stock_date"], "left")
    w = (Window.partitionBy("part_no", "cm").orderBy("stock_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = j.select("part_no", "cm", "stock_date", "issued",
                     (F.col("opening_qty") + F.sum(F.coalesce(F.col("delta"), F.lit(0)))
                      .over(w)).alias("balance"))
    elapsed = (period.run_date - period.month_start).days + 1
    per_part = daily.groupBy("part_no", "cm").agg(
        _q(F.coalesce(F.sum("issued"), F.lit(0))).alias("issued_qty"),
        _q(F.avg("balance")).alias("average_stock"),
        _q(F.max_by("balance", "stock_date")).alias("balance_qty"))
    issued = F.col("issued_qty").cast("double")
    avg_stock = F.col("average_stock").cast("double")
    return per_part.select(
        "part_no", "cm", "issued_qty", "average_stock", "balance_qty",
        F.when(avg_stock > 0, issued / avg_stock).alias("turnover"),
        F.when(issued > 0, F.col("balance_qty").cast("double") / (issued / F.lit(elapsed)))
        .alias("days_of_cover"))


def balance_spans(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame, first: dt.date,
                  last: dt.date) -> DataFrame:
    """Stretches of days within ``first..last`` and one month on which a part's balance stays the same.

    Columns: part_no, cm, from_day, to_day, balance_qty. A month's opening is taken as the change of
    its first day, so every balance is a running sum over the days on which something changed. Parts
    without an opening in a month, or with a NULL one, have no rows in it.
    """
    months, keys = months_between(first, last), ["ym", "part_no", "cm"]
    opening = openings_of_months(part_opening, [m.strftime("%Y%m") for m in months]).where(
        F.col("opening_qty").isNotNull())
    lines = L.period_lines(receipts, issues.where(F.col("ledger") == L.MAIN), months[0], last,
                           ["part_no", "cm", "movement_date", "qty", "ledger"])
    moves = (lines.groupBy(F.date_format("movement_date", "yyyyMM").alias("ym"), "part_no", "cm",
                           F.col("movement_date").alias("day"))
             .agg(F.sum(net_change(F.col("source"), F.col("ledger"), F.col("qty"))).alias("change"))
             .join(opening.select(*keys), keys, "left_semi"))
    starts = opening.select(*keys, F.to_date(F.concat("ym", F.lit("01")), "yyyyMMdd").alias("day"),
                            F.col("opening_qty").alias("change"))
    by_day = moves.unionByName(starts).groupBy(*keys, "day").agg(F.sum("change").alias("change"))
    in_month = Window.partitionBy(*keys).orderBy("day")
    next_day = F.coalesce(F.lead("day").over(in_month), F.date_add(F.last_day("day"), 1))
    return by_day.select(
        "part_no", "cm", F.greatest("day", F.lit(first)).alias("from_day"),
        F.least(F.date_sub(next_day, 1), F.lit(last)).alias("to_day"),
        _q(F.sum("change").over(in_month.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("balance_qty")).where("from_day <= to_day")


def stockout_periods(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                     first: dt.date, last: dt.date) -> DataFrame:
    """Unbroken series of days within ``first..last`` on which a part's balance was 0 or less.

    Month ends do not split a period, but a month without a known balance does. Only stretches of
    unchanged balances are compared, never single days.
    """
    by_part = Window.partitionBy("part_no", "cm").orderBy("from_day")
    out = balance_spans(part_opening, receipts, issues, first, last).where("balance_qty <= 0")
    follows = F.lag("to_day").over(by_part) == F.date_sub("from_day", 1)
    begins = out.withColumn("begins", (~F.coalesce(follows, F.lit(False))).cast("int"))
    periods = begins.withColumn("period", F.sum("begins").over(by_part))
    return (periods.groupBy("part_no", "cm", "period")
            .agg(F.min("from_day").alias("first_day"), F.max("to_day").alias("last_day"),
                 F.min("balance_qty").alias("lowest_qty"))
            .select("part_no", "cm", "first_day", "last_day",
                    (F.datediff("last_day", "first_day") + 1).alias("days"), "lowest_qty"))

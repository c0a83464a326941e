"""Part balances: month opening plus month-to-date receipts minus month-to-date issues.

The plan shape for the big tables is fixed:

1. scan receipts and issues with the period prefilter pushed down,
2. deduplicate lines on ``(source, entry_id)`` (one even shuffle),
3. aggregate once per ``(source, part_no, cm, warehouse, ledger)``; partial aggregation runs
   map-side, so a part carrying a tenth of all lines shrinks before the shuffle,
4. roll that small aggregate up to part or store level and left-join it to the openings.

Part totals count the main issue ledger only; store totals count both ledgers, so the store
columns need not add up to the part balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.functions.keys import normalize_keys, trim_text
from onhand.operators import ledger as L
from onhand.sources.schemas import QTY, SUM_QTY

# Store codes reported as columns, in report order.
STORE_CODES = ["QC", "W1", "W2", "W3", "WA", "WB", "WC", "WD", "WE"]

def zero() -> Column:
    """Decimal zero of the summed-quantity type."""
    return F.lit(0).cast(SUM_QTY)


def _q(col: Column) -> Column:
    return col.cast(SUM_QTY)


def _sum_or_null_if_any_null(col: str) -> Column:
    """Sum of a column that is NULL as soon as one input is NULL."""
    return F.when(F.count(F.col(col)) == F.count(F.lit(1)), F.sum(col))


def line_totals(lines: DataFrame) -> DataFrame:
    """Totals of deduplicated lines per ``(source, part_no, cm, warehouse, ledger)``.

    ``qty`` sums every line; ``neg_qty`` sums ``-qty`` of negative lines (rejects sent back
    on receipts); ``reject_qty`` sums ``-qty`` of lines flagged exactly ``R`` (rejects
    returned on issues); ``lines`` counts distinct entries.
    """
    return lines.groupBy("source", "part_no", "cm", "warehouse", "ledger").agg(
        F.sum("qty").alias("qty"),
        F.sum(F.when(F.col("qty") < 0, -F.col("qty"))).alias("neg_qty"),
        F.sum(F.when(F.col("reject_flag") == "R", -F.col("qty"))).alias("reject_qty"),
        F.count(F.lit(1)).alias("lines"))


def mtd_line_totals(receipts: DataFrame | None, issues: DataFrame | None,
                    period: RunPeriod) -> DataFrame:
    """:func:`line_totals` over the month-to-date lines of a run."""
    return line_totals(L.mtd_lines(receipts, issues, period))


def opening_balance(part_opening: DataFrame, period: RunPeriod) -> DataFrame:
    """Opening rows of the run month, one per trimmed key.

    Rows merged by trimming sum ``opening_qty`` (NULL if any is NULL), sum
    ``opening_reject_qty`` ignoring NULLs and keep the smallest division. These rows decide
    which parts are reported.
    """
    ym = period.ym
    rows = (part_opening.where(F.col("ym").contains(ym))
            .where(trim_text("ym") == F.lit(ym)))
    return (normalize_keys(rows).groupBy("part_no", "cm").agg(
        F.min("division").alias("division"),
        _q(_sum_or_null_if_any_null("opening_qty")).alias("opening_qty"),
        _q(F.sum("opening_reject_qty")).alias("opening_reject_qty")))


def _line_measures() -> dict[str, Column]:
    """Per-line contributions, summed by every balance aggregation."""
    qty = F.col("qty")
    is_receipt = F.col("source") == L.RECEIPT
    is_issue = F.col("source") == L.ISSUE
    is_main = is_issue & (F.col("ledger") == L.MAIN)
    return {
        "received_qty": F.when(is_receipt, qty),
        "reject_out_qty": F.when(is_receipt & (qty < 0), -qty),
        "issued_qty": F.when(is_main, qty),
        "reject_in_qty": F.when(is_main & (F.col("reject_flag") == "R"), -qty),
        "store_issued_qty": F.when(is_issue, qty),
    }


PART_MEASURES = ["received_qty", "reject_out_qty", "issued_qty", "reject_in_qty"]
# Line columns the part totals read.
PART_LINE_COLUMNS = ["part_no", "cm", "qty", "reject_flag", "ledger"]


def part_totals(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per part, from deduplicated lines: receipts (net and rejects sent back) and main-ledger
    issues (net and rejects returned), every store included.

    ``extra`` adds further aggregates to the same pass; :func:`balance_rows` carries them on.
    """
    m = _line_measures()
    return lines.groupBy("part_no", "cm").agg(
        *[_q(F.coalesce(F.sum(m[c]), zero())).alias(c) for c in PART_MEASURES],
        *[agg.alias(name) for name, agg in (extra or {}).items()])


def store_totals(lines: DataFrame) -> DataFrame:
    """Per part and trimmed store code: the part measures plus issues of both ledgers.

    Rolling these up over stores gives the part totals, so one aggregation of the ledger
    serves both the part balance and the store balances.
    """
    m = _line_measures()
    return lines.groupBy("part_no", "cm", "warehouse").agg(
        *[F.sum(expr).alias(c) for c, expr in m.items()])


def balance_rows(opening: DataFrame, totals_by_part: DataFrame) -> DataFrame:
    """Openings left-joined to part totals; lines of parts without an opening are dropped."""
    j = opening.join(totals_by_part, ["part_no", "cm"], "left")
    received = F.coalesce(F.col("received_qty"), zero())
    issued = F.coalesce(F.col("issued_qty"), zero())
    extra = [c for c in totals_by_part.columns
             if c not in ("part_no", "cm") and c not in PART_MEASURES]
    return j.select(
        "part_no", "cm", "division", "opening_qty",
        _q(received).alias("received_qty"), _q(issued).alias("issued_qty"),
        _q(F.col("opening_qty") + received - issued).alias("balance_qty"),
        _q(F.coalesce(F.col("opening_reject_qty"), zero())).alias("opening_reject_qty"),
        _q(F.coalesce(F.col("reject_in_qty"), zero())).alias("reject_in_qty"),
        _q(F.coalesce(F.col("reject_out_qty"), zero())).alias("reject_out_qty"),
        *extra)


BALANCE_COLUMNS = ["part_no", "cm", "division", "opening_qty", "received_qty", "issued_qty",
                   "balance_qty"]


def _mtd(receipts: DataFrame | None, issues: DataFrame | None, period: RunPeriod,
         lines: DataFrame | None, columns: list[str] | None = None) -> DataFrame:
    if lines is not None:
        return lines
    return L.period_lines(receipts, issues, period.month_start, period.run_date, columns)


def part_balance(part_opening: DataFrame, receipts: DataFrame | None,
                 issues: DataFrame | None, period: RunPeriod, *,
                 lines: DataFrame | None = None) -> DataFrame:
    """Stock on hand per part on the run date.

    ``balance_qty = opening_qty + received_qty - issued_qty`` over month-to-date lines,
    main issue ledger only; NULL when the opening is NULL; negatives stay. ``lines`` may
    give the month-to-date lines directly (e.g. :func:`onhand.operators.ledger.movement_lines`
    over the movement table) instead of the raw extracts.
    """
    totals = part_totals(_mtd(receipts, issues, period, lines, PART_LINE_COLUMNS))
    return balance_rows(opening_balance(part_opening, period), totals).select(*BALANCE_COLUMNS)


def nonzero_balances(balance: DataFrame, include_zero: bool = False) -> DataFrame:
    """Balances worth publishing: non-NULL, and non-zero unless ``include_zero``.

    Negative balances stay.
    """
    kept = balance.where(F.col("balance_qty").isNotNull())
    return kept if include_zero else kept.where(F.col("balance_qty") != 0)


def reject_balance(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                   period: RunPeriod) -> DataFrame:
    """Rejected stock per part: opening rejects + rejects returned - rejects sent back."""
    lines = L.period_lines(receipts, issues, period.month_start, period.run_date,
                           PART_LINE_COLUMNS)
    rows = balance_rows(opening_balance(part_opening, period), part_totals(lines))
    return rows.select(
        "part_no", "cm", "opening_reject_qty", "reject_in_qty", "reject_out_qty",
        _q(F.col("opening_reject_qty") + F.col("reject_in_qty") - F.col("reject_out_qty"))
        .alias("reject_qty"))


def _store_rows(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("warehouse").isNotNull() & (F.col("warehouse") != ""))


def receipt_totals(receipts: DataFrame, period: RunPeriod, *,
                   totals: DataFrame | None = None) -> DataFrame:
    """Month-to-date receipts per part and store: net received, rejects sent back, lines."""
    if totals is None:
        totals = line_totals(L.mtd_lines(receipts, None, period))
    # Receipt rows of the line totals are already one per (part_no, cm, warehouse).
    r = _store_rows(totals.where(F.col("source") == L.RECEIPT))
    return r.select("part_no", "cm", "warehouse",
                    _q(F.coalesce(F.col("qty"), zero())).alias("received_qty"),
                    _q(F.coalesce(F.col("neg_qty"), zero())).alias("reject_out_qty"),
                    F.col("lines").cast("bigint").alias("lines"))


def issue_totals(issues: DataFrame, period: RunPeriod, *,
                 totals: DataFrame | None = None) -> DataFrame:
    """Month-to-date issues per part, store and ledger: net issued, rejects returned, lines."""
    if totals is None:
        totals = line_totals(L.mtd_lines(None, issues, period))
    # Issue rows of the line totals are already one per (part_no, cm, warehouse, ledger).
    i = _store_rows(totals.where(F.col("source") == L.ISSUE))
    return i.select("part_no", "cm", "warehouse", "ledger",
                    _q(F.coalesce(F.col("qty"), zero())).alias("issued_qty"),
                    _q(F.coalesce(F.col("reject_qty"), zero())).alias("reject_in_qty"),
                    F.col("lines").cast("bigint").alias("lines"))


def _month_stores(openings: DataFrame, period: RunPeriod) -> DataFrame:
    """Opening rows of the run month with a valid key and store, all trimmed."""
    ym = period.ym
    rows = (openings.where(F.col("ym").contains(ym))
            .where(trim_text("ym") == F.lit(ym)))
    rows = normalize_keys(rows).withColumn("warehouse", trim_text("warehouse"))
    return _store_rows(rows)


def store_opening(warehouse_opening: DataFrame, period: RunPeriod) -> DataFrame:
    """Store openings of the run month, one per trimmed ``(part_no, cm, warehouse)``."""
    rows = _month_stores(warehouse_opening, period)
    return rows.groupBy("part_no", "cm", "warehouse").agg(
        _q(_sum_or_null_if_any_null("opening_qty")).alias("opening_qty"))


def warehouse_balance(warehouse_opening: DataFrame, receipts: DataFrame | None,
                      issues: DataFrame | None, period: RunPeriod, *,
                      lines: DataFrame | None = None) -> DataFrame:
    """Stock per part and store on the run date, counting both issue ledgers.

    Movements at stores without an opening row are ignored.
    """
    totals = store_totals(_mtd(receipts, issues, period, lines))
    j = store_opening(warehouse_opening, period).join(
        totals, ["part_no", "cm", "warehouse"], "left")
    received = F.coalesce(F.col("received_qty"), zero())
    issued = F.coalesce(F.col("store_issued_qty"), zero())
    return j.select("part_no", "cm", "warehouse", "opening_qty",
                    _q(received).alias("received_qty"), _q(issued).alias("issued_qty"),
                    _q(F.col("opening_qty") + received - issued).alias("balance_qty"))


def reject_stock_by_store(reject_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                          period: RunPeriod) -> DataFrame:
    """Rejected stock per part and store: opening rejects + returned - sent back.

    A part and store has a row when it has opening rejects of the month or a reject line since
    month start. Only reject lines are deduplicated and shuffled.
    """
    keys = ["part_no", "cm", "warehouse"]
    lines = L.period_lines(receipts.where(F.col("qty") < 0),
                           issues.where((F.col("ledger") == L.MAIN) & (trim_text("reject_flag") == "R")),
                           period.month_start, period.run_date)
    opening = _month_stores(reject_opening, period).groupBy(*keys).agg(
        F.sum("opening_reject_qty").alias("opening_reject_qty"))
    rows = opening.join(store_totals(_store_rows(lines)), keys, "full")
    held, back, sent = (F.coalesce(F.col(c), zero())
                        for c in ("opening_reject_qty", "reject_in_qty", "reject_out_qty"))
    return rows.select(*keys, _q(held).alias("opening_reject_qty"), _q(back).alias("reject_in_qty"),
                       _q(sent).alias("reject_out_qty"), _q(held + back - sent).alias("reject_qty"))


def next_openings(part_opening: DataFrame, warehouse_opening: DataFrame, reject_opening: DataFrame,
                  receipts: DataFrame, issues: DataFrame, period: RunPeriod) -> dict[str, DataFrame]:
    """The openings of the month after ``period``, which ends its own month, by table name.

    Stock and rejects at the end of the month are carried over. Parts and stores that moved without
    an opening row count as if they had opened with 0. Quantities have the tables' own type.
    """
    lines = L.period_lines(receipts, issues, period.month_start, period.run_date)
    ym, part, store = F.lit(period.next_month.strftime("%Y%m")), ["part_no", "cm"], ["part_no", "cm", "warehouse"]
    counted = lines.where((F.col("source") == L.RECEIPT) | (F.col("ledger") == L.MAIN))

    def carried(opening: DataFrame, totals: DataFrame, keys: list[str], issued: str) -> DataFrame:
        known = opening.withColumn("known", F.lit(True)).join(totals, keys, "full")
        held = F.when(F.col("known"), F.col("opening_qty")).otherwise(zero())
        moved = F.coalesce("received_qty", zero()) - F.coalesce(issued, zero())
        return known.withColumn("opening_qty", (held + moved).cast(QTY))

    parts = carried(opening_balance(part_opening, period), part_totals(counted), part, "issued_qty")
    rejects = (F.coalesce("opening_reject_qty", zero()) + F.coalesce("reject_in_qty", zero())
               - F.coalesce("reject_out_qty", zero()))
    stores = carried(store_opening(warehouse_opening, period), store_totals(_store_rows(lines)), store,
                     "store_issued_qty")
    by_store = reject_stock_by_store(reject_opening, receipts, issues, period)
    return {
        "part_opening": parts.select(ym.alias("ym"), *part, "division", "opening_qty",
                                     rejects.cast(QTY).alias("opening_reject_qty")),
        "warehouse_opening": stores.select(ym.alias("ym"), *store, "opening_qty"),
        "warehouse_reject_opening": by_store.select(ym.alias("ym"), *store,
                                                    F.col("reject_qty").cast(QTY).alias("opening_reject_qty")),
    }


def store_column(code: str) -> str:
    return f"{code.lower()}_qty"


STORE_COLUMNS = [store_column(c) for c in STORE_CODES]


def warehouse_pivot(store_balance: DataFrame) -> DataFrame:
    """One row per part with its balance in each known store as a column.

    Nine conditional aggregates in one ``groupBy`` (one shuffle; ``pivot`` would add a job
    to find the values). Unknown store codes are ignored, so a part stocked only there shows
    nine NULLs.
    """
    return store_balance.groupBy("part_no", "cm").agg(*[
        F.max(F.when(F.col("warehouse") == code, F.col("balance_qty"))).alias(store_column(code))
        for code in STORE_CODES])


def all_issues(issues: DataFrame, period: RunPeriod) -> DataFrame:
    """Month-to-date issue lines of both ledgers, cleaned, one row per ledger line."""
    lines = L.mtd_lines(None, issues, period)
    return lines.select("entry_id", F.col("movement_date").alias("issue_date"), "part_no",
                        "cm", "warehouse", "qty", "reject_flag", "ledger")


def report_rows(part_opening: DataFrame, warehouse_opening: DataFrame,
                receipts: DataFrame | None, issues: DataFrame | None, period: RunPeriod, *,
                lines: DataFrame | None = None) -> DataFrame:
    """Part balances, reject measures and the nine store columns in one pass.

    The month-to-date lines are aggregated once per ``(part_no, cm, warehouse)``; that
    aggregate is full-outer-joined to the store openings on the same keys (both sides
    already hash-partitioned on them, so no extra shuffle) and rolled up once per part:
    the sums give the part totals, conditional maxima the store columns.
    """
    totals = store_totals(_mtd(receipts, issues, period, lines))
    stores = store_opening(warehouse_opening, period).withColumn("has_store", F.lit(True))
    j = totals.join(stores, ["part_no", "cm", "warehouse"], "full")
    store_balance = (F.col("opening_qty") + F.coalesce(F.col("received_qty"), zero())
                     - F.coalesce(F.col("store_issued_qty"), zero()))
    pivot = [F.max(F.when(F.col("has_store") & (F.col("warehouse") == code), _q(store_balance)))
             .alias(store_column(code)) for code in STORE_CODES]
    by_part = j.groupBy("part_no", "cm").agg(
        *[_q(F.coalesce(F.sum(c), zero())).alias(c) for c in PART_MEASURES],
        F.max(F.col("has_store")).alias("has_store"), *pivot)
    return balance_rows(opening_balance(part_opening, period), by_part)

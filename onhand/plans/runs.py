"""Named jobs over the extracts in one folder.

Each function takes ``(spark, base_dir)`` plus keyword parameters with the standard
defaults of :mod:`onhand.plans.params`, reads the tables it needs from
``<base_dir>/<table>.parquet`` and returns a lazy DataFrame (the snapshot and sync jobs
write their target first and return it read back).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod, parse_yyyymmdd
from onhand.functions.keys import trim_text
from onhand.operators import audit as A
from onhand.operators import catalog as C
from onhand.operators import checks as K
from onhand.operators import goods as G
from onhand.operators import history as H
from onhand.operators import layers
from onhand.operators import ledger as L
from onhand.operators import parts as P
from onhand.plans import jobs as J
from onhand.plans import params
from onhand.plans import reports as R
from onhand.plans.readiness import extract_readiness as extracts_state
from onhand.session import new_run_dir
from onhand.sources import schemas, sinks
from onhand.sources.tables import Tables, table_path
from onhand.streaming import ledger as S


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# ---------------------------------------------------------------- parts ledger and balances

def part_balance(spark: SparkSession, base_dir: str,
                 run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Stock on hand per part: month opening + MTD receipts - MTD main-ledger issues."""
    t = _t(spark, base_dir)
    return P.part_balance(t.part_opening, t.receipts, t.issues, RunPeriod.of(run_date))


def receipt_totals(spark: SparkSession, base_dir: str,
                   run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """MTD received quantity, rejects sent back and lines per part and store."""
    t = _t(spark, base_dir)
    return P.receipt_totals(t.receipts, RunPeriod.of(run_date))


def issue_totals(spark: SparkSession, base_dir: str,
                 run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """MTD issued quantity, rejects returned and lines per part, store and ledger."""
    t = _t(spark, base_dir)
    return P.issue_totals(t.issues, RunPeriod.of(run_date))


def reject_balance(spark: SparkSession, base_dir: str,
                   run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Rejected stock per part: opening rejects + returned - sent back."""
    t = _t(spark, base_dir)
    return P.reject_balance(t.part_opening, t.receipts, t.issues, RunPeriod.of(run_date))


def reject_stock_by_store(spark: SparkSession, base_dir: str,
                          run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Rejected stock per part and store, so quality can find where rejects sit."""
    t = _t(spark, base_dir)
    return P.reject_stock_by_store(t.warehouse_reject_opening, t.receipts, t.issues,
                                   RunPeriod.of(run_date))


def warehouse_balance(spark: SparkSession, base_dir: str,
                      run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Stock per part and store, counting both issue ledgers."""
    t = _t(spark, base_dir)
    return P.warehouse_balance(t.warehouse_opening, t.receipts, t.issues, RunPeriod.of(run_date))


def warehouse_pivot(spark: SparkSession, base_dir: str,
                    run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """One row per part with its balance in each of the nine known stores."""
    return P.warehouse_pivot(warehouse_balance(spark, base_dir, run_date))


def all_issues(spark: SparkSession, base_dir: str,
               run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """MTD issue lines of both ledgers, cleaned, one row per line."""
    t = _t(spark, base_dir)
    return P.all_issues(t.issues, RunPeriod.of(run_date))


# ---------------------------------------------------------------- catalog

def supplier_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier short name per division and supplier code."""
    return C.supplier_directory(_t(spark, base_dir).part_catalog)


def primary_supplier(spark: SparkSession, base_dir: str,
                     run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Main supplier of each reported part on the run date."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    keys = P.opening_balance(t.part_opening, period).select("part_no", "cm", "division")
    return C.primary_supplier(keys, t.part_catalog, period).select(
        "part_no", "cm", "division", "supplier_code", "supplier_name")


def unit_coverage_gaps(spark: SparkSession, base_dir: str,
                       run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Reported parts without exactly one valid unit of measure, with the reason."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    keys = P.opening_balance(t.part_opening, period).select("part_no", "cm")
    return C.unit_coverage_gaps(keys, t.part_catalog, period)


def supplier_share_gaps(spark: SparkSession, base_dir: str,
                        run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Parts whose valid purchase shares do not add up to 100 percent."""
    return C.supplier_share_gaps(_t(spark, base_dir).part_catalog, RunPeriod.of(run_date))


# ---------------------------------------------------------------- the morning report

def stock_position(spark: SparkSession, base_dir: str,
                   run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """The 30-column morning stock report."""
    t = _t(spark, base_dir)
    return R.stock_position(t.part_opening, t.warehouse_opening, t.receipts, t.issues,
                            t.part_master, t.part_catalog, RunPeriod.of(run_date))


# ---------------------------------------------------------------- finished goods

def active_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active product models with their factory code, ordered by model."""
    return G.active_models(_t(spark, base_dir).models)


def monthly_stock(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                  company: str = params.COMPANY,
                  sites: Sequence[str] = params.SITES) -> DataFrame:
    """Month finished-goods stock totals per model over the chosen company and sites."""
    return G.monthly_stock(_t(spark, base_dir).stock_balance, RunPeriod.of(run_date), company,
                           sites)


def assortment_movements(spark: SparkSession, base_dir: str,
                         run_date: dt.date = params.RUN_DATE,
                         company: str = params.COMPANY) -> DataFrame:
    """Finished goods moved per day, direction, model and pallet type in the run month."""
    return G.assortment_movements(_t(spark, base_dir).assortments, RunPeriod.of(run_date),
                                  company)


def shipments(spark: SparkSession, base_dir: str,
              run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Picked quantity per delivery, first load day in the run month and model."""
    return G.shipments(_t(spark, base_dir).deliveries, RunPeriod.of(run_date))


def export_sales(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                 company: str = params.COMPANY) -> DataFrame:
    """Confirmed export sales per invoice, header update day and model."""
    return G.export_sales(_t(spark, base_dir).deliveries, RunPeriod.of(run_date), company)


def domestic_sales(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                   company: str = params.COMPANY) -> DataFrame:
    """Confirmed, interfaced deliveries per delivery day, model and pallet type."""
    return G.domestic_sales(_t(spark, base_dir).deliveries, RunPeriod.of(run_date), company)


def site_transfers(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                   home_site: str = params.HOME_SITE) -> DataFrame:
    """Received transfer lines into or out of the home site, ordered by receipt time."""
    return G.site_transfers(_t(spark, base_dir).transfers, RunPeriod.of(run_date), home_site)


def model_movement_totals(spark: SparkSession, base_dir: str,
                          run_date: dt.date = params.RUN_DATE,
                          company: str = params.COMPANY) -> DataFrame:
    """Per model: moved in, moved out, shipped and sold domestically, month to date."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    return G.model_movement_totals(G.assortment_movements(t.assortments, period, company),
                                   G.shipments(t.deliveries, period),
                                   G.domestic_sales(t.deliveries, period, company), period)


def model_inventory(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                    company: str = params.COMPANY,
                    sites: Sequence[str] = params.SITES) -> DataFrame:
    """Finished-goods stock on hand per active model on the run date."""
    t = _t(spark, base_dir)
    return G.model_inventory(t.models, t.stock_balance, t.assortments, t.deliveries,
                             RunPeriod.of(run_date), company, sites)


def model_stock_by_day(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                       company: str = params.COMPANY,
                       sites: Sequence[str] = params.SITES) -> DataFrame:
    """Finished-goods stock of each active model at the end of every day of the month."""
    t = _t(spark, base_dir)
    return G.model_stock_by_day(t.models, t.stock_balance, t.assortments, t.deliveries,
                                RunPeriod.of(run_date), company, sites)


def available_to_promise(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                         company: str = params.COMPANY,
                         sites: Sequence[str] = params.SITES) -> DataFrame:
    """How many of each active model sales can still promise."""
    deliveries = _t(spark, base_dir).deliveries
    return G.available_to_promise(model_inventory(spark, base_dir, run_date, company, sites),
                                  G.reserved_quantities(deliveries, RunPeriod.of(run_date)))


def order_fill_plan(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                    company: str = params.COMPANY, sites: Sequence[str] = params.SITES) -> DataFrame:
    """Which open orders the finished stock on hand can fill, served by delivery date."""
    return G.order_fill_plan(model_inventory(spark, base_dir, run_date, company, sites),
                             _t(spark, base_dir).deliveries, RunPeriod.of(run_date))


def loads_without_lines(spark: SparkSession, base_dir: str,
                        run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Deliveries loaded in the run month that carry no item lines."""
    return G.loads_without_lines(_t(spark, base_dir).deliveries, RunPeriod.of(run_date))


def transfer_flow_by_site(spark: SparkSession, base_dir: str,
                          run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Received transfer quantity into and out of every site per model."""
    return G.transfer_flow_by_site(_t(spark, base_dir).transfers, RunPeriod.of(run_date))


def delivery_pick_shortfall(spark: SparkSession, base_dir: str,
                            run_date: dt.date = params.RUN_DATE,
                            company: str = params.COMPANY) -> DataFrame:
    """Delivery items of the run month picked short of the ordered quantity."""
    return G.delivery_pick_shortfall(_t(spark, base_dir).deliveries, RunPeriod.of(run_date),
                                     company)


def open_pallets(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                 company: str = params.COMPANY) -> DataFrame:
    """Pallets whose latest movement up to the run date is into stock."""
    return G.open_pallets(_t(spark, base_dir).assortments, RunPeriod.of(run_date), company)


# ---------------------------------------------------------------- ledger quality

def kept_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts and issues as typed lines that pass every check (lazy, nothing written)."""
    t = _t(spark, base_dir)
    return L.ledger_intake(t.receipts, t.issues)


def ledger_intake(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load receipts and issues into the typed movement table and the quarantine table.

    Returns the movement table as written (one row per distinct passing line).
    """
    t = _t(spark, base_dir)
    root = target or new_run_dir(spark, "ledger_intake")
    J.ledger_intake(t.receipts, t.issues, f"{root}/movements", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/movements").select(*schemas.MOVEMENTS.fieldNames())


def ledger_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines that cannot be used, with the first failing reason."""
    t = _t(spark, base_dir)
    return L.ledger_validation(t.receipts, t.issues)


def ledger_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines extracted more than once, with their copy counts."""
    t = _t(spark, base_dir)
    return L.ledger_duplicates(t.receipts, t.issues)


def late_ledger_entries(spark: SparkSession, base_dir: str,
                        min_delay_days: int = params.MIN_DELAY_DAYS) -> DataFrame:
    """Ledger lines booked at least ``min_delay_days`` after their movement date."""
    return L.late_ledger_entries(kept_lines(spark, base_dir), min_delay_days)


def monthly_movement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received and issued quantity per part and calendar month over the whole ledger."""
    return H.monthly_movement_summary(kept_lines(spark, base_dir))


def store_daily_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received and issued quantity and line counts per store and day."""
    return H.store_daily_movements(kept_lines(spark, base_dir))


def approx_active_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct parts moved per store and day."""
    t = _t(spark, base_dir)
    lines = L.raw_lines(t.receipts, t.issues).where(L.failure_reason().isNull())
    kept = lines.select(trim_text("warehouse").alias("warehouse"),
                        parse_yyyymmdd("date_text").alias("movement_date"),
                        trim_text("part_no").alias("part_no"), trim_text("cm").alias("cm"))
    return K.approx_active_parts(kept)


def approx_frequent_parts(spark: SparkSession, base_dir: str,
                          threshold: float = params.HOT_KEY_THRESHOLD) -> DataFrame:
    """Parts carrying at least ``threshold`` of all kept issue lines (hot keys)."""
    issues = kept_lines(spark, base_dir).where(F.col("source") == L.ISSUE)
    return K.frequent_parts(issues, threshold)


def abc_classes(spark: SparkSession, base_dir: str, a_share: float = params.A_SHARE,
                b_share: float = params.B_SHARE) -> DataFrame:
    """Parts ranked by picks over the whole ledger and split into classes A, B and C."""
    issues = _t(spark, base_dir).issues
    return K.abc_classes(L.ledger_intake(issues=issues), a_share, b_share)


def clean_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw date text of the parts extracts, parsed and flagged."""
    t = _t(spark, base_dir)
    return K.clean_columns(t.receipts, t.issues, t.part_master)


def dimension_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension and opening keys that repeat after trimming."""
    t = _t(spark, base_dir)
    return K.dimension_key_conflicts({name: t.get(name) for name in K.DIMENSION_KEYS})


def padded_codes(spark: SparkSession, base_dir: str, width: int = params.CODE_WIDTH) -> DataFrame:
    """Number-like codes brought to one width, so that codes keyed without zeros match."""
    t = _t(spark, base_dir)
    return K.padded_codes({"deliveries.invoice_no": t.deliveries, "deliveries.order_no": t.deliveries,
                           "part_master.disposal_code": t.part_master}, width)


def unusual_quantities(spark: SparkSession, base_dir: str,
                       factor: float = params.UNUSUAL_FACTOR) -> DataFrame:
    """Ledger lines far above the part's usual quantity, to catch keying errors."""
    return A.unusual_quantities(kept_lines(spark, base_dir), factor)


def extract_readiness(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                      sources: dict[str, dict] | None = None) -> DataFrame:
    """Whether every extract has arrived and holds data for the run, and up to which day.

    ``sources`` gives single tables their own place; the others are read from ``base_dir``.
    """
    places = {name: {"path": table_path(base_dir, name)} for name in schemas.INPUTS}
    return extracts_state(spark, places | (sources or {}), RunPeriod.of(run_date))


# ---------------------------------------------------------------- balances over time

def stock_card(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Opening and movements of each reported part since month start, with the running balance."""
    t = _t(spark, base_dir)
    return A.stock_card(t.part_opening, t.receipts, t.issues, RunPeriod.of(run_date))


def stock_ageing(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """How long the stock on hand of each part has been lying, first in first out."""
    return layers.stock_ageing(part_balance(spark, base_dir, run_date), _t(spark, base_dir).receipts,
                               RunPeriod.of(run_date))


def stockout_periods(spark: SparkSession, base_dir: str,
                     from_date: dt.date = params.AUDIT_FROM,
                     to_date: dt.date = params.AUDIT_TO) -> DataFrame:
    """When each part was out of stock, from which day to which."""
    t = _t(spark, base_dir)
    return H.stockout_periods(t.part_opening, t.receipts, t.issues, from_date, to_date)


def late_stock_corrections(spark: SparkSession, base_dir: str,
                           from_date: dt.date = params.AUDIT_FROM,
                           to_date: dt.date = params.AUDIT_TO) -> DataFrame:
    """Daily part stocks that late bookings have changed since, and by how much."""
    t = _t(spark, base_dir)
    return A.late_stock_corrections(t.part_opening, t.receipts, t.issues, from_date, to_date)


def stock_by_day(spark: SparkSession, base_dir: str,
                 run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Balance of each part at the end of every day from month start to the run date."""
    t = _t(spark, base_dir)
    return H.stock_by_day(t.part_opening, t.receipts, t.issues, RunPeriod.of(run_date))


def day_over_day_change(spark: SparkSession, base_dir: str,
                        run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Parts whose balance differs between the day before and the run date."""
    t = _t(spark, base_dir)
    return H.day_over_day_change(t.part_opening, t.receipts, t.issues, RunPeriod.of(run_date))


def opening_reconciliation(spark: SparkSession, base_dir: str, ym: str = params.RECONCILE_YM,
                           booked_before: dt.datetime | None = None) -> DataFrame:
    """Stated month openings against the previous month rolled forward."""
    t = _t(spark, base_dir)
    return H.opening_reconciliation(t.part_opening, t.receipts, t.issues, ym, booked_before)


def rollforward_openings(spark: SparkSession, base_dir: str,
                         base_ym: str = params.ROLLFORWARD_BASE_YM,
                         months: int = params.ROLLFORWARD_MONTHS) -> DataFrame:
    """Month openings derived forward from a base month."""
    t = _t(spark, base_dir)
    return H.rollforward_openings(t.part_opening, t.receipts, t.issues, base_ym, months)


def month_end_closing(spark: SparkSession, base_dir: str,
                      ym: str = params.CLOSING_YM) -> DataFrame:
    """Closing stock per part for a whole month."""
    t = _t(spark, base_dir)
    return H.month_end_closing(t.part_opening, t.receipts, t.issues, ym)


def demand_forecast(spark: SparkSession, base_dir: str,
                    run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Forecast of next month's main-ledger issued quantity per part."""
    return H.demand_forecast(kept_lines(spark, base_dir), RunPeriod.of(run_date))


# ---------------------------------------------------------------- exception lists

def negative_stock_parts(spark: SparkSession, base_dir: str,
                         run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Parts whose computed stock is below zero."""
    return K.negative_stock_parts(part_balance(spark, base_dir, run_date))


def warehouse_total_mismatch(spark: SparkSession, base_dir: str,
                             run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Parts whose nine store balances do not add up to the part balance."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    rows = P.report_rows(t.part_opening, t.warehouse_opening, t.receipts, t.issues, period)
    return K.warehouse_total_mismatch(rows)


def orphan_movements(spark: SparkSession, base_dir: str,
                     run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """MTD movement of parts with no opening row this month."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    return K.orphan_movements(P.opening_balance(t.part_opening, period),
                              P.mtd_line_totals(t.receipts, t.issues, period))


def obsolete_stock(spark: SparkSession, base_dir: str,
                   run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Parts still holding stock although marked obsolete, dead or stopped."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    rows = P.balance_rows(P.opening_balance(t.part_opening, period),
                          P.part_totals(L.mtd_lines(t.receipts, t.issues, period)))
    return K.obsolete_stock(rows, t.part_master, period)


def slow_moving_parts(spark: SparkSession, base_dir: str,
                      run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Stocked parts without an issue since the month started."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    bal = P.part_balance(t.part_opening, t.receipts, t.issues, period)
    return K.slow_moving_parts(bal, t.issues, period)


def top_issued_parts(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                     k: int = params.TOP_K) -> DataFrame:
    """The ``k`` parts with the largest MTD issued quantity in each store."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    return K.top_issued_parts(P.line_totals(L.mtd_lines(None, t.issues, period)), k)


def supplier_stock_summary(spark: SparkSession, base_dir: str,
                           run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Stock on hand totalled per primary supplier."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    bal = P.part_balance(t.part_opening, t.receipts, t.issues, period)
    sup = C.primary_supplier(bal.select("part_no", "cm", "division"), t.part_catalog, period)
    return K.supplier_stock_summary(bal, sup)


def part_location_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage locations of each part, one row per filled slot."""
    return K.part_location_list(_t(spark, base_dir).part_master)


def current_stock_orphans(spark: SparkSession, base_dir: str,
                          run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Current-stock rows whose part has no opening in the run month."""
    t = _t(spark, base_dir)
    return K.current_stock_orphans(t.part_stock_current,
                                   P.opening_balance(t.part_opening, RunPeriod.of(run_date)))


def cycle_count_sample(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                       n: int = params.SAMPLE_SIZE, seed: int = params.SAMPLE_SEED) -> DataFrame:
    """A reproducible random sample of stocked parts per store."""
    return K.cycle_count_sample(warehouse_balance(spark, base_dir, run_date), n, seed)


# ---------------------------------------------------------------- jobs that write targets

def _sync_inputs(spark: SparkSession, base_dir: str, run_date: dt.date, include_zero: bool):
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    source = J.sync_source(t.part_opening, t.receipts, t.issues, period, include_zero)
    return t, period, source


def morning_part_snapshot(spark: SparkSession, base_dir: str,
                          run_date: dt.date = params.RUN_DATE,
                          run_ts: dt.datetime | None = None,
                          target: str | None = None) -> DataFrame:
    """Write today's part snapshot into ``part_stock_daily`` and return the day's rows."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    target = target or f"{new_run_dir(spark, 'morning')}/part_stock_daily"
    J.morning_part_snapshot(t.part_opening, t.receipts, t.issues, t.part_catalog, target,
                            period, run_ts or params.run_ts_for(run_date))
    return sinks.read_days(spark, target, schemas.PART_STOCK_DAILY, "snapshot_date",
                           period.run_date)


def snapshot_backfill(spark: SparkSession, base_dir: str,
                      from_date: dt.date = params.BACKFILL_FROM,
                      to_date: dt.date = params.BACKFILL_TO,
                      target: str | None = None) -> DataFrame:
    """Rebuild the daily part snapshots of a date range and return the range's rows."""
    t = _t(spark, base_dir)
    target = target or f"{new_run_dir(spark, 'backfill')}/part_stock_daily"
    J.snapshot_backfill(t.part_opening, t.receipts, t.issues, t.part_catalog, target,
                        from_date, to_date)
    return sinks.read_days(spark, target, schemas.PART_STOCK_DAILY, "snapshot_date",
                           from_date, to_date)


def part_stock_sync(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                    run_ts: dt.datetime | None = None, include_zero: bool = False,
                    target_root: str | None = None) -> DataFrame:
    """Upsert non-zero balances into a new version of the current-stock table; return it."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    root = target_root or f"{new_run_dir(spark, 'realtime')}/part_stock_current"
    result = J.part_stock_sync(t.part_opening, t.receipts, t.issues, t.part_stock_current, root,
                               period, run_ts or params.run_ts_for(run_date), include_zero)
    return spark.read.schema(schemas.PART_STOCK_SYNCED).parquet(result.target)


def month_close(spark: SparkSession, base_dir: str, ym: str = params.RECONCILE_YM,
                target_root: str | None = None) -> DataFrame:
    """Close a month by writing the next month's openings; return them, from all three tables.

    The tables are laid out under ``target_root`` as the jobs read them.
    """
    t = _t(spark, base_dir)
    root = target_root or new_run_dir(spark, "month_close")
    tables = ["part_opening", "warehouse_opening", "warehouse_reject_opening"]
    targets = {name: table_path(root, name) for name in tables}
    month = J.month_close(*map(t.get, tables), t.receipts, t.issues, targets, ym).target
    written, out = _t(spark, root), None
    texts, numbers = ["ym", "part_no", "cm", "warehouse", "division"], ["opening_qty", "opening_reject_qty"]
    for name in tables:
        rows = written.get(name).where(F.col("ym") == month)
        value = lambda c, kind: (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
        rows = rows.select(F.lit(name).alias("table_name"), *[value(c, "string") for c in texts],
                           *[value(c, schemas.SUM_QTY) for c in numbers])
        out = rows if out is None else out.unionByName(rows)
    return out


def part_stock_history(spark: SparkSession, base_dir: str, from_date: dt.date = params.HISTORY_FROM,
                       to_date: dt.date = params.RUN_DATE,
                       target_root: str | None = None) -> DataFrame:
    """Sync the current-stock table for every day of a range; return all its versions."""
    t = _t(spark, base_dir)
    root = target_root or f"{new_run_dir(spark, 'stock_history')}/part_stock_current"
    return J.part_stock_history(t.part_opening, t.receipts, t.issues, t.part_stock_current, root,
                                from_date, to_date)


def part_stock_sync_actions(spark: SparkSession, base_dir: str,
                            run_date: dt.date = params.RUN_DATE,
                            run_ts: dt.datetime | None = None,
                            include_zero: bool = False) -> DataFrame:
    """For each current-stock key, what the sync does, with stock before and after."""
    t, period, source = _sync_inputs(spark, base_dir, run_date, include_zero)
    merged = J.sync_plan(t.part_stock_current, source, run_ts or params.run_ts_for(run_date))
    return J.sync_actions(merged)


def stale_current_stock(spark: SparkSession, base_dir: str,
                        run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Current-stock rows the sync leaves stale although the balance is zero or unknown."""
    t = _t(spark, base_dir)
    bal = P.part_balance(t.part_opening, t.receipts, t.issues, RunPeriod.of(run_date))
    return J.stale_current_stock(t.part_stock_current, bal)


def model_snapshot(spark: SparkSession, base_dir: str, run_date: dt.date = params.RUN_DATE,
                   run_ts: dt.datetime | None = None, company: str = params.COMPANY,
                   sites: Sequence[str] = params.SITES, target: str | None = None) -> DataFrame:
    """Write today's finished-goods snapshot into ``model_stock_daily``; return the day's rows."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    target = target or f"{new_run_dir(spark, 'goods')}/model_stock_daily"
    J.model_snapshot(t.models, t.stock_balance, t.assortments, t.deliveries, target, period,
                     run_ts or params.run_ts_for(run_date), company, sites)
    return sinks.read_days(spark, target, schemas.MODEL_STOCK_DAILY, "snapshot_date",
                           period.run_date)


def run_configured_job(spark: SparkSession, base_dir: str, realtime: bool = False,
                       morning: bool = True, goods: bool = False,
                       run_date: dt.date = params.RUN_DATE,
                       run_ts: dt.datetime | None = None,
                       targets: dict[str, str] | None = None) -> DataFrame:
    """Run the first enabled job of realtime sync, morning snapshot and goods snapshot.

    The standard configuration enables the morning snapshot. Returns one row per job with
    whether it ran and how many rows it wrote.
    """
    return J.run_configured(spark, _t(spark, base_dir),
                            {"realtime": realtime, "morning": morning, "goods": goods},
                            RunPeriod.of(run_date), run_ts or params.run_ts_for(run_date),
                            targets or {})


# ---------------------------------------------------------------- streaming jobs
# Each runs its stream over the files present (trigger availableNow) into a fresh folder
# under the shared folder, waits for it and returns the result table read back.

def _run_stream(query) -> None:
    query.awaitTermination()


def ledger_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream receipts and issues into the movement table exactly once; return the table."""
    paths = S.StreamPaths(new_run_dir(spark, "ledger_stream"))
    _run_stream(S.start_ledger_ingest(spark, table_path(base_dir, "receipts"),
                                      table_path(base_dir, "issues"), paths,
                                      available_now=True))
    return S.read_movements(spark, paths)


def late_line_alerts_stream(spark: SparkSession, base_dir: str,
                            min_delay_days: int = params.MIN_DELAY_DAYS) -> DataFrame:
    """Stream the ledger and alert once per late-booked line; return the alerts."""
    paths = S.StreamPaths(new_run_dir(spark, "late_alerts"))
    _run_stream(S.start_late_line_alerts(spark, table_path(base_dir, "receipts"),
                                         table_path(base_dir, "issues"), paths, min_delay_days,
                                         available_now=True))
    return S.read_alerts(spark, paths)


def streaming_part_balance(spark: SparkSession, base_dir: str,
                           run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Stream the ledger into month-to-date totals; return the current part balances."""
    period = RunPeriod.of(run_date)
    paths = S.StreamPaths(new_run_dir(spark, "part_balance_stream"))
    _run_stream(S.start_part_balance(spark, table_path(base_dir, "receipts"),
                                     table_path(base_dir, "issues"), paths, period,
                                     available_now=True))
    return S.read_part_balance(spark, _t(spark, base_dir).part_opening, paths, period)


def streaming_part_stock_sync(spark: SparkSession, base_dir: str,
                              run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Stream the ledger and upsert changed parts after every batch; return the table."""
    t = _t(spark, base_dir)
    period = RunPeriod.of(run_date)
    paths = S.StreamPaths(new_run_dir(spark, "stock_sync_stream"))
    _run_stream(S.start_part_stock_sync(spark, t.part_opening, t.part_stock_current,
                                        table_path(base_dir, "receipts"),
                                        table_path(base_dir, "issues"), paths, period,
                                        available_now=True))
    return S.read_current_stock(spark, paths, t.part_stock_current)


def streaming_model_movements(spark: SparkSession, base_dir: str,
                              run_date: dt.date = params.RUN_DATE,
                              company: str = params.COMPANY) -> DataFrame:
    """Stream assortments into the month's movement totals; return the totals."""
    paths = S.StreamPaths(new_run_dir(spark, "model_movements_stream"))
    _run_stream(S.start_model_movements(spark, table_path(base_dir, "assortments"), paths,
                                        RunPeriod.of(run_date), company, available_now=True))
    return S.read_model_movements(spark, paths)


# ---------------------------------------------------------------- further stock reports

def store_stock_by_day(spark: SparkSession, base_dir: str,
                       run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Stock of each part in each store at the end of every day of the month to date."""
    t = _t(spark, base_dir)
    return H.store_stock_by_day(t.warehouse_opening, t.receipts, t.issues,
                                RunPeriod.of(run_date))


def part_turnover(spark: SparkSession, base_dir: str,
                  run_date: dt.date = params.RUN_DATE) -> DataFrame:
    """Month-to-date turnover and days of cover per reported part."""
    t = _t(spark, base_dir)
    return H.part_turnover(t.part_opening, t.receipts, t.issues, RunPeriod.of(run_date))

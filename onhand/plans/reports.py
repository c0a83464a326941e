"""The morning stock report and the part-level reports built on the same balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.functions.keys import normalize_keys
from onhand.functions.status import part_status
from onhand.operators import catalog as C
from onhand.operators import parts as P

LOCATIONS = [f"location_{i}" for i in range(1, 9)]

STOCK_POSITION_COLUMNS = (
    ["run_date", "part_no", "cm", "part_status", "opening_qty", "received_qty", "issued_qty",
     "balance_qty", "reject_qty"] + P.STORE_COLUMNS
    + ["unit", "description", "supplier_code", "supplier_name"] + LOCATIONS)


def master_by_key(part_master: DataFrame) -> DataFrame:
    """Store master keyed by trimmed ``(part_no, cm)``."""
    return normalize_keys(part_master)


def part_attributes(rows: DataFrame, part_master: DataFrame, part_catalog: DataFrame,
                    period: RunPeriod) -> DataFrame:
    """Adds status and the eight locations by ``(part_no, cm)``, and the description, unit
    and main supplier code by ``part_no`` alone.

    A part with several distinct qualifying units repeats once per unit.
    """
    master = master_by_key(part_master).select("part_no", "cm", "disposal_code", "stop_date",
                                               *LOCATIONS)
    cat = C.catalog_by_part(part_catalog, "description", "units", "suppliers")
    j = rows.join(master, ["part_no", "cm"], "left").join(cat, "part_no", "left")
    return j.select(
        "*",
        part_status("disposal_code", "stop_date", period).alias("part_status"),
        C.best_supplier_code(F.col("suppliers"), F.col("division"), period).alias("supplier_code"),
        F.explode_outer(C.qualifying_units(F.col("units"), period)).alias("unit")
    ).drop("disposal_code", "stop_date", "units", "suppliers")


def stock_position(part_opening: DataFrame, warehouse_opening: DataFrame,
                   receipts: DataFrame | None, issues: DataFrame | None, part_master: DataFrame,
                   part_catalog: DataFrame, period: RunPeriod, *,
                   lines: DataFrame | None = None) -> DataFrame:
    """The 30-column morning stock report, one row per reported part and qualifying unit.

    The ledger is deduplicated and aggregated once per part and store; part totals, rejects
    and store columns all roll up from that one aggregate (see ``report_rows``). ``lines``
    may give the month-to-date lines from the movement table instead of the raw extracts.
    """
    rows = P.report_rows(part_opening, warehouse_opening, receipts, issues, period, lines=lines)
    rows = rows.withColumn("reject_qty", P._q(F.col("opening_reject_qty") + F.col("reject_in_qty")
                                              - F.col("reject_out_qty")))
    j = part_attributes(rows, part_master, part_catalog, period)
    j = j.join(C.supplier_directory(part_catalog), ["division", "supplier_code"], "left")
    return j.select(F.lit(period.run_date).alias("run_date"),
                    *[c for c in STOCK_POSITION_COLUMNS if c != "run_date"])

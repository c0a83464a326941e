"""Physical plans: no Python UDFs, no cartesian products, filters pushed to the scans, and
the morning report and the single-balance checks read each ledger once."""

from __future__ import annotations

import pytest

from onhand.plans import runs

# Jobs that only build a plan (the writing and streaming jobs run when called).
LAZY_JOBS = [
    "part_balance", "receipt_totals", "issue_totals", "reject_balance", "warehouse_balance",
    "warehouse_pivot", "all_issues", "supplier_directory", "primary_supplier",
    "unit_coverage_gaps", "supplier_share_gaps", "stock_position", "active_models",
    "monthly_stock", "assortment_movements", "shipments", "export_sales", "domestic_sales",
    "site_transfers", "model_movement_totals", "model_inventory", "model_stock_by_day",
    "loads_without_lines", "transfer_flow_by_site", "delivery_pick_shortfall", "open_pallets",
    "kept_lines", "ledger_validation", "ledger_duplicates", "late_ledger_entries",
    "monthly_movement_summary", "store_daily_movements", "approx_active_parts",
    "approx_frequent_parts", "clean_columns", "dimension_key_conflicts", "stock_by_day",
    "day_over_day_change", "opening_reconciliation", "rollforward_openings",
    "month_end_closing", "demand_forecast", "negative_stock_parts", "warehouse_total_mismatch",
    "orphan_movements", "obsolete_stock", "slow_moving_parts", "top_issued_parts",
    "supplier_stock_summary", "part_location_list", "current_stock_orphans",
    "cycle_count_sample", "part_stock_sync_actions", "stale_current_stock", "stock_ageing",
    "stock_card", "late_stock_corrections", "unusual_quantities", "padded_codes",
    "available_to_promise",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_cartesian(name, spark, sf0001):
    plan = _plan(getattr(runs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} uses {bad}"


def test_mtd_date_range_reaches_the_scan(spark, sf0001):
    plan = _plan(runs.part_balance(spark, sf0001))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(receipt_date,20260301)" in plan
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(issue_date,20260301)" in plan


def test_report_reads_each_ledger_once(spark, sf0001):
    df = runs.stock_position(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("issues.parquet") == 1
    assert text.count("receipts.parquet") == 1


@pytest.mark.parametrize("name", ["day_over_day_change", "stale_current_stock"])
def test_single_balance_jobs_read_each_ledger_once(name, spark, sf0001):
    text = _plan(getattr(runs, name)(spark, sf0001))
    assert text.count("issues.parquet") == 1
    assert text.count("receipts.parquet") == 1


def test_frequent_parts_shares_read_the_checkpointed_counts(spark, sf0001):
    # The counts were computed, with one read of the issues, when the plan was built.
    text = _plan(runs.approx_frequent_parts(spark, sf0001))
    assert text.count("issues.parquet") == 0


def test_only_orders_loaded_in_the_month_are_unfolded(spark, sf0001):
    # The join with the month's orders comes before (in the plan: below) the explode, and these
    # orders are found without reading any items.
    plan = runs.shipments(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Join Inner")
    physical = _plan(runs.shipments(spark, sf0001))
    assert "ReadSchema: struct<invoice_no:string,order_no:string,loads:array<timestamp_ntz>>" in physical
    # Domestic sales are not part of the inventory formula and must not add another read.
    assert _plan(runs.model_inventory(spark, sf0001)).count("deliveries.parquet") == 2


def test_scans_read_only_the_needed_columns(spark, sf0001):
    plan = _plan(runs.part_balance(spark, sf0001))
    assert "ReadSchema: struct<entry_id:bigint,receipt_date:string,part_no:string,cm:string," \
           "qty:decimal(18,4)>" in plan


def test_daily_balances_unfold_days_last(spark, sf0001):
    # Only openings and changes are sorted; a row per day comes after (in the plan: above) the sums.
    plan = runs.stock_by_day(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Window") and "Join" not in plan

"""Operators without reference SQL, checked against brute-force versions or their properties."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.operators import checks as K
from onhand.operators import history as H
from onhand.operators import ledger as L
from onhand.operators import parts as P
from onhand.plans import jobs as J
from onhand.plans import runs
from onhand.sources.tables import Tables
from tests.builders import D, frame, issue, receipt


def test_top_per_group_with_one_hot_group(spark):
    # One store holds most of the rows; ranking must still be exact, ties by key.
    rows = [("HOT", f"P{i:04d}", "A", Decimal(i % 37)) for i in range(3000)]
    rows += [("S1", "Q1", "A", Decimal(5)), ("S1", "Q2", "", Decimal(5)),
             ("S1", "Q0", "A", Decimal(1))]
    df = spark.createDataFrame(rows, "warehouse string, part_no string, cm string, "
                                     "issued_qty decimal(28,4)")
    got = K.top_per_group(df, "warehouse", [F.col("issued_qty").desc(), F.col("part_no"),
                                           F.col("cm")], 5).collect()
    by = defaultdict(list)
    for w, p, c, q in rows:
        by[w].append((-q, p, c))
    expected = {(w, r + 1, p) for w, v in by.items() for r, (_, p, _c) in enumerate(sorted(v)[:5])}
    assert {(r.warehouse, r.rank, r.part_no) for r in got} == expected


def test_cycle_count_sample_is_reproducible_and_sized(spark, sf001):
    wb = runs.warehouse_balance(spark, sf001)
    a = {tuple(r) for r in K.cycle_count_sample(wb, 5, seed=1).collect()}
    b = {tuple(r) for r in K.cycle_count_sample(wb, 5, seed=1).collect()}
    c = {tuple(r) for r in K.cycle_count_sample(wb, 5, seed=2).collect()}
    assert a == b and a != c
    candidates = Counter(r.warehouse for r in wb.where("balance_qty > 0").collect())
    per_store = Counter(w for w, *_ in a)
    assert per_store == {w: min(5, n) for w, n in candidates.items()}
    stocked = {(r.warehouse, r.part_no, r.cm) for r in wb.where("balance_qty > 0").collect()}
    assert {(w, p, cm) for w, p, cm, _ in a} <= stocked


def test_approx_active_parts_within_five_percent(spark, sf001):
    got = {(r.warehouse, r.movement_date): r.active_parts
           for r in runs.approx_active_parts(spark, sf001).collect()}
    exact = {(r.warehouse, r.movement_date): r.n for r in runs.kept_lines(spark, sf001)
             .groupBy("warehouse", "movement_date")
             .agg(F.countDistinct("part_no", "cm").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_frequent_parts_finds_the_hot_part(spark, sf001):
    shares = {(r.part_no, r.cm): r.line_share
              for r in runs.approx_frequent_parts(spark, sf001, threshold=0.01).collect()}
    issues = runs.kept_lines(spark, sf001).where("source = 'issue'")
    counts = Counter((r.part_no, r.cm) for r in issues.select("part_no", "cm").collect())
    total = sum(counts.values())
    must = {k for k, n in counts.items() if n / total >= 0.01}
    never = {k for k, n in counts.items() if n / total < 0.005}
    assert must <= set(shares) and not (set(shares) & never)
    assert all(abs(shares[k] - counts[k] / total) <= 0.05 * counts[k] / total for k in shares)


def test_daily_balances_equal_the_balance_run_day_by_day(spark, sf0001):
    t = Tables(spark, sf0001)
    first, last = dt.date(2026, 2, 26), dt.date(2026, 3, 3)
    daily = H.daily_balances(t.part_opening, t.receipts, t.issues, first, last)
    got = {(r.stock_date, r.part_no, r.cm): r.balance_qty for r in daily.collect()}
    expected = {}
    d = first
    while d <= last:
        for r in P.part_balance(t.part_opening, t.receipts, t.issues, RunPeriod.of(d)).collect():
            expected[(d, r.part_no, r.cm)] = r.balance_qty
        d += dt.timedelta(days=1)
    assert got == expected


def test_backfill_equals_the_morning_job_per_day(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    first, last = dt.date(2026, 2, 27), dt.date(2026, 3, 2)
    J.snapshot_backfill(t.part_opening, t.receipts, t.issues, t.part_catalog,
                        f"{scratch_dir}/backfill", first, last)
    got = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/backfill")
           .select("snapshot_date", "part_no", "cm", "supplier_code", "stock_qty", "revision",
                   "inserted_ts").collect()}
    expected = set()
    d = first
    while d <= last:
        rows = J.part_snapshot_rows(t.part_opening, t.receipts, t.issues, t.part_catalog,
                                    RunPeriod.of(d), dt.datetime.combine(d, dt.time(6)))
        expected |= {tuple(r) for r in rows.collect()}
        d += dt.timedelta(days=1)
    assert got == expected


def test_rollforward_equals_closing_month_by_month(spark, sf0001):
    t = Tables(spark, sf0001)
    roll = {(r.part_no, r.cm, r.ym): r.opening_qty for r in H.rollforward_openings(
        t.part_opening, t.receipts, t.issues, "202602", 3).collect()}
    feb_close = {(r.part_no, r.cm): r.closing_qty for r in H.month_end_closing(
        t.part_opening, t.receipts, t.issues, "202602").collect()}
    for (p, cm), q in feb_close.items():
        assert roll[(p, cm, "202603")] == q
    assert {ym for _, _, ym in roll} == {"202602", "202603", "202604"}


def test_steady_demand_is_forecast_exactly(spark):
    # Made-up issues of 2 a day: an old part, a new one, and one with more returns than issues.
    days = [dt.date(2026, 3, 20) - dt.timedelta(days=k) for k in range(200)]
    rows = [issue(d.strftime("%Y%m%d"), "OLD", "A", "W1", 2) for d in days]
    rows += [issue(d.strftime("%Y%m%d"), "NEW", "A", "W1", 2) for d in days[:5]]
    rows += [issue("20260310", "BACK", "A", "W1", 3), issue("20260318", "BACK", "A", "W1", -5),
             issue("20251001", "PAST", "A", "W1", 900),
             issue("20260306", "OTHER", "A", "W1", 5, ledger="extra")]
    movements = L.ledger_intake(frame(spark, "receipts", []), frame(spark, "issues", rows))
    out = {r.part_no: (r.forecast_ym, float(r.forecast_qty), r.months_with_issues)
           for r in H.demand_forecast(movements, RunPeriod.of(dt.date(2026, 3, 20))).collect()}
    assert out["OLD"] == ("202604", 60.0, 7) and out["NEW"] == ("202604", 60.0, 1)
    assert out["BACK"][1] == 0.0 and 0 < out["PAST"][1] < 900 and set(out) == {
        "OLD", "NEW", "BACK", "PAST"}


def test_ledger_intake_job_writes_both_tables_and_counts(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    res = J.ledger_intake(t.receipts, t.issues, f"{scratch_dir}/mv", f"{scratch_dir}/q")
    moved = spark.read.parquet(f"{scratch_dir}/mv").drop("ym")
    quarantined = spark.read.parquet(f"{scratch_dir}/q")
    assert res.counts["read"] == res.counts["kept"] + res.counts["quarantined"]
    assert moved.count() == res.counts["kept"]
    assert quarantined.count() == res.counts["quarantined"]
    expected = L.ledger_intake(t.receipts, t.issues)
    assert Counter(map(tuple, moved.select(*expected.columns).collect())) == \
        Counter(map(tuple, expected.collect()))
    ids = moved.select("source", "entry_id").union(quarantined.select("source", "entry_id"))
    assert ids.count() == ids.distinct().count()


def test_day_over_day_on_a_first_of_month_uses_the_previous_opening(spark, sf0001):
    t = Tables(spark, sf0001)
    run = RunPeriod.of(dt.date(2026, 3, 1))
    got = {(r.part_no, r.cm): (r.balance_prev, r.balance_now)
           for r in H.day_over_day_change(t.part_opening, t.receipts, t.issues, run).collect()}
    prev = {(r.part_no, r.cm): r.balance_qty for r in P.part_balance(
        t.part_opening, t.receipts, t.issues, RunPeriod.of(dt.date(2026, 2, 28))).collect()}
    now = {(r.part_no, r.cm): r.balance_qty for r in P.part_balance(
        t.part_opening, t.receipts, t.issues, run).collect()}
    expected = {k: (prev.get(k), now.get(k)) for k in set(prev) | set(now)
                if prev.get(k) != now.get(k)}
    assert got == expected


def test_reconciliation_with_a_booking_cutoff(spark, sf0001):
    t = Tables(spark, sf0001)
    cutoff = dt.datetime(2026, 3, 3)
    got = {(r.part_no, r.cm): (r.expected_qty, r.stated_qty)
           for r in H.opening_reconciliation(t.part_opening, t.receipts, t.issues, "202603",
                                             cutoff).collect()}
    r_cut = t.receipts.where(F.col("entry_ts") < F.lit(cutoff))
    i_cut = t.issues.where(F.col("entry_ts") < F.lit(cutoff))
    closing = {(r.part_no, r.cm): r.closing_qty for r in H.month_end_closing(
        t.part_opening, r_cut, i_cut, "202602").collect()}
    stated = {(r.part_no, r.cm): r.opening_qty for r in P.opening_balance(
        t.part_opening, RunPeriod.of_ym("202603")).collect()}
    expected = {k: (closing.get(k), stated.get(k)) for k in set(closing) | set(stated)
                if closing.get(k) != stated.get(k)}
    assert got == expected


def test_store_stock_by_day_matches_store_balance_each_day(spark, sf0001):
    t = Tables(spark, sf0001)
    run = RunPeriod.of(dt.date(2026, 3, 4))
    got = {(r.stock_date, r.part_no, r.cm, r.warehouse): r.balance_qty for r in
           H.store_stock_by_day(t.warehouse_opening, t.receipts, t.issues, run).collect()}
    expected = {}
    for day in range(1, 5):
        d = dt.date(2026, 3, day)
        for r in P.warehouse_balance(t.warehouse_opening, t.receipts, t.issues,
                                     RunPeriod.of(d)).collect():
            expected[(d, r.part_no, r.cm, r.warehouse)] = r.balance_qty
    assert got == expected


def test_part_turnover_from_daily_balances(spark, sf0001):
    t = Tables(spark, sf0001)
    run = RunPeriod.of(dt.date(2026, 3, 20))
    got = {(r.part_no, r.cm): r for r in
           H.part_turnover(t.part_opening, t.receipts, t.issues, run).collect()}
    daily = defaultdict(list)
    for r in H.stock_by_day(t.part_opening, t.receipts, t.issues, run).collect():
        daily[(r.part_no, r.cm)].append(r.balance_qty)
    bal = {(r.part_no, r.cm): r for r in
           P.part_balance(t.part_opening, t.receipts, t.issues, run).collect()}
    assert set(got) == set(bal)
    for k, r in got.items():
        b = bal[k]
        assert r.issued_qty == b.issued_qty and r.balance_qty == b.balance_qty
        values = daily[k]
        if b.opening_qty is None:
            assert r.average_stock is None and r.turnover is None
            continue
        avg = sum(values) / len(values)
        assert abs(float(r.average_stock) - float(avg)) < 1e-3
        if avg > 0:
            assert abs(r.turnover - float(b.issued_qty) / float(avg)) < 1e-6 * max(1, r.turnover)
        else:
            assert r.turnover is None


def test_reports_from_the_movement_table_equal_reports_from_the_extracts(spark, sf0001,
                                                                         scratch_dir):
    from onhand.plans import reports as R

    t = Tables(spark, sf0001)
    run = RunPeriod.of(dt.date(2026, 3, 20))
    J.ledger_intake(t.receipts, t.issues, f"{scratch_dir}/mv", f"{scratch_dir}/q")
    movements = spark.read.parquet(f"{scratch_dir}/mv")
    lines = L.movement_lines(movements, run.month_start, run.run_date)
    plan = R.stock_position(t.part_opening, t.warehouse_opening, None, None, t.part_master,
                            t.part_catalog, run, lines=lines)
    assert "PartitionFilters: [isnotnull(ym" in plan._jdf.queryExecution().executedPlan() \
        .toString()
    direct = R.stock_position(t.part_opening, t.warehouse_opening, t.receipts, t.issues,
                              t.part_master, t.part_catalog, run)
    assert Counter(map(tuple, plan.collect())) == Counter(map(tuple, direct.collect()))


def test_daily_balances_between_changes_and_over_a_month_end(spark):
    opening = frame(spark, "part_opening", [
        {"ym": ym, "part_no": p, "cm": "A", "division": "D1", "opening_qty": q} for ym, p, q in [
            ("199802", "X1", 5), ("199803", "X1", 40), ("199802", "X2", None), ("199803", "X3", 1)]])
    receipts = frame(spark, "receipts", [
        receipt("19980201", "X1", "A", "W1", 2), receipt(" 19980227 ", "X1 ", "A", "W1", 3),
        receipt("19980301", "X1", "A", "W1", None), receipt("19980230", "X1", "A", "W1", 100),
        receipt("19980227", "X2", "A", "W1", 1), receipt("19980227", "X3", "A", "W1", 1),
        receipt("19980303", "X1", "A", "W1", 1000)])
    issues = frame(spark, "issues", [issue("19980301", "X1", "A", "W1", 4),
                                     issue("19980228", "X1", "A", "W1", 7, ledger="extra")])
    found = H.daily_balances(opening, receipts, issues, dt.date(1998, 2, 26), dt.date(1998, 3, 2))
    by_part = {}
    for r in found.orderBy("stock_date").collect():
        by_part.setdefault(r.part_no, []).append((r.stock_date.strftime("%m%d"), r.balance_qty))
    assert by_part == {
        "X1": [("0226", D(7)), ("0227", D(10)), ("0228", D(10)), ("0301", D(36)), ("0302", D(36))],
        "X2": [("0226", None), ("0227", None), ("0228", None)],
        "X3": [("0301", D(1)), ("0302", D(1))]}

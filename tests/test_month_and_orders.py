"""Closing a month, periods without stock and filling open orders, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.operators import goods as G
from onhand.operators import history as H
from onhand.operators import parts as P
from onhand.plans import jobs as J
from onhand.plans import runs
from onhand.sources.tables import Tables
from tests.builders import frame, issue, receipt

FIRST, LAST = dt.date(1998, 2, 3), dt.date(1998, 4, 5)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_stockouts_equal_the_daily_balances(spark, sf0001):
    t = Tables(spark, sf0001)
    first, last = dt.date(2026, 2, 5), dt.date(2026, 3, 31)
    args = t.part_opening, t.receipts, t.issues, first, last
    out = defaultdict(dict)
    for r in H.daily_balances(*args).where("balance_qty <= 0").collect():
        out[r.part_no, r.cm][r.stock_date] = r.balance_qty
    want = set()
    for key, days in out.items():
        for day in days:
            if day - dt.timedelta(days=1) not in days:
                end = day
                while end + dt.timedelta(days=1) in days:
                    end += dt.timedelta(days=1)
                n = (end - day).days + 1
                want.add((*key, day, end, n, min(days[day + dt.timedelta(days=i)] for i in range(n))))
    assert len(want) > 5 and _rows(H.stockout_periods(*args)) == want


def test_a_stockout_goes_on_over_a_month_end(spark):
    opening = frame(spark, "part_opening", [
        {"ym": ym, "part_no": p, "cm": "", "opening_qty": q} for ym, p, q in [
            ("199802", "P1", 5), ("199803", "P1", 0), ("199804", "P1", 7), ("199802", "P2", -1),
            ("199803", "P2", None), ("199804", "P2", -3), ("199802", "P3", 4)]])
    receipts = frame(spark, "receipts", [receipt("19980320", "P1", "", "W1", 2), receipt("19980320", "P9", "", "W1", -2)])
    issues = frame(spark, "issues", [issue("19980227", "P1", "", "W1", 6), issue("19980320", "P1", "", "W1", 1),
                                     issue("19980330", "P1", "", "W1", 9, ledger="extra")])
    assert _rows(H.stockout_periods(opening, receipts, issues, FIRST, LAST)) == {
        ("P1", "", dt.date(1998, 2, 27), dt.date(1998, 3, 19), 21, Decimal(-1)),
        ("P2", "", FIRST, dt.date(1998, 2, 28), 26, Decimal(-1)),
        ("P2", "", dt.date(1998, 4, 1), LAST, 5, Decimal(-3))}


def test_orders_are_filled_by_delivery_date(spark):
    ts = dt.datetime
    order = lambda number, at, items, loads=None, company="C1": {
        "invoice_no": "E1", "order_no": number, "company": company, "updated_ts": ts(1998, 3, 1), "loads": loads,
        "delivery_ts": at, "items": [{"model": m, "qty": q} for m, q in items]}
    deliveries = frame(spark, "deliveries", [
        order("O1", ts(1998, 4, 2, 9), [("M1", 4), ("M2", 1)]), order("O2", ts(1998, 4, 2, 9), [("M1 ", 5), ("M1", 1)]),
        order("O3", ts(1998, 4, 1), [("M1", 3), ("M3", 2), (None, 9), ("M1", -1), ("M1", None), (" ", 2)]),
        order("O4", None, [("M2", 7)]), order("O5", ts(1998, 1, 1), [("M1", 99)], loads=[ts(1998, 3, 20, 23)]),
        # The same order for another company, with an earlier date.
        order("O4", ts(1998, 4, 9), [("M2", 2)], company="C2"), order("O6", None, [("M2", 1)])])
    inventory = spark.createDataFrame([("M1", Decimal(10)), ("M2", Decimal("9.5")), ("M3", Decimal(-4))],
                                      "model string, inventory_qty decimal(28,4)")
    got = G.order_fill_plan(inventory, deliveries, RunPeriod.of(dt.date(1998, 3, 20)))
    assert _rows(got) == {("E1", number, model, at, *map(Decimal, q), ready) for number, model, at, q, ready in [
        ("O3", "M1", ts(1998, 4, 1), (3, 3, 0), False), ("O3", "M3", ts(1998, 4, 1), (2, 0, 2), False),
        ("O1", "M1", ts(1998, 4, 2, 9), (4, 4, 0), True), ("O1", "M2", ts(1998, 4, 2, 9), (1, 1, 0), True),
        ("O2", "M1", ts(1998, 4, 2, 9), (6, 3, 3), False), ("O4", "M2", ts(1998, 4, 9), ("9", "8.5", "0.5"), False),
        ("O6", "M2", None, (1, 0, 1), False)]}


def _month(spark):
    opening = frame(spark, "part_opening", [
        {"ym": "199803", "part_no": "P1 ", "cm": "", "division": "D1", "opening_qty": 5, "opening_reject_qty": 2},
        {"ym": "199803", "part_no": "P2", "cm": "", "division": "D1", "opening_qty": None}])
    stores = frame(spark, "warehouse_opening", [
        {"ym": "199803", "part_no": "P1", "cm": "", "warehouse": "W1", "opening_qty": 5},
        {"ym": "199803", "part_no": "P1", "cm": "", "warehouse": "W2", "opening_qty": None}])
    rejects = frame(spark, "warehouse_reject_opening", [
        {"ym": "199803", "part_no": "P1", "cm": "", "warehouse": "QC", "opening_reject_qty": 2}])
    receipts = frame(spark, "receipts", [receipt("19980331", "P1", "", "W1", 3), receipt("19980302", "P3", "", "W1", None),
                                         receipt("19980302", "P1", "", "QC", -1), receipt("19980401", "P4", "", "W1", 1)])
    issues = frame(spark, "issues", [issue("19980302", "P5", "", "W1", 4, ledger="extra"), issue("19980302", "P2", "", "W2", 1),
                                     issue("19980303", "P6", "", "W1", -2, flag="R")])
    return opening, stores, rejects, receipts, issues


def test_the_month_is_closed_once_and_only_after_all_inputs_were_read(spark, scratch_dir):
    names = ["part_opening", "warehouse_opening", "warehouse_reject_opening"]
    targets = {name: f"{scratch_dir}/{name}" for name in names}
    inputs = _month(spark)
    for name, rows in zip(names, inputs):       # the closed month's own rows stay
        rows.write.partitionBy("ym").parquet(targets[name])
    for _ in range(2):
        assert J.month_close(*inputs, targets, "199803").counts == {
            "part_opening": 4, "warehouse_opening": 7, "warehouse_reject_opening": 2}
    read = lambda name, *columns: _rows(spark.read.parquet(targets[name]).where("ym = 199804").select(*columns))
    d = lambda *numbers: tuple(None if n is None else Decimal(n) for n in numbers)
    assert read("part_opening", "part_no", "division", "opening_qty", "opening_reject_qty") == {
        ("P1", "D1", *d(7, 1)), ("P2", "D1", *d(None, 0)), ("P3", None, *d(0, 0)), ("P6", None, *d(2, 2))}
    assert read("warehouse_opening", "part_no", "warehouse", "opening_qty") == {
        ("P1", "W1", *d(8)), ("P1", "W2", None), ("P1", "QC", *d(-1)), ("P3", "W1", *d(0)), ("P5", "W1", *d(-4)),
        ("P2", "W2", *d(-1)), ("P6", "W1", *d(2))}
    assert read("warehouse_reject_opening", "part_no", "warehouse", "opening_reject_qty") == {
        ("P1", "QC", *d(1)), ("P6", "W1", *d(2))}
    before = {name: sorted(map(str, spark.read.parquet(targets[name]).collect())) for name in names}
    assert all(len(rows) > 2 for rows in before.values())
    broken = inputs[2].withColumn("opening_reject_qty", F.raise_error(F.lit("unreadable")).cast("decimal(18,4)"))
    with pytest.raises(Exception, match="unreadable"):
        J.month_close(inputs[0], inputs[1], broken, *inputs[3:], targets, "199803")
    assert before == {name: sorted(map(str, spark.read.parquet(targets[name]).collect())) for name in names}


def test_closing_the_extracts_agrees_with_the_balances(spark, sf0001, scratch_dir):
    closed = runs.month_close(spark, sf0001, target_root=scratch_dir)
    last = dt.date(2026, 3, 31)
    parts = closed.where("table_name = 'part_opening'")
    keys = ["part_no", "cm"]
    reported = runs.part_balance(spark, sf0001, last).select(*keys, "division", "balance_qty")
    found = parts.join(reported, keys, "left_semi").select(*keys, "division", "opening_qty")
    assert _rows(found) == _rows(reported) and parts.count() > reported.count()
    stores = runs.warehouse_balance(spark, sf0001, last).select(*keys, "warehouse", "balance_qty")
    opened = closed.where("table_name = 'warehouse_opening'").select(*keys, "warehouse", "opening_qty")
    assert _rows(stores) <= _rows(opened)
    assert {r.ym for r in closed.select("ym").distinct().collect()} == {"202604"}
    # The next month's jobs can read what was written.
    t, april = Tables(spark, sf0001), RunPeriod.of(dt.date(2026, 4, 1))
    opened = P.part_balance(Tables(spark, scratch_dir).part_opening, t.receipts, t.issues, april)
    assert opened.count() == parts.count()

"""The current-stock table as numbered versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.plans import jobs as J
from onhand.sources.versions import VersionConflict, VersionedTable
from tests.builders import D, frame, issue, receipt

FIRST, LAST = dt.date(1998, 2, 27), dt.date(1998, 3, 3)


def _inputs(spark):
    opening = [{"ym": ym, "part_no": p, "cm": "A", "opening_qty": q} for ym, p, q in [
        ("199802", "X1", 5), ("199802", "X2", 3), ("199803", "X1", 4), ("199803", "X3", None), ("199803", "X4", 0)]]
    current = [{"part_no": "X1 ", "cm": "A", "stock_qty": 1, "area": "LINE"},
               {"part_no": "X9", "cm": "A", "stock_qty": None, "area": None,
                "updated_ts": dt.datetime(1998, 1, 1)}]
    receipts = [receipt("19980228", "X2", "A", "W1", 2), receipt("19980302", "X4", "A", "W1", 6)]
    return (frame(spark, "part_opening", opening), frame(spark, "receipts", receipts),
            frame(spark, "issues", [issue("19980303", "X1", "A", "W1", 4)]),
            frame(spark, "part_stock_current", current))


def test_every_day_starts_from_the_day_before(spark, scratch_dir):
    found = J.part_stock_history(*_inputs(spark), f"{scratch_dir}/stock", FIRST, LAST)
    stock = {}
    for r in sorted(found.collect()):
        stock.setdefault(r.version, {})[r.part_no] = (r.action, r.stock_before, r.stock_qty, r.area, r.updated_ts)
    at = lambda month, day: dt.datetime(1998, month, day, 6)
    old = dt.datetime(1998, 1, 1)
    new = lambda q: ("inserted", None, D(q), "PART SUPPLY", None)
    same = lambda q, area="LINE", ts=None: ("untouched", D(q), D(q), area, ts)
    set_to = lambda before, q, ts, area="LINE": ("updated", D(before), D(q), area, ts)
    assert stock == {
        0: {"X1": ("initial", None, D(1), "LINE", None), "X9": ("initial", None, None, None, old)},
        1: {"X1": set_to(1, 5, at(2, 27)), "X2": new(3), "X9": same(None, None, old)},
        2: {"X1": set_to(5, 5, at(2, 28)), "X2": set_to(3, 5, at(2, 28), "PART SUPPLY"),
            "X9": same(None, None, old)},
        3: {"X1": set_to(5, 4, at(3, 1)), "X2": same(5, "PART SUPPLY", at(2, 28)), "X9": same(None, None, old)},
        4: {"X1": set_to(4, 4, at(3, 2)), "X2": same(5, "PART SUPPLY", at(2, 28)), "X4": new(6),
            "X9": same(None, None, old)},
        # X1 has run out: a zero balance is not synced.
        5: {"X1": same(4, "LINE", at(3, 2)), "X2": same(5, "PART SUPPLY", at(2, 28)),
            "X4": set_to(6, 6, at(3, 3), "PART SUPPLY"), "X9": same(None, None, old)}}
    days = {(r.version, r.run_date) for r in found.select("version", "run_date").distinct().collect()}
    assert days == {(0, None), *((i + 1, FIRST + dt.timedelta(days=i)) for i in range(5))}


def test_the_history_equals_single_syncs(spark, scratch_dir):
    inputs = _inputs(spark)
    history = J.part_stock_history(*inputs, f"{scratch_dir}/history", FIRST, LAST)
    for i in range(5):
        day = FIRST + dt.timedelta(days=i)
        J.part_stock_sync(*inputs, f"{scratch_dir}/single", RunPeriod.of(day), dt.datetime.combine(day, dt.time(6)))
    single = VersionedTable(spark, f"{scratch_dir}/single")
    assert single.current() == 5
    assert sorted(map(str, single.history().select(history.columns).collect())) == sorted(
        map(str, history.collect()))


def test_a_failed_sync_leaves_the_former_version_current(spark, scratch_dir):
    opening, receipts, issues, current = _inputs(spark)
    root = f"{scratch_dir}/stock"
    run = lambda rows: J.part_stock_sync(rows, receipts, issues, current, root, RunPeriod.of(FIRST),
                                         dt.datetime(1998, 2, 27, 6))
    run(opening)
    table = VersionedTable(spark, root)
    before = sorted(map(str, table.read().collect()))
    broken = opening.withColumn("opening_qty", F.raise_error(F.lit("unreadable")).cast("decimal(18,4)"))
    with pytest.raises(Exception, match="unreadable"):
        run(broken)
    assert table.current() == 1 and sorted(map(str, table.read().collect())) == before
    run(opening)
    assert table.current() == 2 and table.read(0).count() == 2


def test_two_writers_cannot_record_the_same_version(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t")
    assert table.current() is None and table.write(spark.range(1)) == 0

    class Slow(VersionedTable):
        def current(self):
            return None

    with pytest.raises(VersionConflict):
        Slow(spark, table.root).write(spark.range(5))
    assert table.current() == 0 and table.read().count() == 1

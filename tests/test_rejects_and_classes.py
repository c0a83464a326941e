"""Rejected stock by store and pick classes over small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from onhand.functions.dates import RunPeriod
from onhand.operators import checks as K
from onhand.operators import ledger as L
from onhand.operators import parts as P
from tests.builders import frame, issue, receipt

RUN = RunPeriod.of(dt.date(1998, 3, 15))


def test_rejects_are_found_per_store(spark):
    opening = frame(spark, "warehouse_reject_opening", [
        {"ym": "199803", "part_no": "P1 ", "cm": " ", "warehouse": "QC", "opening_reject_qty": 5},
        {"ym": "199803", "part_no": "P2", "cm": "", "warehouse": "QC", "opening_reject_qty": None},
        {"ym": "199802", "part_no": "P3", "cm": "", "warehouse": "QC", "opening_reject_qty": 9}])
    sent = receipt("19980302", "P1", "", "QC ", -2)
    receipts = frame(spark, "receipts", [sent, sent, receipt("19980302", "P1", "", "W1", 7)])
    issues = frame(spark, "issues", [
        issue("19980303", "P1", "", "QC", -4, flag="R "),
        issue("19980303", "P1", "", "W1", -3, flag="R"),
        issue("19980303", "P1", "", "W1", -3, flag="r"),
        issue("19980303", "P1", "", "W1", -8, flag="R", ledger="extra"),
        issue("19980316", "P1", "", "W1", -8, flag="R"),
        issue("19980303", "P1", "", " ", -8, flag="R"),
        issue("19980303", "P4", "", "W2", None, flag="R")])
    rows = P.reject_stock_by_store(opening, receipts, issues, RUN).collect()
    assert {tuple(r) for r in rows} == {
        (part, "", store, *map(Decimal, numbers)) for part, store, *numbers in [
            ("P1", "QC", 5, 4, 2, 7), ("P1", "W1", 0, 3, 0, 3), ("P2", "QC", 0, 0, 0, 0),
            ("P4", "W2", 0, 0, 0, 0)]}


def test_parts_are_classed_by_picks(spark):
    picks = {"P1": 8, "P2": 1, "P3": 1}
    rows = [issue("19980303", part, "", "W1", 1) for part, n in picks.items() for _ in range(n)]
    rows += [rows[0], issue("19980303", "P2", "", "W1", -1), issue("19980231", "P3", "", "W1", 1)]
    lines = L.ledger_intake(issues=frame(spark, "issues", rows))
    assert sorted(map(tuple, K.abc_classes(lines, 0.80, 0.90).collect())) == [
        ("P1", "", 8, 1, "A"), ("P2", "", 1, 2, "B"), ("P3", "", 1, 3, "C")]
    assert K.abc_classes(lines.where("false"), 0.80, 0.95).collect() == []

"""Hand-worked part cases: one part through every balance, plus the edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from onhand.functions.dates import RunPeriod
from onhand.operators import catalog as C
from onhand.operators import checks as K
from onhand.operators import parts as P
from onhand.plans import reports as R
from tests.builders import frame, issue, receipt

RUN = RunPeriod.of(dt.date(1998, 3, 20))


@pytest.fixture(scope="module")
def x1(spark):
    """Part (X1, A) with openings, receipts around the month edges and both issue ledgers."""
    t = {
        "part_opening": frame(spark, "part_opening", [
            {"ym": "199803", "part_no": "X1", "cm": "A", "division": "D1", "opening_qty": 100,
             "opening_reject_qty": 2},
        ]),
        "warehouse_opening": frame(spark, "warehouse_opening", [
            {"ym": "199803", "part_no": "X1", "cm": "A", "warehouse": "W1", "opening_qty": 70},
            {"ym": "199803", "part_no": "X1", "cm": "A", "warehouse": "QC", "opening_qty": 30},
        ]),
        "receipts": frame(spark, "receipts", [
            receipt("19980228", "X1", "A", "W1", 999),
            receipt("19980301", "X1", "A", "W1", 50),
            receipt("19980320", "X1", "A", "QC", -5),
            receipt("19980321", "X1", "A", "W1", 999),
        ]),
        "issues": frame(spark, "issues", [
            issue("19980305", "X1", "A", "W1", 40),
            issue("19980306", "X1", "A", "QC", -8, flag="R"),
            issue("19980307", "X1", "A", "W2", 10),
            issue("19980308", "X1", "A", "W1", 7, ledger="extra"),
        ]),
    }
    return t


def test_part_balance_worked_total(x1):
    row = P.part_balance(x1["part_opening"], x1["receipts"], x1["issues"], RUN).first()
    assert (row.received_qty, row.issued_qty, row.balance_qty) == (
        Decimal("45"), Decimal("42"), Decimal("103"))


def test_reject_balance_worked_total(x1):
    row = P.reject_balance(x1["part_opening"], x1["receipts"], x1["issues"], RUN).first()
    assert row.reject_qty == Decimal("5")


def test_store_balances_use_both_ledgers(x1):
    wb = {r.warehouse: r.balance_qty for r in P.warehouse_balance(
        x1["warehouse_opening"], x1["receipts"], x1["issues"], RUN).collect()}
    assert wb == {"W1": Decimal("73"), "QC": Decimal("33")}
    pivot = P.warehouse_pivot(P.warehouse_balance(
        x1["warehouse_opening"], x1["receipts"], x1["issues"], RUN)).first()
    assert pivot.w1_qty == Decimal("73") and pivot.qc_qty == Decimal("33")
    assert pivot.w2_qty is None


def test_report_rows_roll_up_the_same_numbers(x1):
    row = P.report_rows(x1["part_opening"], x1["warehouse_opening"], x1["receipts"],
                        x1["issues"], RUN).first()
    assert row.balance_qty == Decimal("103")
    assert (row.w1_qty, row.qc_qty, row.w2_qty) == (Decimal("73"), Decimal("33"), None)
    mismatch = K.warehouse_total_mismatch(P.report_rows(
        x1["part_opening"], x1["warehouse_opening"], x1["receipts"], x1["issues"], RUN)).first()
    assert mismatch.store_total == Decimal("106") and mismatch.difference == Decimal("3")


def test_copies_of_a_line_count_once(spark, x1):
    dup = receipt("19980302", "X1", "A", "W1", 11, entry_id=777)
    receipts = x1["receipts"].unionByName(frame(spark, "receipts", [dup, dup, dup]))
    row = P.part_balance(x1["part_opening"], receipts, x1["issues"], RUN).first()
    assert row.balance_qty == Decimal("114")


def test_edge_cases(spark):
    opening = frame(spark, "part_opening", [
        {"ym": "199803", "part_no": "N1", "cm": "A", "division": "D1", "opening_qty": None},
        {"ym": "199803", "part_no": "B1", "cm": " ", "division": "D1", "opening_qty": 5},
        {"ym": "199803", "part_no": "C1", "cm": None, "division": "D1", "opening_qty": 5},
        {"ym": "199803", "part_no": "  ", "cm": "A", "division": "D1", "opening_qty": 5},
        {"ym": " 199803", "part_no": "T1 ", "cm": "A", "division": "D2", "opening_qty": 1},
        {"ym": "199803", "part_no": "T1", "cm": "A ", "division": "D1", "opening_qty": 2},
    ])
    receipts = frame(spark, "receipts", [
        receipt("19980305", "M1", "A", "W1", 10),        # no opening: dropped
        receipt("19980305", "N1", "A", "W1", 10),
        receipt("19980305", "B1", "", "W1", 3),
        receipt("19980231", "B1", "", "W1", 100),        # impossible date
        receipt("19980305", "B1 ", " ", "W1", None),     # NULL qty adds nothing
    ])
    issues = frame(spark, "issues", [])
    got = {(r.part_no, r.cm): r for r in P.part_balance(opening, receipts, issues, RUN).collect()}
    assert set(got) == {("N1", "A"), ("B1", ""), ("T1", "A")}
    assert got[("N1", "A")].balance_qty is None
    assert got[("B1", "")].balance_qty == Decimal("8")
    assert got[("T1", "A")].opening_qty == Decimal("3") and got[("T1", "A")].division == "D1"


def test_units_and_suppliers(spark):
    parts = spark.createDataFrame([("P1", "A", "D1"), ("P2", "A", "D1"), ("P3", "A", "D1"),
                                   ("P4", "A", "D1"), ("P5", "A", "D1")],
                                  "part_no string, cm string, division string")
    d = dt.date
    catalog = frame(spark, "part_catalog", [
        {"part_no": "P1", "units": [
            {"unit": "PC", "valid_from": d(1998, 3, 1), "valid_to": d(1998, 3, 21), "state_flag": "1"}],
         "suppliers": [
            {"division": "D1", "supplier_code": "V2", "share": 50, "valid_from": d(1990, 1, 1),
             "valid_to": d(2099, 1, 1)},
            {"division": "D1", "supplier_code": "V1", "share": 50, "valid_from": d(1990, 1, 1),
             "valid_to": d(2099, 1, 1)}]},
        {"part_no": "P2", "units": [
            {"unit": "PC", "valid_from": d(1998, 3, 2), "valid_to": d(2099, 1, 1), "state_flag": "1"}]},
        {"part_no": "P3", "units": [
            {"unit": "PC", "valid_from": d(1990, 1, 1), "valid_to": d(1998, 3, 20), "state_flag": "1"}]},
        {"part_no": "P4", "units": [
            {"unit": "PC", "valid_from": d(1990, 1, 1), "valid_to": d(2099, 1, 1), "state_flag": "2"}]},
        {"part_no": "P5", "units": [
            {"unit": "PC", "valid_from": d(1990, 1, 1), "valid_to": d(2099, 1, 1), "state_flag": None},
            {"unit": "pc", "valid_from": d(1990, 1, 1), "valid_to": d(2099, 1, 1), "state_flag": "1"},
            {"unit": "PC", "valid_from": d(1990, 1, 1), "valid_to": d(2099, 1, 1), "state_flag": "0"}]},
    ])
    units = sorted((r.part_no, r.unit or "")
                   for r in C.effective_unit(parts, catalog, RUN).collect())
    # P5 repeats once per distinct qualifying unit text; units differ in case.
    assert units == [("P1", "PC"), ("P2", ""), ("P3", ""), ("P4", ""), ("P5", "PC"),
                     ("P5", "pc")]
    sup = {r.part_no: r.supplier_code
           for r in C.primary_supplier(parts, catalog, RUN).collect()}
    assert sup["P1"] == "V1" and sup["P2"] is None
    gaps = {r.part_no: r.reason for r in C.unit_coverage_gaps(parts, catalog, RUN).collect()}
    assert gaps == {"P2": "not_covering", "P3": "not_covering", "P4": "withdrawn",
                    "P5": "overlap"}


def test_stock_position_has_thirty_columns_and_one_row_per_part(spark, x1):
    master = frame(spark, "part_master", [
        {"part_no": "X1", "cm": "A", "disposal_code": "3", "stop_date": "19980320",
         "location_1": "R1"}])
    catalog = frame(spark, "part_catalog", [{"part_no": "X1", "description": " bolt "}])
    out = R.stock_position(x1["part_opening"], x1["warehouse_opening"], x1["receipts"],
                           x1["issues"], master, catalog, RUN)
    assert out.columns == R.STOCK_POSITION_COLUMNS and len(out.columns) == 30
    rows = out.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.part_status, r.balance_qty, r.reject_qty, r.unit, r.description, r.location_1) == (
        "NOT USE 19980320", Decimal("103"), Decimal("5"), None, " bolt ", "R1")


def test_key_conflicts_found_after_trimming(spark):
    master = frame(spark, "part_master", [
        {"part_no": "K1", "cm": "A", "disposal_code": "1"},
        {"part_no": "K1 ", "cm": "A", "disposal_code": "2"},
        {"part_no": "K2", "cm": "A", "disposal_code": "1"},
    ])
    empty = {name: frame(spark, name, []) for name in K.DIMENSION_KEYS}
    empty["part_master"] = master
    got = [tuple(r) for r in K.dimension_key_conflicts(empty).collect()]
    assert got == [("part_master", "K1|A", 2)]

"""Hand-worked sales, transfers, orphan movements, purchase shares and open orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from onhand.functions.dates import RunPeriod
from onhand.operators import catalog as C
from onhand.operators import checks as K
from onhand.operators import goods as G
from onhand.operators import parts as P
from tests.builders import frame, issue, receipt

RUN = RunPeriod.of(dt.date(1998, 3, 20))
ts = dt.datetime


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def sold(spark):
    item = lambda model, picked, confirm="F", interface="F", at=ts(1998, 3, 30), **more: {
        "model": model, "pallet_type": "T1", "qty": 10, "allocated_qty": 8, "picked_qty": picked,
        "confirm_flag": confirm, "interface_flag": interface, "updated_ts": at, **more}
    row = lambda invoice, items, at=ts(1998, 3, 31, 23), company="C1", **more: {
        "invoice_no": invoice, "order_no": "O", "company": company, "delivery_ts": at,
        "updated_ts": ts(1998, 4, 2, 1), "items": items, **more}
    return frame(spark, "deliveries", [
        row("E1", [item("M1 ", 3), item("M1", 4, interface="U"), item("M1", None), item(None, 5),
                   item("M2", 9, confirm="f"), item("M2", 9, interface="N"), item("M2", 9, interface=None),
                   item("M2", None, interface="U"), item("M3", 9, interface="U", at=ts(1998, 4, 1))]),
        row("E2", [item("M1", 90)], at=ts(1998, 4, 1)), row("E3", [item("M1", 90)], company="C2"),
        row("E4", [item("M1", 90)], at=None), row("D1", [item("M1", 2)], at=ts(1998, 3, 1)), row("E5", [])])


def test_export_sales(sold):
    day = dt.date(1998, 4, 2)
    assert _rows(G.export_sales(sold, RUN)) == [
        ("E1", day, "M1", Decimal(7)), ("E1", day, "M2", None), ("E1", day, None, Decimal(5))]


def test_domestic_sales_include_export_invoices(sold):
    assert _rows(G.domestic_sales(sold, RUN)) == [
        (dt.date(1998, 3, 1), "M1", "T1", Decimal(10), Decimal(8), Decimal(2)),
        (dt.date(1998, 3, 31), "M1", "T1", Decimal(20), Decimal(16), Decimal(3)),
        (dt.date(1998, 3, 31), None, "T1", Decimal(10), Decimal(8), Decimal(5))]


@pytest.fixture(scope="module")
def moved(spark):
    def transfer(number, source, target, lines, at=ts(1998, 3, 5), status="Transfered", received="Received"):
        return {"transfer_no": number, "received_ts": at, "from_site": source, "to_site": target,
                "transfer_status": status, "receipt_status": received,
                "lines": [{"model": m, "pallet_type": "T", "received_qty": q} for m, q in lines]}
    return frame(spark, "transfers", [
        transfer("T1", "S0", "S1", [("M1", 5), ("M1 ", 2)], at=ts(1998, 3, 31, 23)),
        transfer("T2", "S2", "S0", [(None, None)]), transfer("T3", "S0", "S0", [("M1", 1)], at=ts(1998, 3, 1)),
        transfer("T4", "S1", "S0", [], at=ts(1998, 3, 2)), transfer("T5", "S1", "S2", [("M2", 4)]),
        transfer("T6", "S0", "S1", [("M1", 99)], status="Transferred"),
        transfer("T7", "S0", "S1", [("M1", 99)], received="Waiting"),
        transfer("T8", "S0", "S1", [("M1", 99)], at=ts(1998, 4, 1)), transfer("T9", "S0", "S1", [("M1", 99)], at=None)])


def test_site_transfers_in_order_of_receipt(moved):
    assert [tuple(r) for r in G.site_transfers(moved, RUN).collect()] == [
        (dt.date(1998, 3, 1), "T3", "M1", "T", Decimal(1), "S0", "S0", "OUT"),
        (dt.date(1998, 3, 2), None, None, None, None, "S1", "S0", "IN"),
        (dt.date(1998, 3, 5), "T2", None, "T", None, "S2", "S0", "IN"),
        (dt.date(1998, 3, 31), "T1", "M1", "T", Decimal(5), "S0", "S1", "OUT"),
        (dt.date(1998, 3, 31), "T1", "M1 ", "T", Decimal(2), "S0", "S1", "OUT")]


def test_transfer_flow_counts_both_ends(moved):
    assert _rows(G.transfer_flow_by_site(moved, RUN)) == [
        (site, model, *map(Decimal, flow)) for site, model, *flow in [
            ("S0", "M1", 1, 8, -7), ("S0", None, 0, 0, 0), ("S1", "M1", 7, 0, 7), ("S1", "M2", 0, 4, -4),
            ("S2", "M2", 4, 0, 4), ("S2", None, 0, 0, 0)]]


def test_movements_of_parts_without_an_opening(spark):
    opening = frame(spark, "part_opening", [{"ym": "199803", "part_no": "P1", "cm": "A", "opening_qty": None},
                                            {"ym": "199802", "part_no": "P2", "cm": "A", "opening_qty": 1}])
    twice = receipt("19980302", "P2 ", "A", "W1", 3)
    receipts = frame(spark, "receipts", [twice, twice, receipt("19980303", "P2", "A", "W2", -1),
                                         receipt("19980303", "P1", "A", "W2", 5), receipt("19980321", "P2", "A", "W1", 9),
                                         receipt("19980303", " ", "A", "W2", 5), receipt("19980303", "P3", "", "W2", None)])
    issues = frame(spark, "issues", [issue("19980303", "P2", "A", "W1", 4, ledger="extra"), issue("19980303", "P2", "A", "W1", 1),
                                     issue("19980303", "P2", "a", "W1", 1), issue("19980229", "P2", "A", "W1", 1)])
    found = K.orphan_movements(P.opening_balance(opening, RUN), P.mtd_line_totals(receipts, issues, RUN))
    assert _rows(found) == [("issue", "P2", "A", 2, Decimal(5)), ("issue", "P2", "a", 1, Decimal(1)),
                            ("receipt", "P2", "A", 2, Decimal(2)), ("receipt", "P3", "", 1, Decimal(0))]


def test_purchase_shares_that_do_not_reach_100(spark):
    entry = lambda division, share, start=dt.date(1998, 1, 1), end=dt.date(1999, 1, 1): {
        "division": division, "supplier_code": "V1", "share": share, "valid_from": start, "valid_to": end}
    catalog = frame(spark, "part_catalog", [
        {"part_no": "P1", "suppliers": [entry("D1", 60), entry("D1 ", 40), entry("D2", "99.5"), entry("D2", None)]},
        {"part_no": "P2", "suppliers": [entry("D1", 100, end=dt.date(1998, 3, 20))]},
        {"part_no": "P3", "suppliers": [entry("D1", 100, start=dt.date(1998, 3, 20)), entry("D1", 50)]},
        {"part_no": "P4", "suppliers": []}, {"part_no": "P5", "suppliers": None}])
    assert _rows(C.supplier_share_gaps(catalog, RUN)) == [
        ("P1", "D2", 2, Decimal("99.5")), ("P2", "D1", 0, Decimal(0)), ("P3", "D1", 2, Decimal(150))]


def test_open_orders_reserve_stock(spark):
    order = lambda number, loads, items, company="C1": {
        "invoice_no": "E1", "order_no": number, "company": company, "updated_ts": ts(1998, 3, 1), "loads": loads,
        "items": [{"model": m, "allocated_qty": q} for m, q in items]}
    deliveries = frame(spark, "deliveries", [
        order("O1", None, [("M1 ", 5), ("M1", 5), ("M1", None), (None, 7)]),
        order("O2", [], [("M1", 1)]), order("O3", [None, ts(1998, 3, 21)], [("M2", 4)]),
        order("O4", [ts(1997, 1, 1)], [("M1", 90)]), order("O5", [None, ts(1998, 3, 20, 23)], [("M1", 90)]),
        # Loaded for one company, so the order is not open for the other either.
        order("O6", [], [("M1", 90)]), order("O6", [ts(1998, 3, 1)], [], company="C2")])
    inventory = spark.createDataFrame([("M1", Decimal(8)), ("M2", Decimal(9)), ("m1", Decimal(0))],
                                      "model string, inventory_qty decimal(28,4)")
    found = G.available_to_promise(inventory, G.reserved_quantities(deliveries, RUN))
    assert _rows(found) == [(m, *map(Decimal, q)) for m, *q in [("M1", 8, 11, -3), ("M2", 9, 4, 5), ("m1", 0, 0, 0)]]

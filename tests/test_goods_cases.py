"""Hand-worked finished-goods cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from onhand.functions.dates import RunPeriod
from onhand.operators import goods as G
from tests.builders import frame

RUN = RunPeriod.of(dt.date(1998, 3, 20))
ts = dt.datetime


@pytest.fixture(scope="module")
def m1(spark):
    """Active model M1 under two codes, stock at three sites, assortments and deliveries."""
    return {
        "models": frame(spark, "models", [
            {"model_code": "K0", "model": "M1", "model_type": "ABC-1", "status": "ACTIVE"},
            {"model_code": "K1", "model": "M1", "model_type": "ABC-1", "status": "ACTIVE"},
            {"model_code": "K1", "model": "M1", "model_type": "ABC-1", "status": "ACTIVE"},
            {"model_code": "K2", "model": "M2", "model_type": "XYZ", "status": " ACTIVE "},
            {"model_code": "K3", "model": "M3", "model_type": "PACKING", "status": "ACTIVE"},
            {"model_code": "K4", "model": "M4", "model_type": "SM", "status": "ACTIVE"},
            {"model_code": "K5", "model": "M5", "model_type": "AB ", "status": "ACTIVE"},
            {"model_code": "K6", "model": "M6", "model_type": "ABC", "status": "HOLD"},
        ]),
        "stock_balance": frame(spark, "stock_balance", [
            {"company": "C1", "ym": "199803", "site": "S0", "model": "M1", "opening_qty": 200},
            {"company": "C1", "ym": "199803", "site": "S1", "model": "M1 ", "opening_qty": 50},
            {"company": "C1", "ym": "199803", "site": "S2", "model": "M1", "opening_qty": 999},
            {"company": "C1", "ym": "199803", "site": "S0", "model": None, "opening_qty": 5},
        ]),
        "assortments": frame(spark, "assortments", [
            {"company": "C1", "assort_ts": ts(1998, 3, 2, 8), "direction": "IN", "model": "M1",
             "pallet_type": "T1", "pallet_no": "PL1", "qty": 30},
            {"company": "C1", "assort_ts": ts(1998, 3, 20, 23, 59), "direction": "OUT",
             "model": "M1", "pallet_type": "T1", "pallet_no": "PL2", "qty": 4},
            {"company": "C1", "assort_ts": ts(1998, 3, 21, 8), "direction": "IN", "model": "M1",
             "pallet_type": "T1", "pallet_no": "PL3", "qty": 999},
            {"company": "C1", "assort_ts": ts(1998, 3, 3, 8), "direction": "IN", "model": "M1",
             "pallet_type": "T1", "pallet_no": None, "qty": 999},
        ]),
        "deliveries": frame(spark, "deliveries", [
            {"invoice_no": "D1", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
             "loads": [ts(1998, 2, 27, 9), ts(1998, 3, 2, 9)],
             "items": [{"model": "M1", "picked_qty": 20}]},
            {"invoice_no": "D2", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
             "loads": [ts(1998, 3, 19, 9), ts(1998, 3, 25, 9)],
             "items": [{"model": "M1", "picked_qty": 6}]},
            {"invoice_no": "D3", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
             "loads": [ts(1998, 3, 22, 9)], "items": [{"model": "M1", "picked_qty": 999}]},
            {"invoice_no": "D4", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
             "loads": [ts(1998, 3, 10, 9)], "items": []},
        ]),
    }


def test_active_models(m1):
    rows = [tuple(r) for r in G.active_models(m1["models"]).collect()]
    assert rows == [("K0", "M1", "ABC-1", "ABC"), ("K1", "M1", "ABC-1", "ABC"),
                    ("K2", "M2", "XYZ", "XYZ")]


def test_model_inventory_worked_total(m1):
    inv = {r.model: r.inventory_qty for r in G.model_inventory(
        m1["models"], m1["stock_balance"], m1["assortments"], m1["deliveries"], RUN).collect()}
    # 250 opening + 30 in - (20 + 6) shipped - 4 out; M2 has no rows anywhere.
    assert inv == {"M1": Decimal("250"), "M2": Decimal("0")}


def test_shipments_keep_a_delivery_without_items(m1):
    rows = {r.invoice_no: (r.load_date, r.model, r.picked_qty)
            for r in G.shipments(m1["deliveries"], RUN).collect()}
    assert rows["D1"] == (dt.date(1998, 3, 2), "M1", Decimal("20"))
    assert rows["D4"] == (dt.date(1998, 3, 10), None, None)
    assert [r.invoice_no for r in G.loads_without_lines(m1["deliveries"], RUN).collect()] == ["D4"]


def test_model_stock_by_day_ends_at_model_inventory(m1):
    days = G.model_stock_by_day(m1["models"], m1["stock_balance"], m1["assortments"],
                                m1["deliveries"], RUN).collect()
    m1_days = {r.stock_date: r.inventory_qty for r in days if r.model == "M1"}
    assert len(m1_days) == 20
    assert m1_days[dt.date(1998, 3, 1)] == Decimal("250")
    assert m1_days[dt.date(1998, 3, 2)] == Decimal("260")     # +30 in, -20 shipped
    assert m1_days[dt.date(1998, 3, 20)] == Decimal("250")


def test_open_pallets(spark):
    rows = frame(spark, "assortments", [
        {"company": "C1", "assort_ts": ts(1998, 3, 1), "direction": "IN", "model": "A",
         "pallet_no": "P1", "qty": 5},
        {"company": "C1", "assort_ts": ts(1998, 3, 5), "direction": "OUT", "model": "A",
         "pallet_no": "P1", "qty": 5},
        {"company": "C1", "assort_ts": ts(1998, 3, 6), "direction": "IN", "model": "B ",
         "pallet_no": "P2", "qty": 2},
        {"company": "C1", "assort_ts": ts(1998, 3, 6), "direction": "IN", "model": "A",
         "pallet_no": "P2", "qty": 3},
        {"company": "C1", "assort_ts": ts(1998, 3, 7), "direction": "IN", "model": "C",
         "pallet_no": "P3", "qty": 1},
        {"company": "C1", "assort_ts": ts(1998, 3, 7), "direction": "OUT", "model": "C",
         "pallet_no": "P3", "qty": 1},
        {"company": "C1", "assort_ts": ts(1998, 3, 21), "direction": "OUT", "model": "A",
         "pallet_no": "P2", "qty": 5},
    ])
    got = [tuple(r) for r in G.open_pallets(rows, RUN).collect()]
    assert got == [("P2", ts(1998, 3, 6), "A", None, Decimal("5"))]


def _brute_shipments(rows, period):
    """Shipments worked out row by row in Python."""
    first, picked = {}, {}
    for r in rows:
        key = (r["invoice_no"], r["order_no"])
        for t in r.get("loads") or []:
            if t is not None and (t.year, t.month) == (period.run_date.year, period.run_date.month):
                first[key] = min(first.get(key, t), t)
        for it in r.get("items") or []:
            model = None if it is None or it.get("model") is None else it["model"].strip()
            qty = None if it is None else it.get("picked_qty")
            slot = picked.setdefault(key, {})
            prev = slot.get(model, None)
            slot[model] = prev if qty is None else (qty if prev is None else prev + qty)
            slot.setdefault(model, None)
    out = set()
    for key, t in first.items():
        models = picked.get(key)
        if not models:
            out.add((*key, t.date(), None, None))
        for model, qty in (models or {}).items():
            out.add((*key, t.date(), model, None if qty is None else Decimal(qty)))
    return out


def test_shipments_match_a_row_by_row_count(spark):
    rows = [
        # Same delivery under two companies: one copy with items, one without.
        {"invoice_no": "E1", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
         "loads": [ts(1998, 3, 12, 9)], "items": [{"model": " M1 ", "picked_qty": 5},
                                                  {"model": "M1", "picked_qty": 2}]},
        {"invoice_no": "E1", "order_no": "O", "company": "C2", "updated_ts": ts(1998, 3, 1),
         "loads": [ts(1998, 3, 4, 9), None], "items": []},
        # A NULL item element and an item without a model.
        {"invoice_no": "E2", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
         "loads": [ts(1998, 3, 31, 23)], "items": [None, {"model": None, "picked_qty": 3},
                                                   {"model": "M2", "picked_qty": None}]},
        # Loads only outside the month, and no loads at all.
        {"invoice_no": "E3", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
         "loads": [ts(1998, 4, 1, 0)], "items": [{"model": "M1", "picked_qty": 9}]},
        {"invoice_no": "E4", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
         "loads": None, "items": [{"model": "M1", "picked_qty": 9}]},
        # Item-less in every copy, with NULL items.
        {"invoice_no": "E5", "order_no": "O", "company": "C1", "updated_ts": ts(1998, 3, 1),
         "loads": [ts(1998, 3, 15, 9)], "items": None},
        {"invoice_no": "E5", "order_no": "O", "company": "C2", "updated_ts": ts(1998, 3, 1),
         "loads": [ts(1998, 3, 14, 9)], "items": []},
    ]
    got = {tuple(r) for r in G.shipments(frame(spark, "deliveries", rows), RUN).collect()}
    assert got == _brute_shipments(rows, RUN)
    assert (("E1", "O", dt.date(1998, 3, 4), "M1", Decimal("7"))) in got
    assert (("E5", "O", dt.date(1998, 3, 14), None, None)) in got

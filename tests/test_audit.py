"""Ageing, stock cards, late corrections and unusual quantities against plain Python over made-up
ledgers with repeated lines, late bookings, odd dates and NULL quantities."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from onhand.functions.dates import RunPeriod
from onhand.operators import audit, layers
from onhand.operators import ledger as L
from onhand.operators import parts as P
from tests.builders import D, frame, issue, receipt

RUN = dt.date(1998, 3, 20)
PARTS = ["P1", "P2", "P3", "P4"]


@pytest.fixture(scope="module")
def ledger(spark):
    """Openings, receipts and issues as rows and as frames."""
    rng = random.Random(11)

    def lines(make, n):
        rows = []
        for _ in range(n):
            day = dt.date(1998, 2, 1) + dt.timedelta(days=rng.randrange(58))
            late = rng.choice([0, 0, 0, 1, 3, 20, 45, -2])
            text = rng.choice([day.strftime("%Y%m%d")] * 12 + [f" {day:%Y%m%d} ", "19980231", "1998-03-05", ""])
            rows.append(make(text, rng.choice(PARTS[:3] + ["P1 ", "P9", ""]), rng.choice(["", " ", "A"]), "W1",
                             rng.choice([None, 0, -2, 1, 1, 2, 3, 5, "7.25", 400]),
                             entry_ts=dt.datetime.combine(day + dt.timedelta(days=late), dt.time(rng.randrange(3)))))
        return rows + rng.sample(rows, n // 10)

    openings = [{"ym": ym, "part_no": p, "cm": cm, "division": "D1", "opening_qty": q}
                for ym in ("199802", "199803") for p in PARTS for cm, q in [("", 30), ("A", 500), (" B", None)]]
    receipts = lines(receipt, 300)
    issues = lines(issue, 300) + [issue("19980310", "P1", "", "W1", 99, ledger="extra")]
    issues = [row | {"ledger": rng.choice(["main", "main", "extra"])} if row["qty"] != 99 else row
              for row in issues[:300]] + [issues[-1]]
    rows = {"part_opening": openings, "receipts": receipts, "issues": issues + issues[5:40]}
    return rows, {name: frame(spark, name, r).repartition(3) for name, r in rows.items()}


def _lines(rows):
    """Every usable line once: (source, entry, day, key, signed change, quantity, booking, ledger)."""
    found = {}
    for source, table, column in [("receipt", "receipts", "receipt_date"), ("issue", "issues", "issue_date")]:
        for r in rows[table]:
            text = r[column].strip()
            try:
                day = dt.datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 else None
            except ValueError:
                day = None
            if day and r["part_no"].strip():
                qty = D(r["qty"])
                change = (qty or 0) * (1 if source == "receipt" else -1)
                found[source, r["entry_id"]] = (source, r["entry_id"], day, (r["part_no"].strip(), r["cm"].strip()),
                                                change, qty, r["entry_ts"], r.get("ledger"))
    return list(found.values())


def _openings(rows, ym):
    return {(r["part_no"], r["cm"].strip()): D(r["opening_qty"]) for r in rows["part_opening"] if r["ym"] == ym}


def _counted(rows, day):
    """The lines that the part balances of one day count."""
    return [x for x in _lines(rows) if x[7] != "extra" and day.replace(day=1) <= x[2] <= day]


def test_ageing_takes_the_newest_receipts_first(ledger):
    rows, t = ledger
    balance = P.part_balance(t["part_opening"], t["receipts"], t["issues"], RunPeriod.of(RUN))
    got = {tuple(r) for r in layers.stock_ageing(balance, t["receipts"], RunPeriod.of(RUN)).collect()}
    want = set()
    for key, opening in _openings(rows, "199803").items():
        if opening is None:
            continue
        left = opening + sum(x[4] for x in _counted(rows, RUN) if x[3] == key)
        received = defaultdict(Decimal)
        for source, _, day, k, _, qty, *_ in _lines(rows):
            if source == "receipt" and k == key and day <= RUN and qty and qty > 0:
                received[day] += qty
        for day in sorted(received, reverse=True):
            if left > 0:
                want.add((*key, day, (RUN - day).days, min(left, received[day])))
                left -= received[day]
        if left > 0:
            want.add((*key, None, None, left))
    assert got == want and {None, dt.date(1998, 2, 1)} & {r[2] for r in want}


def test_the_stock_card_runs_from_opening_to_balance(ledger):
    rows, t = ledger
    args = (t["part_opening"], t["receipts"], t["issues"], RunPeriod.of(RUN))
    got = [tuple(r) for r in audit.stock_card(*args).collect()]
    want = set()
    for key, opening in _openings(rows, "199803").items():
        lines = sorted((x for x in _counted(rows, RUN) if x[3] == key),
                       key=lambda x: (x[2], x[6], x[0] == "issue", x[1]))
        want.add((*key, 0, "opening", None, None, 0, opening))
        balance = opening
        for number, (source, entry, day, _, change, *_) in enumerate(lines, 1):
            balance = None if balance is None else balance + change
            want.add((*key, number, source, entry, day, change, balance))
    assert len(got) == len(set(got)) and set(got) == want
    last = {r[:2]: r[7] for r in sorted(got, key=lambda r: r[2])}
    assert last == {(r.part_no, r.cm): r.balance_qty for r in P.part_balance(*args).collect()}


@pytest.mark.parametrize("first, last", [(dt.date(1998, 2, 10), dt.date(1998, 3, 25)), (RUN, RUN)])
def test_late_corrections_equal_two_balances_a_day(ledger, first, last):
    rows, t = ledger
    found = audit.late_stock_corrections(t["part_opening"], t["receipts"], t["issues"], first, last)
    want, day = set(), first
    while day <= last:
        for key, opening in _openings(rows, day.strftime("%Y%m")).items():
            lines = [x for x in _counted(rows, day) if x[3] == key and x[4]]
            late = [x for x in lines if x[6].date() > day]
            if opening is not None and sum(x[4] for x in late):
                now, correction = opening + sum(x[4] for x in lines), sum(x[4] for x in late)
                want.add((day, *key, now - correction, now, correction, len(late)))
        day += dt.timedelta(days=1)
    got = [tuple(r) for r in found.collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("factor", [20, 1.5])
def test_unusual_lines_exceed_the_exact_median(ledger, factor):
    rows, t = ledger
    sizes = defaultdict(list)
    lines = [x for x in _lines(rows) if x[5]]
    for source, _, _, key, _, qty, *_ in lines:
        sizes[source, key].append(abs(qty))
    want = {(x[0], x[1], x[2], *x[3], "W1", x[5], median(sizes[x[0], x[3]])) for x in lines
            if abs(x[5]) >= Decimal(str(factor)) * median(sizes[x[0], x[3]])}
    got = audit.unusual_quantities(L.ledger_intake(t["receipts"], t["issues"]), factor)
    assert want and {tuple(r) for r in got.collect()} == want


def test_empty_ledgers(spark):
    empty = [frame(spark, name, []) for name in ("part_opening", "receipts", "issues")]
    period = RunPeriod.of(RUN)
    assert audit.stock_card(*empty, period).count() == 0
    assert audit.late_stock_corrections(*empty, RUN, RUN).count() == 0
    assert audit.unusual_quantities(L.ledger_intake(*empty[1:]), 20).count() == 0
    assert layers.stock_ageing(P.part_balance(*empty, period), empty[1], period).count() == 0

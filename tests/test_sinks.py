"""Snapshot replacement, the current-stock sync and the configured runner."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.plans import jobs as J
from onhand.sources import schemas, sinks
from onhand.sources.tables import SchemaMismatch, Tables
from tests.builders import frame

RUN = RunPeriod.of(dt.date(1998, 3, 20))
RUN_TS = dt.datetime(1998, 3, 20, 6)


def _snapshot_rows(spark, day, parts):
    return spark.createDataFrame(
        [(day, p, "A", "V1", Decimal(q), "999", RUN_TS) for p, q in parts],
        schemas.PART_STOCK_DAILY)


def _day(spark, target, day):
    return sorted((r.part_no, r.stock_qty) for r in sinks.read_days(
        spark, target, schemas.PART_STOCK_DAILY, "snapshot_date", day).collect())


def test_replace_day_is_idempotent_and_leaves_other_days(spark, scratch_dir):
    target = f"{scratch_dir}/part_stock_daily"
    d19, d20 = dt.date(1998, 3, 19), dt.date(1998, 3, 20)
    sinks.replace_days(_snapshot_rows(spark, d19, [("X1", 1)]), target, day_col="snapshot_date",
                       days=[d19], keep_if_empty=True)
    sinks.replace_days(_snapshot_rows(spark, d20, [("X1", 2)]), target, day_col="snapshot_date",
                       days=[d20], keep_if_empty=True)
    new = _snapshot_rows(spark, d20, [("X1", 5), ("X2", 6)])
    for _ in range(2):
        sinks.replace_days(new, target, day_col="snapshot_date", days=[d20], keep_if_empty=True)
    assert _day(spark, target, d19) == [("X1", Decimal("1"))]
    assert _day(spark, target, d20) == [("X1", Decimal("5")), ("X2", Decimal("6"))]


def test_empty_input_keeps_or_clears_the_day(spark, scratch_dir):
    d20 = dt.date(1998, 3, 20)
    empty = _snapshot_rows(spark, d20, [])
    for keep, expected in [(True, [("X1", Decimal("2"))]), (False, [])]:
        target = f"{scratch_dir}/t_{keep}"
        sinks.replace_days(_snapshot_rows(spark, d20, [("X1", 2)]), target,
                           day_col="snapshot_date", days=[d20], keep_if_empty=True)
        written = sinks.replace_days(empty, target, day_col="snapshot_date", days=[d20],
                                     keep_if_empty=keep)
        assert written == {d20: 0}
        assert _day(spark, target, d20) == expected


def test_unreadable_input_fails_before_the_day_is_touched(spark, scratch_dir, tmp_path):
    target = f"{scratch_dir}/part_stock_daily"
    d20 = dt.date(1998, 3, 20)
    sinks.replace_days(_snapshot_rows(spark, d20, [("X1", 2)]), target, day_col="snapshot_date",
                       days=[d20], keep_if_empty=False)
    # A made-up receipts file with the quantity stored as text, not the declared decimal.
    bad = tmp_path / "extracts"
    spark.createDataFrame([(1, "19980305", "X1", "A", "W1", "12", dt.datetime(1998, 3, 5))],
                          "entry_id bigint, receipt_date string, part_no string, cm string, "
                          "warehouse string, qty string, entry_ts timestamp_ntz") \
        .write.parquet(str(bad / "receipts.parquet"))
    with pytest.raises(SchemaMismatch):
        Tables(spark, str(bad)).receipts
    assert _day(spark, target, d20) == [("X1", Decimal("2"))]


def _sync_inputs(spark):
    opening = frame(spark, "part_opening", [
        {"ym": "199803", "part_no": p, "cm": "A", "division": "D1", "opening_qty": q}
        for p, q in [("X1", "12.5"), ("X2", 0), ("X3", -3), ("X5", None)]])
    current = frame(spark, "part_stock_current", [
        {"part_no": "X1 ", "cm": "A", "stock_qty": 5, "area": "LINE"},
        {"part_no": "X2", "cm": "A", "stock_qty": 9, "area": "LINE"},
        {"part_no": "X4", "cm": "A", "stock_qty": 1, "area": None},
        {"part_no": "X5", "cm": "A", "stock_qty": 7, "area": "LINE"},
    ])
    empty_r = frame(spark, "receipts", [])
    empty_i = frame(spark, "issues", [])
    return opening, current, empty_r, empty_i


@pytest.mark.parametrize("include_zero", [False, True])
def test_sync_updates_inserts_and_keeps(spark, scratch_dir, include_zero):
    opening, current, r, i = _sync_inputs(spark)
    result = J.part_stock_sync(opening, r, i, current, f"{scratch_dir}/cur", RUN, RUN_TS,
                               include_zero)
    after = {r.part_no: r for r in spark.read.parquet(result.target).collect()}
    assert after["X1"].stock_qty == Decimal("12.5") and after["X1"].updated_ts == RUN_TS
    assert after["X1"].area == "LINE"
    assert after["X2"].stock_qty == (Decimal("0") if include_zero else Decimal("9"))
    assert (after["X3"].stock_qty, after["X3"].area, after["X3"].updated_ts) == (
        Decimal("-3"), "PART SUPPLY", None)
    assert after["X4"].stock_qty == Decimal("1")
    assert after["X5"].stock_qty == Decimal("7")          # NULL balance never syncs
    expected = {"updated": 2 if include_zero else 1, "inserted": 1,
                "untouched": 2 if include_zero else 3}
    assert result.counts == expected
    assert result.rows_written == expected["updated"] + expected["inserted"]


def test_sync_actions_and_stale_rows(spark):
    opening, current, r, i = _sync_inputs(spark)
    source = J.sync_source(opening, r, i, RUN)
    merged = J.sync_plan(current, source, RUN_TS)
    actions = {r.part_no: (r.action, r.stock_before, r.stock_after)
               for r in J.sync_actions(merged).collect()}
    assert actions["X1"] == ("updated", Decimal("5"), Decimal("12.5"))
    assert actions["X3"] == ("inserted", None, Decimal("-3"))
    assert actions["X4"] == ("untouched", Decimal("1"), Decimal("1"))
    from onhand.operators import parts as P

    bal = P.part_balance(opening, r, i, RUN)
    stale = sorted(r.part_no for r in J.stale_current_stock(current, bal).collect())
    assert stale == ["X2", "X5"]
    assert all(actions[p][0] == "untouched" for p in stale)


def test_empty_source_changes_nothing(spark, scratch_dir):
    opening, current, r, i = _sync_inputs(spark)
    none_open = opening.where(F.lit(False))
    result = J.part_stock_sync(none_open, r, i, current, f"{scratch_dir}/cur", RUN, RUN_TS)
    assert result.counts == {"updated": 0, "inserted": 0, "untouched": 4}


def test_configured_runner_runs_only_the_first_enabled_job(spark, scratch_dir):
    opening, current, r, i = _sync_inputs(spark)

    class T:
        part_opening, part_stock_current, receipts, issues = opening, current, r, i
        part_catalog = frame(spark, "part_catalog", [])

    targets = {"realtime": f"{scratch_dir}/cur", "morning": f"{scratch_dir}/daily",
               "goods": f"{scratch_dir}/goods"}
    out = J.run_configured(spark, T, {"realtime": False, "morning": True, "goods": True}, RUN,
                           RUN_TS, targets)
    rows = {r.job: (r.ran, r.rows_written) for r in out.collect()}
    assert rows == {"realtime": (False, 0), "morning": (True, 4), "goods": (False, 0)}
    assert not sinks.path_exists(spark, targets["goods"])
    assert not sinks.path_exists(spark, targets["realtime"])
    none = J.run_configured(spark, T, {}, RUN, RUN_TS, targets)
    assert [r.ran for r in none.collect()] == [False, False, False]


def test_morning_snapshot_writes_zero_for_null_balance(spark, scratch_dir):
    opening, current, r, i = _sync_inputs(spark)
    catalog = frame(spark, "part_catalog", [])
    target = f"{scratch_dir}/daily"
    res = J.morning_part_snapshot(opening, r, i, catalog, target, RUN, RUN_TS)
    rows = {x.part_no: x for x in sinks.read_days(spark, target, schemas.PART_STOCK_DAILY,
                                                   "snapshot_date", RUN.run_date).collect()}
    assert res.rows_written == 4
    assert rows["X5"].stock_qty == Decimal("0") and rows["X5"].supplier_code == ""
    assert rows["X3"].stock_qty == Decimal("-3") and rows["X1"].revision == "999"


def test_model_snapshot_clears_the_day_and_sets_aside_rows_without_model(spark, scratch_dir):
    target = f"{scratch_dir}/goods"
    models = frame(spark, "models", [{"model_code": "K", "model": "M1", "model_type": "ABC",
                                      "status": "ACTIVE"}])
    sb = frame(spark, "stock_balance", [
        {"company": "C1", "ym": "199803", "site": "S0", "model": "M1", "opening_qty": 3},
        {"company": "C1", "ym": "199803", "site": "S0", "model": None, "opening_qty": 3}])
    empty_a = frame(spark, "assortments", [])
    empty_d = frame(spark, "deliveries", [])
    res = J.model_snapshot(models, sb, empty_a, empty_d, target, RUN, RUN_TS)
    assert res.counts == {"processed": 1, "set_aside": 1}
    none = models.where(F.lit(False))
    res = J.model_snapshot(none, sb, empty_a, empty_d, target, RUN, RUN_TS)
    assert res.rows_written == 0
    assert sinks.read_days(spark, target, schemas.MODEL_STOCK_DAILY, "snapshot_date",
                           RUN.run_date).count() == 0


def test_append_rows_stamps_audit_columns(spark, scratch_dir):
    target = f"{scratch_dir}/appended"
    rows = spark.createDataFrame([("X1", Decimal("1.5"))], "part_no string, stock_qty decimal(18,4)")
    for _ in range(2):
        sinks.append_rows(rows, target, {"created_by": F.lit("BATCH"),
                                         "created_ts": F.lit(RUN_TS).cast("timestamp_ntz")})
    got = [tuple(r) for r in spark.read.parquet(target).collect()]
    assert got == [("X1", Decimal("1.5"), "BATCH", RUN_TS)] * 2


def test_upsert_keeps_the_largest_source_row_per_key(spark):
    target = spark.createDataFrame([("X1", Decimal(5))], "k string, v decimal(28,4)")
    source = spark.createDataFrame([("X1", Decimal(7)), ("X1", Decimal(9)), ("X2", Decimal(1)),
                                    ("X2", Decimal(3))], "k string, v decimal(28,4)")
    out = sinks.upsert(target, source, ["k"], on_update={"v": F.col("s_v")},
                       on_insert={"v": F.col("s_v")}, order_by=F.col("v"))
    assert sorted((r.k, r.v, r.action) for r in out.collect()) == [
        ("X1", Decimal(9), "updated"), ("X2", Decimal(3), "inserted")]


def test_split_rejects_names_the_first_failing_rule(spark):
    from onhand.operators.checks import split_rejects

    df = spark.createDataFrame([(None, None), ("M", None), ("M", 1)], "model string, qty int")
    out = split_rejects(df, [("null_model", F.col("model").isNull()),
                             ("null_qty", F.col("qty").isNull())])
    assert [r.reject_reason for r in out.collect()] == ["null_model", "null_qty", None]

"""Streaming jobs over files arriving in several batches, with a stop and restart between.

The final tables must equal the batch jobs over all rows: copies across batches count once,
late lines are never dropped, and a restart neither loses nor repeats lines.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.operators import goods as G
from onhand.operators import ledger as L
from onhand.operators import parts as P
from onhand.plans import jobs as J
from onhand.sources.tables import Tables
from onhand.streaming import ledger as S
from tests.helpers import assert_same_rows

RUN = RunPeriod.of(dt.date(2026, 3, 20))
PARTS = 4


def _split(df, column: str, parts: int) -> list:
    """``df`` split into ``parts`` frames by a hash of ``column``."""
    return [df.where(F.pmod(F.xxhash64(column), F.lit(parts)) == k) for k in range(parts)]


def _write_batches(pieces, folder: str, upto: range) -> None:
    """Each piece arrives as new files in the watched folder."""
    for k in upto:
        pieces[k].coalesce(1).write.mode("append").parquet(folder)


def _drip(spark, base_dir: str, scratch: str, table: str):
    """Copies of a table's rows, split into ``PARTS`` arrival files, plus an extra copy of some
    lines (same entry) arriving in a later file."""
    df = Tables(spark, base_dir).get(table)
    if "entry_id" in df.columns:
        again = df.where(F.col("entry_id") % 50 == 0)
        pieces = _split(df, "entry_id", PARTS - 1) + [again]
    else:
        pieces = _split(df, "assort_ts", PARTS)
    return pieces


@pytest.fixture()
def folders(tmp_path):
    src = tmp_path / "incoming"
    return str(src / "receipts"), str(src / "issues"), str(src / "assortments"), \
        S.StreamPaths(str(tmp_path / "job"))


def _run_in_two_sessions(start, write_first, write_rest):
    write_first()
    start().awaitTermination()
    write_rest()
    start().awaitTermination()


def test_ledger_ingest_and_alerts_survive_a_restart(spark, sf0001, folders):
    rdir, idir, _, paths = folders
    rp = _drip(spark, sf0001, rdir, "receipts")
    ip = _drip(spark, sf0001, idir, "issues")
    alert_paths = S.StreamPaths(paths.root + "-alerts")

    def first():
        _write_batches(rp, rdir, range(0, 2))
        _write_batches(ip, idir, range(0, 2))

    def rest():
        _write_batches(rp, rdir, range(2, PARTS))
        _write_batches(ip, idir, range(2, PARTS))

    def start():
        S.start_late_line_alerts(spark, rdir, idir, alert_paths, 1, available_now=True,
                                 max_files_per_trigger=1).awaitTermination()
        return S.start_ledger_ingest(spark, rdir, idir, paths, available_now=True,
                                     max_files_per_trigger=1)

    _run_in_two_sessions(start, first, rest)
    t = Tables(spark, sf0001)
    expected = L.ledger_intake(t.receipts, t.issues)
    got = S.read_movements(spark, paths)
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect(), "ingest")
    q_expected = L.ledger_validation(t.receipts, t.issues)
    q_got = S.read_quarantine(spark, paths)
    assert_same_rows(q_got.columns, q_got.collect(), q_expected.columns, q_expected.collect(),
                     "quarantine")
    a_expected = L.late_ledger_entries(expected, 1)
    a_got = S.read_alerts(spark, alert_paths)
    assert_same_rows(a_got.columns, a_got.collect(), a_expected.columns, a_expected.collect(),
                     "alerts")


def test_streaming_balance_and_sync_equal_the_batch_jobs(spark, sf0001, folders):
    rdir, idir, _, paths = folders
    rp = _drip(spark, sf0001, rdir, "receipts")
    ip = _drip(spark, sf0001, idir, "issues")
    t = Tables(spark, sf0001)

    def first():
        _write_batches(rp, rdir, range(0, 2))
        _write_batches(ip, idir, range(0, 1))

    def rest():
        _write_batches(rp, rdir, range(2, PARTS))
        _write_batches(ip, idir, range(1, PARTS))

    def start():
        return S.start_part_stock_sync(spark, t.part_opening, t.part_stock_current, rdir, idir,
                                       paths, RUN, available_now=True, max_files_per_trigger=1)

    _run_in_two_sessions(start, first, rest)
    expected = P.part_balance(t.part_opening, t.receipts, t.issues, RUN)
    got = S.read_part_balance(spark, t.part_opening, paths, RUN)
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect(), "balance")

    synced = S.read_current_stock(spark, paths, t.part_stock_current)
    source = J.sync_source(t.part_opening, t.receipts, t.issues, RUN, include_zero=True)
    batch = J.sync_plan(t.part_stock_current, source, dt.datetime(2026, 3, 20, 6))
    cols = ["part_no", "cm", "stock_qty", "area"]
    assert_same_rows(cols, synced.select(*cols).collect(), cols, batch.select(*cols).collect(),
                     "sync")


def test_a_batch_writes_only_the_stock_it_changes(spark, sf0001, folders):
    rdir, idir, _, paths = folders
    t = Tables(spark, sf0001)
    one = P.part_balance(t.part_opening, t.receipts, t.issues, RUN).where("balance_qty > 0").first()
    line = t.receipts.limit(1).select(
        F.lit(-1).cast("long").alias("entry_id"), F.lit("20260319").alias("receipt_date"),
        F.lit(one.part_no).alias("part_no"), F.lit(one.cm).alias("cm"), "warehouse",
        F.lit(5).cast("decimal(18,4)").alias("qty"), "entry_ts")

    def run():
        S.start_part_stock_sync(spark, t.part_opening, t.part_stock_current, rdir, idir, paths, RUN,
                                available_now=True).awaitTermination()

    t.receipts.write.parquet(rdir)
    t.issues.write.parquet(idir)
    run()
    before = {r[:2]: r.stock_qty for r in S.read_current_stock(spark, paths, t.part_stock_current).collect()}
    line.write.mode("append").parquet(rdir)
    run()
    written = spark.read.parquet(paths.output("changes")).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert written[0]["count"] > 50 and written[-1]["count"] == 1
    after = {r[:2]: r.stock_qty for r in S.read_current_stock(spark, paths, t.part_stock_current).collect()}
    assert after == before | {(one.part_no, one.cm): one.balance_qty + 5}


def test_a_bad_file_that_arrives_later_fails_its_batch(spark, sf0001, folders):
    rdir, idir, _, paths = folders
    t = Tables(spark, sf0001)
    t.receipts.limit(20).write.parquet(rdir)
    t.issues.limit(20).write.parquet(idir)
    query = S.start_ledger_ingest(spark, rdir, idir, paths, processing_time="1 second")
    query.processAllAvailable()
    before = S.read_movements(spark, paths).count() + S.read_quarantine(spark, paths).count()
    assert before > 30
    t.receipts.drop("cm").limit(30).write.mode("append").parquet(rdir)
    with pytest.raises(Exception, match="receipts .*part-"):
        query.processAllAvailable()
    assert S.read_movements(spark, paths).count() + S.read_quarantine(spark, paths).count() == before


def test_streams_keep_their_state_in_rocksdb(spark, sf0001, folders):
    _, _, adir, paths = folders
    Tables(spark, sf0001).assortments.write.parquet(adir)
    setting = "spark.sql.streaming.stateStore.providerClass"
    own = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(setting)
    spark.conf.set(setting, own)
    try:
        query = S.start_model_movements(spark, adir, paths, RUN, available_now=True)
        query.awaitTermination()
        assert spark.conf.get(setting) == own
    finally:
        spark.conf.set(setting, before)
    assert any("rocksdb" in name.lower() for state in query.lastProgress["stateOperators"]
               for name in state["customMetrics"])


def test_streaming_model_movements_count_every_row_once(spark, sf0001, folders):
    _, _, adir, paths = folders
    pieces = _drip(spark, sf0001, adir, "assortments")

    def start():
        return S.start_model_movements(spark, adir, paths, RUN, available_now=True,
                                       max_files_per_trigger=1)

    _run_in_two_sessions(start, lambda: _write_batches(pieces, adir, range(0, 2)),
                         lambda: _write_batches(pieces, adir, range(2, PARTS)))
    expected = G.assortment_movements(Tables(spark, sf0001).assortments, RUN)
    got = S.read_model_movements(spark, paths)
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect(), "moves")

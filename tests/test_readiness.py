"""Whether extracts have arrived, also when a source cannot be read."""

from __future__ import annotations

import datetime as dt

import pytest

from onhand.functions.dates import RunPeriod
from onhand.plans import runs
from onhand.plans.readiness import extract_readiness
from onhand.sources.tables import SchemaMismatch, UnreadableSource, read_table
from tests.builders import frame, receipt

RUN = RunPeriod.of(dt.date(1998, 3, 20))


def test_each_table_comes_from_its_own_place(spark, tmp_path):
    folder = lambda name: str(tmp_path / name / "rows")
    rows = [receipt(text, "P", "", "W1", 1) for text in (" 19980301 ", "19980305", "19980321", "19980231", "x")]
    frame(spark, "receipts", rows + rows[:1]).write.parquet(folder("receipts"))
    frame(spark, "part_opening", [{"ym": "199802", "part_no": "P", "cm": ""}]).write.parquet(folder("part_opening"))
    frame(spark, "models", []).write.parquet(folder("models"))
    found = extract_readiness(spark, {n: {"path": folder(n)} for n in ("receipts", "part_opening", "models")}, RUN)
    assert {tuple(r) for r in found.collect()} == {
        ("receipts", 6, 3, dt.date(1998, 3, 5), True), ("part_opening", 1, 0, None, False), ("models", 0, 0, None, False)}


def test_an_unreadable_source_is_named(spark, sf0001, tmp_path):
    with pytest.raises(UnreadableSource, match="transfers"):
        runs.extract_readiness(spark, sf0001, sources={"transfers": {"path": str(tmp_path / "missing")}})
    # A made-up file that is cut short, as a broken copy leaves it.
    broken = tmp_path / "models.parquet"
    broken.write_bytes(b"PAR1 cut short")
    with pytest.raises(UnreadableSource, match="models"):
        runs.extract_readiness(spark, sf0001, sources={"models": {"path": str(broken)}})


def test_a_later_file_without_a_column_is_refused(spark, sf0001, tmp_path):
    path = str(tmp_path / "receipts")
    read_table(spark, sf0001, "receipts").limit(3).write.parquet(path)
    read_table(spark, sf0001, "receipts").drop("cm").limit(3).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="part-"):
        runs.extract_readiness(spark, sf0001, sources={"receipts": {"path": path}})

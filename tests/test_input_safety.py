"""Inputs and run times that once went wrong without a word."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from onhand.__main__ import parse_value
from onhand.functions.convert import convert_columns
from onhand.functions.dates import wall_time
from onhand.operators.checks import DIMENSION_KEYS, dimension_key_conflicts
from onhand.plans import jobs as J
from onhand.functions.dates import RunPeriod
from onhand.sources import sinks
from onhand.sources.tables import SchemaMismatch, Tables, read_sources, read_table
from onhand.streaming.ledger import read_stream


def test_a_part_file_with_another_schema_fails_batch_and_stream(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/receipts.parquet"
    receipts = read_table(spark, sf0001, "receipts").limit(20)
    receipts.write.parquet(path)
    assert read_table(spark, scratch_dir, "receipts").count() == 20
    receipts.drop("cm").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="part-"):
        read_table(spark, scratch_dir, "receipts")
    with pytest.raises(SchemaMismatch, match="part-"):
        read_stream(spark, path, "receipts")


def test_run_times_do_not_shift_with_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        text = spark.range(1).select(wall_time(dt.datetime(2026, 3, 20, 6)).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2026-03-20 06:00:00"


def test_an_unreadable_input_leaves_the_old_model_snapshot(spark, sf0001, scratch_dir):
    t, day = Tables(spark, sf0001), RunPeriod.of(dt.date(2026, 3, 20))
    run = lambda deliveries: J.model_snapshot(
        t.models, t.stock_balance, t.assortments, deliveries, f"{scratch_dir}/target", day,
        dt.datetime(2026, 3, 20, 6))
    run(t.deliveries)
    before = sorted(map(str, spark.read.parquet(f"{scratch_dir}/target").collect()))
    # ``updated_ts`` is read only for the rows set aside.
    broken = t.deliveries.withColumn("items", F.transform("items", lambda i: i.withField(
        "updated_ts", F.raise_error(F.lit("unreadable")).cast("timestamp_ntz"))))
    with pytest.raises(Exception, match="unreadable"):
        run(broken)
    assert sorted(map(str, spark.read.parquet(f"{scratch_dir}/target").collect())) == before


def test_null_and_blank_codes_are_different_keys(spark, sf0001):
    t = Tables(spark, sf0001)
    tables = {name: t.get(name) for name in DIMENSION_KEYS}
    row = t.part_master.limit(1).drop("part_no", "cm")
    make = lambda cm: row.select(F.lit("P9").alias("part_no"), F.lit(cm).cast("string").alias("cm"),
                                 "*")
    tables["part_master"] = make(None).unionByName(make(" "))
    found = dimension_key_conflicts(tables).where("table_name = 'part_master'")
    assert found.count() == 0


def test_numbers_too_large_for_a_decimal_are_flagged(spark):
    frame = spark.createDataFrame([("1" * 20,), ("1,234.5",)], "v string")
    assert [r["v_defaulted"] for r in convert_columns(frame, {"v": "decimal"}).collect()] == [
        True, False]


def test_command_line_values_follow_the_declared_type():
    assert parse_value("202602", "str") == "202602"
    assert parse_value("S0", "Sequence[str]") == ["S0"]
    assert parse_value("2026-03-20", "dt.date") == dt.date(2026, 3, 20)
    assert parse_value("2026-03-20T06:00", "dt.datetime | None") == dt.datetime(2026, 3, 20, 6)
    assert parse_value("False", "bool") is False and parse_value("3", "int") == 3


def test_tables_of_two_folders_join(spark, sf0001, scratch_dir):
    read_table(spark, sf0001, "models").limit(5).write.parquet(f"{scratch_dir}/models.parquet")
    found = read_sources(spark, {"models": {"path": f"{scratch_dir}/models.parquet"},
                                 "stock_balance": {"path": f"{sf0001}/stock_balance.parquet"}})
    joined = found["stock_balance"].join(found["models"], "model", "left_semi")
    assert found["models"].count() == 5 and 0 < joined.count() < found["stock_balance"].count()

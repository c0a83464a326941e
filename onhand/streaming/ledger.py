"""Structured Streaming versions of the ledger jobs.

Receipts, issues and assortments arrive as parquet files. Every job:

* reads its files with the declared schema, against which every file is checked before a batch
  is written,
* keeps lines without a lateness cutoff: there is no watermark, so back-dated lines always
  count; deduplication state (``dropDuplicates`` on ``(source, entry_id)``) and aggregation
  state live in the checkpoint, which also records the files already processed,
* writes each micro-batch to its own ``batch_id=N`` folder with overwrite, so a batch
  replayed after a failure replaces its own output instead of adding to it.

Aggregating jobs write a change log (the updated rows of each batch); readers take the
latest row per key. State is kept in RocksDB, since deduplication keeps one entry per ledger line
ever seen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from onhand.functions.dates import RunPeriod, in_month, parse_yyyymmdd, wall_time
from onhand.functions.keys import key_ok, trim_text
from onhand.operators import goods as G
from onhand.operators import ledger as L
from onhand.operators import parts as P
from onhand.sources import schemas, sinks
from onhand.sources.tables import check_files
from onhand.sources.versions import VersionedTable

BATCH = "batch_id"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    fs, p = sinks.hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def _has_files(spark: SparkSession, path: str) -> bool:
    fs, p = sinks.hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    return any(not st.getPath().getName().startswith(("_", "."))
               for st in fs.listStatus(p) if st.isFile())


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one extract with its declared schema.

    Files already present are checked against the declared schema before the stream starts.
    """
    declared = schemas.INPUTS[table]
    if _has_files(spark, path):
        check_files(spark, path, declared, table)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint and outputs (a shared folder)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, write, paths: StreamPaths, output_mode: str, available_now: bool,
           processing_time: str | None, sources: dict[str, str]) -> StreamingQuery:
    """Start a stream whose ``sources`` (table to path) are checked before each batch is written.

    A file that arrived since the last batch with other columns or types fails the batch before
    anything of it is written. State is kept in RocksDB, on disk, whatever the session's setting.
    """
    spark = df.sparkSession

    def checked(batch: DataFrame, batch_id: int) -> None:
        for table, path in sources.items():
            if _has_files(spark, path):
                check_files(spark, path, schemas.INPUTS[table], table)
        write(batch, batch_id)

    w = (df.writeStream.outputMode(output_mode).foreachBatch(checked)
         .option("checkpointLocation", paths.checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=processing_time or "1 minute")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)        # a stream takes the settings it is started with
    try:
        return w.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every batch folder of a stream output, without the batch column."""
    if not sinks.path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop(BATCH)


def latest_per_key(spark: SparkSession, root: str, keys: list[str], schema) -> DataFrame:
    """The newest row per key of a change log written batch by batch."""
    if not sinks.path_exists(spark, root):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(root)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- ledger ingest

def ledger_lines_stream(spark: SparkSession, receipts_path: str, issues_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    r = read_stream(spark, receipts_path, "receipts", max_files_per_trigger)
    i = read_stream(spark, issues_path, "issues", max_files_per_trigger)
    return L.raw_lines(r, i)


def _typed_with_reason(lines: DataFrame) -> DataFrame:
    return lines.select(
        "source", "entry_id", parse_yyyymmdd("date_text").alias("movement_date"),
        trim_text("part_no").alias("part_no"), trim_text("cm").alias("cm"),
        trim_text("warehouse").alias("warehouse"), "qty",
        trim_text("reject_flag").alias("reject_flag"), "ledger", "entry_ts",
        L.failure_reason().alias("reason"))


MOVEMENT_COLUMNS = [f.name for f in schemas.MOVEMENTS]


def start_ledger_ingest(spark: SparkSession, receipts_path: str, issues_path: str,
                        paths: StreamPaths, *, available_now: bool = False,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append arriving lines to the movement table once each; failed lines go to quarantine.

    Each batch is written in one pass to ``lines`` under ``paths``, parted into both tables.
    """
    lines = _typed_with_reason(ledger_lines_stream(spark, receipts_path, issues_path,
                                                   max_files_per_trigger))
    once = lines.dropDuplicates(["source", "entry_id"])
    out = paths.output("lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        table = F.when(F.col("reason").isNull(), "movements").otherwise("quarantine")
        (batch.withColumn("table", table).write.mode("overwrite").partitionBy("table")
         .parquet(_batch_folder(out, batch_id)))

    return _start(once, write, paths, "append", available_now, processing_time,
                  {"receipts": receipts_path, "issues": issues_path})


def _read_lines(spark: SparkSession, paths: StreamPaths, table: str, schema) -> DataFrame:
    if not sinks.path_exists(spark, paths.output("lines")):
        return spark.createDataFrame([], schema)
    lines = read_batches(spark, paths.output("lines"), schema)
    return lines.where(F.col("table") == table).select(*schema.fieldNames())


def read_movements(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_lines(spark, paths, "movements", schemas.MOVEMENTS)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_lines(spark, paths, "quarantine", schemas.QUARANTINE)


# ---------------------------------------------------------------- late-line alerts

LATE_COLUMNS = ["source", "entry_id", "movement_date", "entry_date", "delay_days",
                "crosses_month", "part_no", "cm", "qty"]


def start_late_line_alerts(spark: SparkSession, receipts_path: str, issues_path: str,
                           paths: StreamPaths, min_delay_days: int = 1, *,
                           available_now: bool = False, processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert once per ledger line booked at least ``min_delay_days`` after its movement date."""
    lines = _typed_with_reason(ledger_lines_stream(spark, receipts_path, issues_path,
                                                   max_files_per_trigger))
    # Late lines are chosen first, so the state holds only their ids.
    alerts = L.late_ledger_entries(lines.where(F.col("reason").isNull()), min_delay_days) \
        .dropDuplicates(["source", "entry_id"])
    out = paths.output("alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LATE_COLUMNS).write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return _start(alerts, write, paths, "append", available_now, processing_time,
                  {"receipts": receipts_path, "issues": issues_path})


def read_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = ("source string, entry_id bigint, movement_date date, entry_date date, "
              "delay_days int, crosses_month boolean, part_no string, cm string, "
              "qty decimal(18,4)")
    return read_batches(spark, paths.output("alerts"), schema)


# ---------------------------------------------------------------- month-to-date part balances

TOTALS_SCHEMA = "part_no string, cm string, received_qty decimal(28,4), issued_qty decimal(28,4)"


def part_totals_stream(spark: SparkSession, receipts_path: str, issues_path: str,
                       period: RunPeriod, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running month-to-date totals per part, each ledger line counted once."""
    lines = ledger_lines_stream(spark, receipts_path, issues_path, max_files_per_trigger)
    d = parse_yyyymmdd("date_text")
    mtd = lines.where(d.isNotNull() & (d >= F.lit(period.month_start))
                      & (d <= F.lit(period.run_date)) & key_ok())
    once = mtd.select("source", "entry_id", trim_text("part_no").alias("part_no"),
                      trim_text("cm").alias("cm"), "qty", "ledger") \
        .dropDuplicates(["source", "entry_id"])
    is_r = F.col("source") == L.RECEIPT
    is_main = (F.col("source") == L.ISSUE) & (F.col("ledger") == L.MAIN)
    return once.groupBy("part_no", "cm").agg(
        F.coalesce(F.sum(F.when(is_r, F.col("qty"))), F.lit(0)).cast(schemas.SUM_QTY)
        .alias("received_qty"),
        F.coalesce(F.sum(F.when(is_main, F.col("qty"))), F.lit(0)).cast(schemas.SUM_QTY)
        .alias("issued_qty"))


def start_part_balance(spark: SparkSession, receipts_path: str, issues_path: str,
                       paths: StreamPaths, period: RunPeriod, *, available_now: bool = False,
                       processing_time: str | None = None,
                       max_files_per_trigger: int | None = None,
                       on_batch=None) -> StreamingQuery:
    """Keep month-to-date part totals current; each batch logs the parts it changed."""
    totals = part_totals_stream(spark, receipts_path, issues_path, period,
                                max_files_per_trigger)
    log = paths.output("totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(log, batch_id))
        if on_batch is not None:
            on_batch(batch, batch_id)

    return _start(totals, write, paths, "update", available_now, processing_time,
                  {"receipts": receipts_path, "issues": issues_path})


def read_part_balance(spark: SparkSession, part_opening: DataFrame, paths: StreamPaths,
                      period: RunPeriod) -> DataFrame:
    """Current balances: openings of the run month joined to the latest streamed totals."""
    totals = latest_per_key(spark, paths.output("totals"), ["part_no", "cm"], TOTALS_SCHEMA)
    return _balances(P.opening_balance(part_opening, period), totals)


def _balances(opening: DataFrame, totals: DataFrame) -> DataFrame:
    j = opening.join(totals, ["part_no", "cm"], "left")
    rec = F.coalesce(F.col("received_qty"), F.lit(0))
    iss = F.coalesce(F.col("issued_qty"), F.lit(0))
    q = schemas.SUM_QTY
    return j.select("part_no", "cm", "division", "opening_qty", rec.cast(q).alias("received_qty"),
                    iss.cast(q).alias("issued_qty"),
                    (F.col("opening_qty") + rec - iss).cast(q).alias("balance_qty"))


# ---------------------------------------------------------------- current-stock sync

def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    fs, p = sinks.hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def start_part_stock_sync(spark: SparkSession, part_opening: DataFrame, current: DataFrame,
                          receipts_path: str, issues_path: str, paths: StreamPaths,
                          period: RunPeriod, *, available_now: bool = False,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """After every batch, upsert the parts whose balance changed into the current-stock table.

    Zero balances are written too. The first batch covers every opening key. ``current`` is written
    once, before the first batch. After that each batch writes only the rows it changes, to its own
    ``changes/batch_id=N``, and readers take the newest row per key; nothing is ever deleted. A
    replayed batch writes the same changes again.
    """
    from onhand.plans import jobs as J

    opening = P.opening_balance(part_opening, period)
    changes, totals_log = paths.output("changes"), paths.output("totals")
    table = VersionedTable(spark, paths.output("start"))
    J.start_stock_table(table, current)
    known = table.read().select("part_no", "cm", "area", F.lit(True).alias("known"))

    def sync(batch: DataFrame, batch_id: int) -> None:
        # Update mode logs exactly the parts this batch changed, with their new totals.
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(_batch_folder(totals_log, batch_id))
        is_first = not any(b < batch_id for b in _batch_ids(spark, changes))
        keys = opening if is_first else opening.join(totals.select("part_no", "cm"),
                                                     ["part_no", "cm"], "left_semi")
        changed = _balances(keys, totals).where(F.col("balance_qty").isNotNull())
        (changed.join(known, ["part_no", "cm"], "left").select(
            "part_no", "cm", F.col("balance_qty").alias("stock_qty"),
            F.when(F.col("known"), F.col("area")).otherwise(J.NEW_PART_AREA).alias("area"),
            wall_time(dt.datetime.now()).alias("updated_ts"))
         .write.mode("overwrite").parquet(_batch_folder(changes, batch_id)))

    return start_part_balance(spark, receipts_path, issues_path, paths, period,
                              available_now=available_now, processing_time=processing_time,
                              max_files_per_trigger=max_files_per_trigger, on_batch=sync)


def read_current_stock(spark: SparkSession, paths: StreamPaths, current: DataFrame) -> DataFrame:
    """The current-stock table: its start and the newest change of each key.

    Before the stream has started it is ``current``.
    """
    from onhand.plans import jobs as J

    table = VersionedTable(spark, paths.output("start"))
    if table.current() is None:
        return J.current_by_key(current)
    rows = table.read().select(*J.SYNCED_COLUMNS, F.lit(-1).alias(BATCH))
    if sinks.path_exists(spark, paths.output("changes")):
        rows = rows.unionByName(spark.read.parquet(paths.output("changes")))
    return sinks.first_per_key(rows, ["part_no", "cm"], F.col(BATCH)).select(*J.SYNCED_COLUMNS)


# ---------------------------------------------------------------- finished-goods movements

MOVEMENT_TOTALS_SCHEMA = ("movement_date date, direction string, model string, "
                          "pallet_type string, qty decimal(28,4)")


def start_model_movements(spark: SparkSession, assortments_path: str, paths: StreamPaths,
                          period: RunPeriod, company: str = G.DEFAULT_COMPANY, *,
                          available_now: bool = False, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the month's assortment totals per day, direction, model and pallet type current.

    Every arriving row counts (the extract has no line key); the checkpoint makes sure a
    file is processed once across restarts.
    """
    rows = read_stream(spark, assortments_path, "assortments", max_files_per_trigger)
    rows = rows.where((F.col("company") == F.lit(company)) & F.col("model").isNotNull()
                      & F.col("pallet_no").isNotNull() & in_month("assort_ts", period))
    totals = rows.groupBy(F.to_date("assort_ts").alias("movement_date"), "direction",
                          trim_text("model").alias("model"), "pallet_type").agg(
        F.sum("qty").cast(schemas.SUM_QTY).alias("qty"))
    log = paths.output("totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(log, batch_id))

    return _start(totals, write, paths, "update", available_now, processing_time,
                  {"assortments": assortments_path})


def read_model_movements(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_per_key(spark, paths.output("totals"),
                          ["movement_date", "direction", "model", "pallet_type"],
                          MOVEMENT_TOTALS_SCHEMA)

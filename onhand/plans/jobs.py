"""The three scheduled jobs and their helpers: morning snapshot, current-stock sync and
finished-goods snapshot, plus the backfill of morning snapshots and the configured runner.

Every job builds one lazy plan, stages its rows, then replaces or versions its target;
counts come from ``Observation`` metrics gathered during the write, not from extra jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod, wall_time
from onhand.functions.keys import trim_text
from onhand.operators import catalog as C
from onhand.operators import goods as G
from onhand.operators import history as H
from onhand.operators import ledger as L
from onhand.operators import parts as P
from onhand.session import new_run_dir
from onhand.sources import schemas
from onhand.sources import sinks
from onhand.sources.versions import VERSION, VersionedTable

# Revision stamped on morning snapshot rows.
SNAPSHOT_REVISION = "999"
# Area given to parts new to the current-stock table.
NEW_PART_AREA = "PART SUPPLY"
MODEL_SNAPSHOT_CREATOR = "BATCH"
# The hour the morning job runs; a backfilled day is stamped with it.
MORNING_RUN_HOUR = 6


@dataclass
class JobResult:
    """What a job wrote: its target, rows written and named counts."""

    job: str
    target: str
    rows_written: int
    counts: dict[str, int] = field(default_factory=dict)


def _q(col: Column) -> Column:
    return col.cast(schemas.SUM_QTY)


# ---------------------------------------------------------------- morning part snapshot

def part_snapshot_rows(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                       part_catalog: DataFrame, period: RunPeriod,
                       run_ts: dt.datetime) -> DataFrame:
    """Today's snapshot rows: one per reported part, zeros and negatives included.

    A NULL balance is written as 0 and a missing supplier as ``''``.
    """
    bal = P.part_balance(part_opening, receipts, issues, period)
    cat = C.catalog_by_part(part_catalog, "suppliers")
    j = bal.join(cat, "part_no", "left")
    code = C.best_supplier_code(F.col("suppliers"), F.col("division"), period)
    return j.select(F.lit(period.run_date).alias("snapshot_date"), "part_no", "cm",
                    F.coalesce(code, F.lit("")).alias("supplier_code"),
                    _q(F.coalesce(F.col("balance_qty"), F.lit(0))).alias("stock_qty"),
                    F.lit(SNAPSHOT_REVISION).alias("revision"),
                    wall_time(run_ts).alias("inserted_ts"))


def morning_part_snapshot(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                          part_catalog: DataFrame, target: str, period: RunPeriod,
                          run_ts: dt.datetime) -> JobResult:
    """Replace the run date's slice of ``part_stock_daily``; an empty result keeps the old slice."""
    rows = part_snapshot_rows(part_opening, receipts, issues, part_catalog, period, run_ts)
    written = sinks.replace_days(rows, target, day_col="snapshot_date", days=[period.run_date],
                                 keep_if_empty=True)
    n = written[period.run_date]
    return JobResult("morning", target, n, {"written": n})


def snapshot_backfill(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                      part_catalog: DataFrame, target: str, first: dt.date,
                      last: dt.date) -> JobResult:
    """Rebuild the morning snapshots of every day ``first..last`` in one pass.

    Equals running the morning job once per day (run time 06:00 of that day): each day uses
    its own month's opening, its lines from the month start and the supplier valid that day.
    Days outside the range, and days without rows, keep their old slices.
    """
    daily = H.daily_balances(part_opening, receipts, issues, first, last)
    cat = C.catalog_by_part(part_catalog, "suppliers")
    j = daily.join(cat, "part_no", "left")
    code = C.best_supplier_code(F.col("suppliers"), F.col("division"), F.col("stock_date"))
    inserted = F.timestamp_add("HOUR", F.lit(MORNING_RUN_HOUR), F.col("stock_date").cast("timestamp_ntz"))
    rows = j.select(F.col("stock_date").alias("snapshot_date"), "part_no", "cm",
                    F.coalesce(code, F.lit("")).alias("supplier_code"),
                    _q(F.coalesce(F.col("balance_qty"), F.lit(0))).alias("stock_qty"),
                    F.lit(SNAPSHOT_REVISION).alias("revision"), inserted.alias("inserted_ts"))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    written = sinks.replace_days(rows, target, day_col="snapshot_date", days=days,
                                 keep_if_empty=True)
    total = sum(written.values())
    return JobResult("backfill", target, total, {"days": len(days), "written": total})


# ---------------------------------------------------------------- current-stock sync

def sync_source(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                period: RunPeriod, include_zero: bool = False) -> DataFrame:
    """Balances to upsert: non-NULL, and non-zero unless ``include_zero``."""
    bal = P.part_balance(part_opening, receipts, issues, period)
    return P.nonzero_balances(bal, include_zero).select("part_no", "cm", "balance_qty")


def current_by_key(current: DataFrame) -> DataFrame:
    """The current-stock table with trimmed keys; no row is dropped."""
    return current.select(trim_text("part_no").alias("part_no"), trim_text("cm").alias("cm"),
                          _q(F.col("stock_qty")).alias("stock_qty"), "area", "updated_ts")


def sync_plan(current: DataFrame, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The current-stock table after the sync, with ``action`` and the stock before.

    Known keys get the new balance and ``updated_ts = run_ts`` (area kept); new keys are
    inserted with area ``PART SUPPLY`` and no update time; other rows stay untouched.
    """
    return sinks.upsert(
        current_by_key(current), source, ["part_no", "cm"],
        on_update={"stock_qty": F.col("s_balance_qty"),
                   "updated_ts": wall_time(run_ts)},
        on_insert={"stock_qty": F.col("s_balance_qty"), "area": F.lit(NEW_PART_AREA),
                   "updated_ts": F.lit(None).cast("timestamp_ntz")})


SYNCED_COLUMNS = ["part_no", "cm", "stock_qty", "area", "updated_ts"]
# Each version of the current-stock table also keeps what its run did to every key.
CHANGE_COLUMNS = ["run_date", "action", "stock_before"]


def start_stock_table(table: VersionedTable, current: DataFrame) -> None:
    """Make ``current`` version 0 of the current-stock table, unless the table has versions.

    Rows that share a trimmed key are one key; the one updated last stands for it.
    """
    if table.current() is not None:
        return
    newest = F.struct(F.coalesce("updated_ts", F.lit("0001-01-01").cast("timestamp_ntz")),
                      F.coalesce("stock_qty", P.zero()), F.coalesce("area", F.lit("")))
    rows = sinks.first_per_key(current_by_key(current), ["part_no", "cm"], newest)
    table.write(rows.select(*SYNCED_COLUMNS, F.lit(None).cast("date").alias("run_date"),
                            F.lit("initial").alias("action"),
                            F.lit(None).cast(schemas.SUM_QTY).alias("stock_before")))


def sync_stock_table(table: VersionedTable, source: DataFrame, run_date: dt.date,
                     run_ts: dt.datetime) -> JobResult:
    """Upsert ``source`` into the current version of the table and make the result current.

    Nothing is deleted; an empty source leaves every row untouched. Counts of updated, inserted and
    untouched rows are observed while writing. If anything fails, the former version stays current.
    """
    merged = sync_plan(table.read().select(*SYNCED_COLUMNS), source, run_ts)
    obs = Observation("part_stock_sync")
    observed = merged.observe(obs, *[F.count(F.when(F.col("action") == k, 1)).alias(k)
                                     for k in ("updated", "inserted", "untouched")])
    version = table.write(observed.select(*SYNCED_COLUMNS, F.lit(run_date).alias("run_date"), "action",
                                          F.col("t_stock_qty").alias("stock_before")))
    counts = {k: int(v) for k, v in obs.get.items()}
    return JobResult("realtime", table.folders()[version], counts["updated"] + counts["inserted"],
                     counts)


def part_stock_sync(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                    current: DataFrame, target_root: str, period: RunPeriod,
                    run_ts: dt.datetime, include_zero: bool = False) -> JobResult:
    """Write the next version of the current-stock table that lives under ``target_root``.

    The first run starts from ``current``, every later one from the version before it.
    """
    table = VersionedTable(part_opening.sparkSession, target_root)
    start_stock_table(table, current)
    return sync_stock_table(table, sync_source(part_opening, receipts, issues, period, include_zero),
                            period.run_date, run_ts)


def part_stock_history(part_opening: DataFrame, receipts: DataFrame, issues: DataFrame,
                       current: DataFrame, target_root: str, first: dt.date,
                       last: dt.date) -> DataFrame:
    """Run the sync for every day ``first..last`` and return all versions of the table.

    Each day's run, at 06:00, starts from the version before it. All days' balances come from one
    pass over the ledger and are written by day, so a run reads only its own day's.
    """
    spark = part_opening.sparkSession
    table = VersionedTable(spark, target_root)
    start_stock_table(table, current)
    balances = f"{new_run_dir(spark, 'daily-balances')}/balances"
    daily = P.nonzero_balances(H.daily_balances(part_opening, receipts, issues, first, last))
    (daily.select("stock_date", "part_no", "cm", "balance_qty").repartition("stock_date", "part_no")
     .write.partitionBy("stock_date").parquet(balances))
    schema = "part_no string, cm string, balance_qty decimal(28,4), stock_date date"
    written = spark.read.schema(schema).parquet(balances)
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        source = written.where(F.col("stock_date") == F.lit(day)).drop("stock_date")
        sync_stock_table(table, source, day, dt.datetime.combine(day, dt.time(MORNING_RUN_HOUR)))
    sinks.remove_own_folder(spark, balances)
    return table.history().select(VERSION, "part_no", "cm", *CHANGE_COLUMNS, "stock_qty", "area",
                                  "updated_ts")


def sync_actions(merged: DataFrame) -> DataFrame:
    """Per key of the synced table: the action taken, stock before and after."""
    return merged.select("part_no", "cm", "action", F.col("t_stock_qty").alias("stock_before"),
                         F.col("stock_qty").alias("stock_after"))


def stale_current_stock(current: DataFrame, balance: DataFrame) -> DataFrame:
    """Current-stock rows the sync leaves untouched although the part's balance is now zero
    or unknown.

    The sync publishes only non-NULL, non-zero balances, so such a key is never matched and
    its row stays exactly as it is in ``current``. Comparing the table with the balances
    therefore needs one balance plan and no sync plan.
    """
    j = current_by_key(current).select(*SYNCED_COLUMNS).join(
        balance.select("part_no", "cm", "balance_qty"), ["part_no", "cm"], "inner")
    stale = ((F.col("balance_qty").isNull() | (F.col("balance_qty") == 0))
             & ~F.col("stock_qty").eqNullSafe(F.col("balance_qty")))
    return j.where(stale).select("part_no", "cm", "stock_qty", "balance_qty", "updated_ts")


# ---------------------------------------------------------------- month close

def month_close(part_opening: DataFrame, warehouse_opening: DataFrame, reject_opening: DataFrame,
                receipts: DataFrame, issues: DataFrame, targets: dict[str, str], ym: str) -> JobResult:
    """Write the openings of the month after ``ym`` into the three opening tables.

    ``targets`` names each table's folder, partitioned by ``ym``. All rows are written aside before
    the first table changes, so an unreadable input replaces nothing. Only the new month's rows are
    replaced, and a rerun leaves one copy of them.
    """
    period = RunPeriod.of_ym(ym)
    opened = P.next_openings(part_opening, warehouse_opening, reject_opening, receipts, issues, period)
    month = period.next_month.strftime("%Y%m")
    staged = {name: sinks.stage(rows, targets[name]) for name, rows in opened.items()}
    counts = {name: sinks.replace_days(rows, targets[name], day_col="ym", days=[month],
                                       keep_if_empty=False, staged=staged[name])[month]
              for name, rows in opened.items()}
    return JobResult("month_close", month, sum(counts.values()), counts)


# ---------------------------------------------------------------- finished-goods snapshot

def model_set_aside(stock_balance: DataFrame, assortments: DataFrame,
                    deliveries: DataFrame) -> DataFrame:
    """Input rows the finished-goods job cannot use, with the reason (one row each)."""
    from onhand.operators.checks import split_rejects

    no_model = [("null_model", F.col("model").isNull())]
    items = deliveries.select("invoice_no", "order_no", "company",
                              F.explode("items").alias("it")).withColumn("model", F.col("it.model"))
    parts = []
    for name, df in [("stock_balance", stock_balance), ("assortments", assortments),
                     ("delivery_items", items)]:
        checked = split_rejects(df, no_model)
        payload = [c for c in df.columns if c != "model" or name != "delivery_items"]
        parts.append(checked.where(F.col("reject_reason").isNotNull()).select(
            F.lit(name).alias("input"), F.col("reject_reason").alias("reason"),
            F.to_json(F.struct(*payload)).alias("row")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def model_snapshot_rows(models: DataFrame, stock_balance: DataFrame, assortments: DataFrame,
                        deliveries: DataFrame, period: RunPeriod, run_ts: dt.datetime,
                        company: str, sites: Sequence[str]) -> DataFrame:
    inv = G.model_inventory(models, stock_balance, assortments, deliveries, period, company,
                            sites)
    return inv.select(F.lit(period.run_date).alias("snapshot_date"), "model", "inventory_qty",
                      wall_time(run_ts).alias("created_ts"),
                      F.lit(MODEL_SNAPSHOT_CREATOR).alias("created_by"))


def model_snapshot(models: DataFrame, stock_balance: DataFrame, assortments: DataFrame,
                   deliveries: DataFrame, target: str, period: RunPeriod, run_ts: dt.datetime,
                   company: str = G.DEFAULT_COMPANY,
                   sites: Sequence[str] = G.DEFAULT_SITES) -> JobResult:
    """Replace the run date's slice of ``model_stock_daily``, clearing it even when empty.

    Rows without a model are set aside to ``<target>.set_aside`` with a reason and counted;
    they never stop the other models.
    """
    rows = model_snapshot_rows(models, stock_balance, assortments, deliveries, period, run_ts,
                               company, sites)
    aside = model_set_aside(stock_balance, assortments, deliveries).withColumn(
        "snapshot_date", F.lit(period.run_date))
    # All input is read before the day's old rows go.
    aside_target = f"{target.rstrip('/')}.set_aside"
    staged, staged_aside = sinks.stage(rows, target), sinks.stage(aside, aside_target)
    written = sinks.replace_days(rows, target, day_col="snapshot_date", days=[period.run_date],
                                 keep_if_empty=False, staged=staged)
    aside_counts = sinks.replace_days(aside, aside_target, day_col="snapshot_date",
                                      days=[period.run_date], keep_if_empty=False,
                                      staged=staged_aside)
    n = written[period.run_date]
    return JobResult("goods", target, n,
                     {"processed": n, "set_aside": aside_counts[period.run_date]})


# ---------------------------------------------------------------- configured runner

# Jobs in the order their flags are checked; only the first enabled one runs.
JOB_ORDER = ["realtime", "morning", "goods"]


def run_configured(spark, tables, flags: dict[str, bool], period: RunPeriod,
                   run_ts: dt.datetime, targets: dict[str, str]) -> DataFrame:
    """Run exactly one job: the first of realtime sync, morning and goods snapshot whose flag
    is true. ``targets`` names each job's target folder (a new folder under the shared
    folder when missing). Returns ``job, ran, rows_written`` for all three jobs.
    """
    chosen = next((j for j in JOB_ORDER if flags.get(j)), None)
    written = 0
    if chosen is not None:
        target = targets.get(chosen) or f"{new_run_dir(spark, chosen)}/{chosen}"
        t = tables
        if chosen == "realtime":
            written = part_stock_sync(t.part_opening, t.receipts, t.issues, t.part_stock_current,
                                      target, period, run_ts).rows_written
        elif chosen == "morning":
            written = morning_part_snapshot(t.part_opening, t.receipts, t.issues, t.part_catalog,
                                            target, period, run_ts).rows_written
        else:
            written = model_snapshot(t.models, t.stock_balance, t.assortments, t.deliveries,
                                     target, period, run_ts).rows_written
    rows = [(j, j == chosen, written if j == chosen else 0) for j in JOB_ORDER]
    return spark.createDataFrame(rows, "job string, ran boolean, rows_written bigint")


# ---------------------------------------------------------------- ledger intake

def ledger_intake(receipts: DataFrame, issues: DataFrame, movements_target: str,
                  quarantine_target: str) -> JobResult:
    """Load the ledger into the typed movement table and the quarantine table.

    Two passes over the extracts, with nothing cached. The first reads every distinct line, counts
    it and writes the passing ones to ``movements_target``, partitioned by movement month ``ym`` so
    later jobs can prune. The second reads only the columns the checks need, keeps the failing
    lines before its shuffle and writes them with the first failing reason to
    ``quarantine_target``. Holding the typed ledger on executors instead would spill it,
    several times its parquet size, to local disks. Lines read, kept and quarantined are counted
    at three places, so a line lost on the way shows. Rerunning replaces both tables.
    """
    read, kept, bad = (Observation(f"ledger_{name}") for name in ("read", "kept", "quarantined"))
    columns, count = [f.name for f in schemas.MOVEMENTS], F.count(F.lit(1))
    (L.checked_lines(receipts, issues).observe(read, count.alias("read"))
     .where(F.col("reason").isNull()).observe(kept, count.alias("kept"))
     .select(*columns, F.date_format("movement_date", "yyyyMM").alias("ym"))
     .write.mode("overwrite").partitionBy("ym").parquet(movements_target))
    (L.ledger_validation(receipts, issues)
     .observe(bad, count.alias("quarantined"))
     .select("source", "entry_id", "reason")
     .write.mode("overwrite").parquet(quarantine_target))
    counts = {k: int(v) for k, v in {**read.get, **kept.get, **bad.get}.items()}
    if counts["read"] != counts["kept"] + counts["quarantined"]:
        raise RuntimeError(f"the ledger's lines do not add up: {counts}")
    return JobResult("ledger_intake", movements_target, counts["kept"], counts)

"""Exception lists and data-quality checks that stock controllers act on."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onhand.functions.convert import convert_columns
from onhand.functions.dates import RunPeriod, parse_yyyymmdd, text_date_prefilter
from onhand.functions.keys import key_ok, normalize_keys, trim_text
from onhand.functions.status import ACTIVE, part_status
from onhand.operators import ledger as L
from onhand.operators import parts as P
from onhand.session import ensure_checkpoint_dir, new_run_dir
from onhand.sources.schemas import SUM_QTY

# Number of hash buckets a per-store ranking is split into before the final ranking, so no
# task ranks a whole large store alone.
RANK_BUCKETS = 64


def _q(col: Column) -> Column:
    return col.cast(SUM_QTY)


def split_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Adds ``reject_reason``: the name of the first rule whose condition holds, else NULL.

    Rows with a reason are set aside, the rest load; both sides come from one pass, and
    ``df.groupBy("reject_reason").count()`` (or an ``Observation``) gives the counts.
    """
    reason = F.lit(None).cast("string")
    for name, condition in reversed(list(rules)):
        reason = F.when(F.coalesce(condition, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.withColumn("reject_reason", reason)


def negative_stock_parts(balance: DataFrame) -> DataFrame:
    """Part balances below zero (NULL balances excluded)."""
    return balance.where(F.col("balance_qty") < 0).select(
        "part_no", "cm", "opening_qty", "received_qty", "issued_qty", "balance_qty")


def warehouse_total_mismatch(rows: DataFrame) -> DataFrame:
    """Parts whose nine store columns do not add up to the part balance.

    ``rows`` are :func:`onhand.operators.parts.report_rows`; a NULL on one side only counts
    as a difference.
    """
    cols = [F.col(c) for c in P.STORE_COLUMNS]
    any_set = F.greatest(*[c.isNotNull().cast("int") for c in cols]) == 1
    total = F.when(any_set, sum((F.coalesce(c, F.lit(0)) for c in cols[1:]),
                                F.coalesce(cols[0], F.lit(0))))
    j = rows.select("part_no", "cm", "balance_qty", _q(total).alias("store_total"))
    return (j.where(~F.col("store_total").eqNullSafe(F.col("balance_qty")))
             .withColumn("difference", _q(F.col("store_total") - F.col("balance_qty"))))


def orphan_movements(opening: DataFrame, totals: DataFrame) -> DataFrame:
    """Month-to-date movement of parts with no opening row this month, both issue ledgers.

    ``totals`` is :func:`onhand.operators.parts.line_totals` over the month-to-date lines.
    """
    per_source = totals.groupBy("source", "part_no", "cm").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        _q(F.coalesce(F.sum("qty"), F.lit(0))).alias("qty"))
    return per_source.join(opening.select("part_no", "cm"), ["part_no", "cm"], "left_anti") \
        .select("source", "part_no", "cm", "lines", "qty")


def obsolete_stock(rows: DataFrame, part_master: DataFrame, period: RunPeriod) -> DataFrame:
    """Parts holding stock although the master marks them obsolete, dead or stopped.

    ``rows`` are :func:`onhand.operators.parts.balance_rows`.
    """
    master = normalize_keys(part_master).select("part_no", "cm", "disposal_code", "stop_date")
    j = rows.join(master, ["part_no", "cm"], "left").select(
        "part_no", "cm", part_status("disposal_code", "stop_date", period).alias("part_status"),
        "balance_qty",
        _q(F.col("opening_reject_qty") + F.col("reject_in_qty") - F.col("reject_out_qty"))
        .alias("reject_qty"))
    return j.where((F.col("part_status") != F.lit(ACTIVE)) & (F.col("balance_qty") > 0))


def slow_moving_parts(balance: DataFrame, issues: DataFrame, period: RunPeriod) -> DataFrame:
    """Stocked parts without a non-zero issue since the month started, with the last issue day.

    The last issue day looks at the whole issue table up to the run date; a single map-side
    aggregation per part gives both the last day and whether one fell in the month.
    """
    d = parse_yyyymmdd("issue_date")
    lines = issues.where(text_date_prefilter("issue_date", None, period.run_date))
    lines = lines.where(key_ok() & d.isNotNull() & (d <= F.lit(period.run_date))
                        & F.col("qty").isNotNull() & (F.col("qty") != 0))
    last = lines.groupBy(trim_text("part_no").alias("part_no"), trim_text("cm").alias("cm")).agg(
        F.max(d).alias("last_issue_date"))
    stocked = balance.where(F.col("balance_qty") > 0)
    j = stocked.join(last, ["part_no", "cm"], "left")
    return (j.where(F.col("last_issue_date").isNull()
                    | (F.col("last_issue_date") < F.lit(period.month_start)))
             .select("part_no", "cm", "balance_qty", "last_issue_date"))


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``group`` by ``order``, ranked 1..k.

    Two rounds: first per ``(group, hash bucket)``, then per group over at most
    ``RANK_BUCKETS * k`` survivors, so a group holding most rows is never ranked by one task.
    """
    bucket = F.pmod(F.xxhash64(*[c for c in df.columns if c != group]), F.lit(RANK_BUCKETS))
    w1 = Window.partitionBy(group, "_bucket").orderBy(*order)
    pre = (df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(w1))
             .where(F.col("_r") <= k).drop("_r", "_bucket"))
    w2 = Window.partitionBy(group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def top_issued_parts(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` parts with the largest month-to-date issued quantity in each store."""
    issued = (totals.where((F.col("source") == L.ISSUE) & F.col("warehouse").isNotNull()
                           & (F.col("warehouse") != ""))
              .groupBy("warehouse", "part_no", "cm").agg(_q(F.sum("qty")).alias("issued_qty"))
              .where(F.col("issued_qty").isNotNull()))
    top = top_per_group(issued, "warehouse",
                        [F.col("issued_qty").desc(), F.col("part_no"), F.col("cm")], k)
    return top.select("warehouse", F.col("rank").cast("int"), "part_no", "cm", "issued_qty")


def supplier_stock_summary(balance: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Stock on hand per primary supplier: parts, total stock and parts below zero.

    ``suppliers`` is :func:`onhand.operators.catalog.primary_supplier` over the same keys.
    """
    j = balance.select("part_no", "cm", "balance_qty").join(
        suppliers.select("part_no", "cm", "division", "supplier_code", "supplier_name"),
        ["part_no", "cm"], "inner")
    return j.groupBy("division", "supplier_code").agg(
        F.min("supplier_name").alias("supplier_name"),
        F.count(F.lit(1)).cast("bigint").alias("parts"),
        _q(F.coalesce(F.sum("balance_qty"), F.lit(0))).alias("stock_qty"),
        F.count(F.when(F.col("balance_qty") < 0, F.lit(1))).cast("bigint").alias("negative_parts"))


def part_location_list(part_master: DataFrame) -> DataFrame:
    """One row per part and filled location slot, for pick lists."""
    slots = F.array(*[F.struct(F.lit(i).alias("slot"),
                               trim_text(f"location_{i}").alias("location"))
                      for i in range(1, 9)])
    rows = normalize_keys(part_master).select("part_no", "cm", F.explode(slots).alias("s"))
    return (rows.select("part_no", "cm", F.col("s.slot").cast("int").alias("slot"),
                        F.col("s.location").alias("location"))
                .where(F.col("location").isNotNull() & (F.col("location") != "")))


def current_stock_orphans(current: DataFrame, opening: DataFrame) -> DataFrame:
    """Current-stock rows whose part has no opening in the run month."""
    cur = normalize_keys(current)
    return cur.join(opening.select("part_no", "cm"), ["part_no", "cm"], "left_anti").select(
        "part_no", "cm", "stock_qty", "area", "updated_ts")


# Trimmed key columns per table for the key-conflict check.
DIMENSION_KEYS: dict[str, list[str]] = {
    "part_opening": ["ym", "part_no", "cm"],
    "warehouse_opening": ["ym", "part_no", "cm", "warehouse"],
    "part_master": ["part_no", "cm"],
    "part_catalog": ["part_no"],
    "part_stock_current": ["part_no", "cm"],
    "models": ["model_code"],
}


def dimension_key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys shared by more than one distinct row of a table after trimming."""
    out = None
    for name, keys in DIMENSION_KEYS.items():
        df = tables[name]
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys])
        per_key = (df.distinct().groupBy(*[trim_text(k).alias(k) for k in keys])
                   .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                   .where(F.col("rows") > 1)
                   .select(F.lit(name).alias("table_name"), key_text.alias("key_text"), "rows"))
        out = per_key if out is None else out.unionByName(per_key)
    return out


def clean_columns(receipts: DataFrame, issues: DataFrame, part_master: DataFrame) -> DataFrame:
    """Every distinct raw date text of the parts extracts with its parsed date and a flag.

    ``flagged`` marks text that is neither NULL nor blank but is not a real ``yyyyMMdd``
    date. ``rows`` counts the table rows carrying the text.
    """
    def texts(df: DataFrame, table: str, column: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.col(column).alias("raw_text"))

    raw = (texts(receipts, "receipts", "receipt_date")
           .unionByName(texts(issues, "issues", "issue_date"))
           .unionByName(texts(part_master, "part_master", "stop_date")))
    counted = raw.groupBy("table_name", "column_name", "raw_text").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    value = parse_yyyymmdd("raw_text")
    blank = F.col("raw_text").isNull() | (trim_text("raw_text") == "")
    return counted.select("table_name", "column_name", "raw_text", value.alias("value"),
                          (value.isNull() & ~blank).alias("flagged"), "rows")


def padded_codes(columns: dict[str, DataFrame], width: int) -> DataFrame:
    """Every distinct text of number-like code columns, brought to one width, with a flag.

    ``columns`` names tables and their code columns as ``table.column``. ``flagged`` marks text that
    is no whole number and not blank; it stays as it is. ``rows`` counts the table rows carrying the
    text. Texts are counted first, so each distinct one is converted once.
    """
    raw = None
    for name, df in columns.items():
        table, column = name.split(".")
        texts = df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                          F.col(column).alias("raw_text"))
        raw = texts if raw is None else raw.unionByName(texts)
    counted = raw.groupBy("table_name", "column_name", "raw_text").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    copies = counted.select("*", F.col("raw_text").alias("code"), F.col("raw_text").alias("int_value"))
    return convert_columns(copies, {"code": f"code:{width}", "int_value": "int"}).select(
        "table_name", "column_name", "raw_text", "code", "int_value",
        F.col("code_defaulted").alias("flagged"), "rows")


def approx_active_parts(movements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct parts moved per store and day (HyperLogLog++, ``rsd`` error).

    Copies of a line name the same part, so no deduplication is needed.
    """
    return movements.groupBy("warehouse", "movement_date").agg(
        F.approx_count_distinct(F.struct("part_no", "cm"), rsd).cast("double")
        .alias("active_parts"))


def frequent_parts(issue_lines: DataFrame, threshold: float) -> DataFrame:
    """Parts whose share of all issue lines is at least ``threshold``.

    Counts are exact (map-side combined per part). The counts, one row per part, are
    checkpointed to the shared checkpoint folder, so the total (a scalar subquery over them)
    and the shares read the same counts and the lines are scanned and deduplicated once.
    Nothing passes through the driver.
    """
    ensure_checkpoint_dir(issue_lines.sparkSession)
    counts = issue_lines.groupBy("part_no", "cm").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.select(F.sum("n")).scalar()
    return (counts.select("part_no", "cm", (F.col("n") / total).cast("double").alias("line_share"))
                  .where(F.col("line_share") >= F.lit(threshold)))


def abc_classes(issue_lines: DataFrame, a_share: float, b_share: float) -> DataFrame:
    """Parts ranked by number of picks (issue lines with a positive quantity), with their class.

    A part is in class A while the better-ranked parts together have less than ``a_share`` of all
    picks, in B while they have less than ``b_share``, else in C. Ties are ranked by key. Parts are
    sorted into ranges and written once; ranks and running sums are taken within a range and
    start from the totals of the ranges before it, so no task sees all parts.
    """
    spark = issue_lines.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{new_run_dir(spark, 'abc_classes')}/ranges"
    order = [F.desc("picks"), F.col("part_no"), F.col("cm")]
    (issue_lines.where("qty > 0").groupBy("part_no", "cm").agg(F.count("*").alias("picks"))
     .checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    ranges = rows.groupBy("part").agg(F.count("*").alias("keys"), F.sum("picks").alias("sum"))
    before = earlier(Window.orderBy("part"))
    ranges = ranges.select("part", F.sum("keys").over(before).alias("keys_before"),
                           F.sum("sum").over(before).alias("picks_before"),
                           F.sum("sum").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy("at")
    none = F.lit(0)
    better = (F.coalesce("picks_before", none)
              + F.coalesce(F.sum("picks").over(earlier(within)), none))
    ranked = rows.join(ranges, "part").select(
        "part_no", "cm", "picks", "total", better.alias("better"),
        (F.coalesce("keys_before", none) + F.row_number().over(within)).alias("pick_rank"))
    below = lambda share: F.col("better") < F.col("total") * F.lit(Decimal(str(share)))
    return ranked.select("part_no", "cm", "picks", "pick_rank", F.when(below(a_share), "A")
                         .when(below(b_share), "B").otherwise("C").alias("abc_class"))


def cycle_count_sample(store_balance: DataFrame, n: int, seed: int) -> DataFrame:
    """A reproducible sample of ``min(n, candidates)`` stocked parts per store.

    Each candidate gets a pseudo-random rank from a seeded hash of its key, so every subset
    of size ``n`` is equally likely across seeds and the same seed gives the same rows.
    """
    cand = store_balance.where(F.col("balance_qty") > 0).select(
        "warehouse", "part_no", "cm", "balance_qty",
        F.xxhash64(F.lit(seed), "warehouse", "part_no", "cm").alias("_draw"))
    top = top_per_group(cand, "warehouse", [F.col("_draw"), F.col("part_no"), F.col("cm")], n,
                        rank_col="_rank")
    return top.select("warehouse", "part_no", "cm", "balance_qty")

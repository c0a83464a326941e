"""Writing job targets: appends, day-slice replacement and keyed upserts.

Targets are parquet folders on storage every executor reaches. A day-sliced target is
partitioned by its date column (``<target>/snapshot_date=YYYY-MM-DD/``). New rows are first
written to a staging folder, so a failed input stops the job before the target changes;
only then is the slice replaced. Plain parquet has no ``MERGE``, and overwriting a folder
while reading it loses data, so an upsert writes a new version to a new folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system's object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging); never called on input or target paths."""
    fs, p = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A target table, or an empty frame with its schema when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # Partition columns come last from the reader; keep the declared order.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def append_rows(df: DataFrame, target: str, audit: dict[str, Column] | None = None) -> None:
    """Append rows stamped with audit columns (load time, creator, revision...)."""
    out = df.withColumns(audit) if audit else df
    out.write.mode("append").parquet(target)


def stage(df: DataFrame, target: str) -> str:
    """Write rows next to their target, ready for :func:`replace_days`."""
    staging = f"{target.rstrip('/')}.staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    return staging


def replace_days(df: DataFrame, target: str, *, day_col: str, days: Iterable[dt.date | str],
                 keep_if_empty: bool, staged: str | None = None) -> dict[dt.date | str, int]:
    """Replace the slices of ``days`` in a day-partitioned target; other days stay as they were.

    Targets partitioned by month are replaced the same way, with months as ``yyyyMM`` texts.

    With ``keep_if_empty`` a day without new rows keeps its old slice (dynamic partition
    overwrite touches only days that have rows); otherwise such a day is cleared. Reruns
    are idempotent. ``staged`` names rows already written by :func:`stage`. The staged copy is
    removed only after the target is complete. Returns the number of rows written per day.
    """
    spark = df.sparkSession
    days = sorted(set(days))
    staging = staged or stage(df, target)
    rows = spark.read.schema(df.schema).parquet(staging)
    counts = {r[0]: r[1] for r in
              rows.groupBy(day_col).count().collect()}
    if keep_if_empty:
        if counts:
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(day_col).parquet(target))
    else:
        for day in days:
            (rows.where(F.col(day_col) == F.lit(day)).drop(day_col)
             .write.mode("overwrite").parquet(f"{target.rstrip('/')}/{day_col}={day}"))
        extra = sorted(set(counts) - set(days))
        if extra:
            (rows.where(F.col(day_col).isin(*extra)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(target))
    remove_own_folder(spark, staging)
    return {d: int(counts.get(d, 0)) for d in days}


def read_days(spark: SparkSession, target: str, schema: T.StructType, day_col: str,
              first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Rows of a day-partitioned target for ``first..last`` (partition pruning)."""
    last = last or first
    df = read_target(spark, target, schema)
    return df.where((F.col(day_col) >= F.lit(first)) & (F.col(day_col) <= F.lit(last)))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` value.

    A map-side-combined ``max_by`` aggregation, so a key repeated very often is reduced
    before the shuffle rather than sorted in one task.
    """
    values = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), order_by).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
           on_update: dict[str, Column], on_insert: dict[str, Column],
           order_by: Column | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``: update matches, insert new keys, keep the rest.

    Both sides must be unique on ``keys``. Expressions in ``on_update`` and ``on_insert`` name
    target columns as ``t_<col>`` and source columns as ``s_<col>``; a target column missing
    from ``on_update`` keeps its value, one missing from ``on_insert`` is NULL. Returns every
    row of the new version with ``action`` (``updated``, ``inserted``, ``untouched``) and
    ``t_<col>`` before values; nothing is deleted. One full outer join, shuffled on ``keys``.
    With ``order_by``, a source key given more than once keeps the row with the largest
    value; without it the source must be unique on ``keys``.
    """
    if order_by is not None:
        source = first_per_key(source, keys, order_by)
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in target.columns if c not in keys],
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in source.columns if c not in keys],
                      F.lit(True).alias("_in_s"))
    j = t.join(s, list(keys), "full")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    action = (F.when(in_t & in_s, F.lit("updated"))
               .when(in_s, F.lit("inserted"))
               .otherwise(F.lit("untouched")))
    cols = list(keys)
    values = [c for c in target.columns if c not in keys]
    for name in values:
        cols.append(F.when(in_t & in_s, on_update.get(name, F.col(f"t_{name}")))
                     .when(in_s, on_insert.get(name, F.lit(None)))
                     .otherwise(F.col(f"t_{name}")).alias(name))
    before = [F.col(f"t_{c}") for c in values]
    return j.select(*cols, action.alias("action"), *before)

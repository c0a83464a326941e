"""Whether every extract has arrived before the daily jobs run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod, parse_yyyymmdd
from onhand.functions.keys import trim_text
from onhand.sources.tables import UnreadableSource, read_sources

# What dates a table's rows: a text date or a timestamp. Tables with a month column belong to a run
# by month, all others always do.
DATED_BY = {
    "receipts": ("receipt_date", parse_yyyymmdd),
    "issues": ("issue_date", parse_yyyymmdd),
    "assortments": ("assort_ts", F.to_date),
    "deliveries": ("delivery_ts", F.to_date),
    "transfers": ("received_ts", F.to_date),
}


def table_state(name: str, df: DataFrame, period: RunPeriod) -> DataFrame:
    """One row for a table: all rows, those of the run, and the latest day among these."""
    day = F.lit(None).cast("date")
    if name in DATED_BY:
        column, to_day = DATED_BY[name]
        day = to_day(column)
        belongs = (day >= F.lit(period.month_start)) & (day <= F.lit(period.run_date))
    elif "ym" in df.columns:
        belongs = trim_text("ym") == period.ym
    else:
        belongs = F.lit(True)
    return df.agg(F.count("*").alias("rows"), F.count(F.when(belongs, 1)).alias("run_rows"),
                  F.max(F.when(belongs, day)).alias("last_day"))


def extract_readiness(spark: SparkSession, sources: dict[str, dict], period: RunPeriod) -> DataFrame:
    """For each configured table: its rows, those of the run, up to which day, and if there are any.

    ``sources`` gives each table's own place, see :func:`onhand.sources.tables.read_source`. A table
    that cannot be read, now or while its rows are counted, raises
    :class:`onhand.sources.tables.UnreadableSource` with its name; it never counts as empty.
    """
    tables = read_sources(spark, sources)

    def count(name: str) -> tuple:
        try:
            rows, run_rows, last_day = table_state(name, tables[name], period).first()
        except Exception as error:
            raise UnreadableSource(f"cannot read {name} from {sources[name]}: {error}") from error
        return name, rows, run_rows, last_day, run_rows > 0

    with ThreadPoolExecutor(8) as pool:
        states = list(pool.map(count, tables))
    return spark.createDataFrame(
        states, "table_name string, rows long, run_rows long, last_day date, ready boolean")

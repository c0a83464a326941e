"""Dates and periods.

Ledger dates arrive as ``yyyyMMdd`` text keyed in by hand, so they are parsed strictly:
the trimmed text must be exactly eight digits forming a real Gregorian date. A run is
described by its ``run_date``; the clock is never read inside a job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from onhand.functions.keys import trim_text



def wall_time(ts: dt.datetime) -> Column:
    """A plant-local time as a literal; no session or Python time zone shifts it."""
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def valid_yyyymmdd(col: Column | str) -> Column:
    """True when the trimmed text is eight digits forming a real date; NULL text gives false."""
    return F.coalesce(parse_yyyymmdd(col).isNotNull(), F.lit(False))


def parse_yyyymmdd(col: Column | str) -> Column:
    """The date of the trimmed ``yyyyMMdd`` text, NULL when it is not one."""
    t = trim_text(col)
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def day_of(col: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _month_after(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


@dataclass(frozen=True)
class RunPeriod:
    """The month-to-date window of one run.

    ``month_start <= day <= run_date`` is month-to-date (MTD); the whole calendar month of
    ``run_date`` is ``month_start <= day < next_month``.
    """

    run_date: dt.date

    @classmethod
    def of(cls, run_date: dt.date | str) -> "RunPeriod":
        return cls(_as_date(run_date))

    @classmethod
    def of_ym(cls, ym: str) -> "RunPeriod":
        """The period ending on the last day of month ``ym`` (``yyyyMM``)."""
        first = dt.date(int(ym[:4]), int(ym[4:6]), 1)
        return cls(_month_after(first) - dt.timedelta(days=1))

    @property
    def ym(self) -> str:
        return self.run_date.strftime("%Y%m")

    @property
    def month_start(self) -> dt.date:
        return self.run_date.replace(day=1)

    @property
    def next_month(self) -> dt.date:
        return _month_after(self.run_date)

    @property
    def day_after(self) -> dt.date:
        return self.run_date + dt.timedelta(days=1)

    @property
    def run_text(self) -> str:
        return self.run_date.strftime("%Y%m%d")

    def previous_day(self) -> "RunPeriod":
        return RunPeriod(self.run_date - dt.timedelta(days=1))

    def previous_month(self) -> "RunPeriod":
        return RunPeriod(self.month_start - dt.timedelta(days=1))


def period_filter(col: Column | str, period: RunPeriod, span: str = "mtd") -> Column:
    """Half-open typed range on a date or timestamp column.

    ``span='mtd'`` keeps ``month_start <= day <= run_date``; ``span='month'`` keeps the whole
    calendar month. Written as a range on the column itself so Catalyst can push it into
    the parquet scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    end = period.day_after if span == "mtd" else period.next_month
    return (c >= F.lit(period.month_start)) & (c < F.lit(end))


def in_month(col: Column | str, period: RunPeriod) -> Column:
    """The timestamp or date lies in the calendar month of ``period.run_date``."""
    return period_filter(col, period, "month")


def text_date_prefilter(col: str, first: dt.date | None, last: dt.date) -> Column:
    """A pushable superset filter for ``first <= parse_yyyymmdd(col) <= last``.

    The parse trims the text first, so text with leading white space (which sorts below
    ``'0'``) is kept for the exact check; everything else must already lie in the text range.
    Parquet min/max statistics can then skip row groups far from the period. With ``first`` None
    there is no lower bound.
    """
    text = lambda day: F.lit(day.isoformat().replace("-", ""))
    c = F.col(col)
    until = c < text(last + dt.timedelta(days=1))
    return until if first is None else ((c >= text(first)) & until) | (c < F.lit("0"))

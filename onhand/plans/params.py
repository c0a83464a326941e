"""Default parameters of the named jobs.

A scheduled run passes its own ``run_date``; these defaults describe the standard run used
by the command line and the examples: the morning of 2026-03-20.
"""

from __future__ import annotations

import datetime as dt

RUN_DATE = dt.date(2026, 3, 20)
# The morning jobs stamp rows with the run's start time.
RUN_HOUR = 6


def run_ts_for(run_date: dt.date) -> dt.datetime:
    return dt.datetime.combine(run_date, dt.time(RUN_HOUR))


RUN_TS = run_ts_for(RUN_DATE)
COMPANY = "C1"
SITES = ("S0", "S1")
HOME_SITE = "S0"
RECONCILE_YM = "202603"
ROLLFORWARD_BASE_YM = "202602"
ROLLFORWARD_MONTHS = 3
CLOSING_YM = "202602"
TOP_K = 10
SAMPLE_SIZE = 20
SAMPLE_SEED = 7
MIN_DELAY_DAYS = 1
HOT_KEY_THRESHOLD = 0.01
A_SHARE = 0.80
B_SHARE = 0.95
UNUSUAL_FACTOR = 20
CODE_WIDTH = 5
HISTORY_FROM = dt.date(2026, 2, 23)
AUDIT_FROM = dt.date(2026, 2, 1)
AUDIT_TO = dt.date(2026, 3, 31)
BACKFILL_FROM = dt.date(2026, 2, 1)
BACKFILL_TO = RUN_DATE

"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen, no UDFs)."""

from onhand.functions.dates import (RunPeriod, day_of, in_month, parse_yyyymmdd,
                                    period_filter, valid_yyyymmdd)
from onhand.functions.keys import clean_text, normalize_keys, trim_text
from onhand.functions.status import part_status

__all__ = [
    "RunPeriod", "day_of", "in_month", "parse_yyyymmdd", "period_filter", "valid_yyyymmdd",
    "clean_text", "normalize_keys", "trim_text", "part_status",
]

"""Part status labels from the store master."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.functions.keys import trim_text

# Labels printed in the stock report for disposal codes 1, 2 and 3 (with a due stop date).
OBSOLETE = "OBSOLETE"
DEAD_STOCK = "DEAD STOCK"
NOT_USE = "NOT USE "
ACTIVE = " "


def part_status(disposal_code: Column | str, stop_date: Column | str,
                period: RunPeriod) -> Column:
    """Code 1 is obsolete, 2 dead stock, 3 stopped once its stop date (text) is due.

    Code 3 needs a non-blank trimmed stop date that compares ``<=`` the run date as
    ``yyyyMMdd`` text; anything else, a missing master row included, is one space.
    """
    code = trim_text(disposal_code)
    stop = trim_text(stop_date)
    return (F.when(code == "1", F.lit(OBSOLETE))
             .when(code == "2", F.lit(DEAD_STOCK))
             .when((code == "3") & (stop != "") & (stop <= F.lit(period.run_text)),
                   F.concat(F.lit(NOT_USE), stop))
             .otherwise(F.lit(ACTIVE)))

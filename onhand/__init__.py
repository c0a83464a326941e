"""onhand: stock-on-hand analytics for a plant's parts stores and finished-goods warehouse.

Every job is a function from DataFrames to a DataFrame, run on Spark:

* ``onhand.sources``    read the raw extracts with their declared schemas; write snapshots,
                        appends and upserts.
* ``onhand.functions``  column expressions shared by the jobs (trimming, strict date parsing,
                        month ranges, part status, lenient conversions).
* ``onhand.operators``  the ledger, balance, catalog, finished-goods and report operators.
* ``onhand.plans``      end-to-end jobs (reports, snapshots, the current-stock sync) and one
                        callable per named query taking ``(spark, base_dir)``.
* ``onhand.streaming``  Structured Streaming versions of the ledger jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

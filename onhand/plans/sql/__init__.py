"""Reference SQL (DuckDB dialect) for the named jobs whose result SQL can state.

Each ``<job>.sql`` computes the same rows as ``onhand.plans.runs.<job>`` with the standard
parameters, over views named like the extracts. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final table, once every row has arrived, equals a batch job's result.
SAME_AS_BATCH = {
    "ledger_stream_ingest": "ledger_intake",
    "late_line_alerts_stream": "late_ledger_entries",
    "streaming_part_balance": "part_balance",
    "streaming_model_movements": "assortment_movements",
}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    own = [p.name[:-4] for p in resources.files(__package__).iterdir()
           if p.name.endswith(".sql")]
    return sorted(own + [k for k, v in SAME_AS_BATCH.items() if v in own])


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    name = SAME_AS_BATCH.get(name, name)
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

"""Run one named job from the command line.

    python -m onhand stock_position --base-dir /data/extracts --param run_date=2026-03-20 \
        --output /data/reports/stock_position/2026-03-20

``--param`` values are parsed by the type that the job declares for the parameter: dates
(``YYYY-MM-DD``), timestamps (``YYYY-MM-DDTHH:MM``), numbers, ``true``/``false``, comma-separated
lists, or text. Without
``--output`` the first rows are printed. ``--master`` is for local runs; on a cluster the
session comes from spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from onhand.plans import runs


def parse_value(text: str, declared: str):
    """``text`` as the declared type, given as its annotation, e.g. ``dt.date | None``."""
    if any(word in declared for word in ("Sequence", "list", "tuple", "Iterable")):
        return [p.strip() for p in text.split(",")]
    for word, parse in (("datetime.datetime", dt.datetime.fromisoformat),
                        ("dt.datetime", dt.datetime.fromisoformat), ("date", dt.date.fromisoformat),
                        ("bool", lambda t: {"true": True, "false": False}[t.lower()]),
                        ("int", int), ("float", float)):
        if word in declared:
            return parse(text)
    return text


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(runs, inspect.isfunction)
                  if fn.__module__ == runs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"])


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m onhand", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", choices=job_names())
    ap.add_argument("--base-dir", required=True, help="folder holding <table>.parquet")
    ap.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    ap.add_argument("--output", help="write the result here as parquet")
    ap.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = ap.parse_args(argv)

    from onhand.session import build_session

    declared, params = inspect.signature(getattr(runs, args.job)).parameters, {}
    for item in args.param:
        name, _, value = item.partition("=")
        if name not in declared:
            ap.error(f"{args.job} has no parameter {name}")
        params[name] = parse_value(value, str(declared[name].annotation))
    spark = build_session(args.master, f"onhand-{args.job}")
    df = getattr(runs, args.job)(spark, args.base_dir, **params)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Build small extracts with the declared schemas from a few fields per row.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from onhand.sources import schemas


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.INPUTS[table]
    names = schema.fieldNames()
    data = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{table}: unknown columns {unknown}"
        data.append(tuple(_cell(r.get(n), schema[n].dataType) for n in names))
    return spark.createDataFrame(data, schema)


def _cell(v, dtype):
    from pyspark.sql import types as T

    if v is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return D(v)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return [None if e is None else tuple(_cell(e.get(f.name), f.dataType)
                                             for f in dtype.elementType) for e in v]
    return v


_ids = iter(range(1, 10**9))


def receipt(date: str, part: str, cm: str, wh: str, qty, entry_id: int | None = None,
            entry_ts: dt.datetime | None = None) -> dict:
    return {"entry_id": entry_id or next(_ids), "receipt_date": date, "part_no": part, "cm": cm,
            "warehouse": wh, "qty": qty, "entry_ts": entry_ts or dt.datetime(2000, 1, 1)}


def issue(date: str, part: str, cm: str, wh: str, qty, flag: str | None = None,
          ledger: str = "main", entry_id: int | None = None,
          entry_ts: dt.datetime | None = None) -> dict:
    return {"entry_id": entry_id or next(_ids), "issue_date": date, "part_no": part, "cm": cm,
            "warehouse": wh, "qty": qty, "reject_flag": flag, "ledger": ledger,
            "entry_ts": entry_ts or dt.datetime(2000, 1, 1)}

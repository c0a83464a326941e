"""Declared schemas of the raw extracts and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)
SUM_QTY = T.DecimalType(28, 4)
S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PART_OPENING = _struct(("ym", S), ("part_no", S), ("cm", S), ("division", S),
                       ("opening_qty", QTY), ("opening_reject_qty", QTY))

WAREHOUSE_OPENING = _struct(("ym", S), ("part_no", S), ("cm", S), ("warehouse", S),
                            ("opening_qty", QTY))

WAREHOUSE_REJECT_OPENING = _struct(("ym", S), ("part_no", S), ("cm", S), ("warehouse", S),
                                   ("opening_reject_qty", QTY))

RECEIPTS = _struct(("entry_id", T.LongType()), ("receipt_date", S), ("part_no", S), ("cm", S),
                   ("warehouse", S), ("qty", QTY), ("entry_ts", TS))

ISSUES = _struct(("entry_id", T.LongType()), ("issue_date", S), ("part_no", S), ("cm", S),
                 ("warehouse", S), ("qty", QTY), ("reject_flag", S), ("ledger", S),
                 ("entry_ts", TS))

PART_MASTER = _struct(("part_no", S), ("cm", S), ("disposal_code", S), ("stop_date", S),
                      *[(f"location_{i}", S) for i in range(1, 9)])

UNIT_VERSION = _struct(("unit", S), ("valid_from", T.DateType()), ("valid_to", T.DateType()),
                       ("state_flag", S))
SUPPLIER_SHARE = _struct(("division", S), ("supplier_code", S), ("supplier_name", S),
                         ("share", QTY), ("valid_from", T.DateType()),
                         ("valid_to", T.DateType()))
PART_CATALOG = _struct(("part_no", S), ("description", S),
                       ("units", T.ArrayType(UNIT_VERSION, True)),
                       ("suppliers", T.ArrayType(SUPPLIER_SHARE, True)))

PART_STOCK_CURRENT = _struct(("part_no", S), ("cm", S), ("stock_qty", QTY), ("area", S),
                             ("updated_ts", TS))

MODELS = _struct(("model_code", S), ("model", S), ("model_type", S), ("status", S))

STOCK_BALANCE = _struct(("company", S), ("ym", S), ("site", S), ("model", S),
                        ("opening_qty", QTY), ("in_qty", QTY), ("out_qty", QTY),
                        ("closing_qty", QTY))

ASSORTMENTS = _struct(("company", S), ("assort_ts", TS), ("direction", S), ("model", S),
                      ("pallet_type", S), ("pallet_no", S), ("qty", QTY))

DELIVERY_ITEM = _struct(("model", S), ("pallet_type", S), ("qty", QTY), ("allocated_qty", QTY),
                        ("picked_qty", QTY), ("confirm_flag", S), ("interface_flag", S),
                        ("updated_ts", TS))
DELIVERIES = _struct(("invoice_no", S), ("order_no", S), ("company", S), ("delivery_ts", TS),
                     ("updated_ts", TS), ("loads", T.ArrayType(TS, True)),
                     ("items", T.ArrayType(DELIVERY_ITEM, True)))

TRANSFER_LINE = _struct(("model", S), ("pallet_type", S), ("received_qty", QTY))
TRANSFERS = _struct(("transfer_no", S), ("received_ts", TS), ("from_site", S), ("to_site", S),
                    ("transfer_status", S), ("receipt_status", S),
                    ("lines", T.ArrayType(TRANSFER_LINE, True)))

# Raw inputs, by table name.
INPUTS: dict[str, T.StructType] = {
    "part_opening": PART_OPENING,
    "warehouse_opening": WAREHOUSE_OPENING,
    "warehouse_reject_opening": WAREHOUSE_REJECT_OPENING,
    "receipts": RECEIPTS,
    "issues": ISSUES,
    "part_master": PART_MASTER,
    "part_catalog": PART_CATALOG,
    "part_stock_current": PART_STOCK_CURRENT,
    "models": MODELS,
    "stock_balance": STOCK_BALANCE,
    "assortments": ASSORTMENTS,
    "deliveries": DELIVERIES,
    "transfers": TRANSFERS,
}

# Tables the jobs write.
MOVEMENTS = _struct(("source", S), ("entry_id", T.LongType()), ("movement_date", T.DateType()),
                    ("part_no", S), ("cm", S), ("warehouse", S), ("qty", QTY),
                    ("reject_flag", S), ("ledger", S), ("entry_ts", TS))

QUARANTINE = _struct(("source", S), ("entry_id", T.LongType()), ("reason", S))

PART_STOCK_DAILY = _struct(("snapshot_date", T.DateType()), ("part_no", S), ("cm", S),
                           ("supplier_code", S), ("stock_qty", SUM_QTY), ("revision", S),
                           ("inserted_ts", TS))

PART_STOCK_SYNCED = _struct(("part_no", S), ("cm", S), ("stock_qty", SUM_QTY), ("area", S),
                            ("updated_ts", TS))

MODEL_STOCK_DAILY = _struct(("snapshot_date", T.DateType()), ("model", S),
                            ("inventory_qty", SUM_QTY), ("created_ts", TS), ("created_by", S))

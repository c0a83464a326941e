"""Finished goods: active models, monthly stock, assortments, deliveries and transfers.

Joins carry no broadcast hints: the model master and monthly stock are small in practice,
but nothing bounds them, so Spark broadcasts them only when its size estimate or the
shuffle size measured by adaptive execution is under the broadcast threshold, and uses a
shuffled join otherwise. Deliveries and transfers carry their loads, items and lines as
nested lists; those are exploded in place and aggregated map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod, in_month
from onhand.functions.keys import trim_text
from onhand.sources.schemas import SUM_QTY

DEFAULT_COMPANY = "C1"
DEFAULT_SITES = ("S0", "S1")
DEFAULT_HOME_SITE = "S0"

# Model types that never count toward finished-goods stock.
EXCLUDED_MODEL_TYPES = ["PACKING", "SPECIAL"]
ACTIVE_STATUS = "ACTIVE"
IN = "IN"
OUT = "OUT"
# Transfer states that mean "arrived": the source system spells the first one this way.
TRANSFERRED_STATUS = "Transfered"
RECEIVED_STATUS = "Received"
CONFIRMED = "F"
EXPORT_INVOICE_PREFIX = "E"
SNAPSHOT_CREATOR = "BATCH"


def zero() -> Column:
    """Decimal zero of the summed-quantity type."""
    return F.lit(0).cast(SUM_QTY)


def _q(col: Column) -> Column:
    return col.cast(SUM_QTY)


def active_models(models: DataFrame) -> DataFrame:
    """Distinct active ``(model_code, model, model_type)`` with the factory code.

    Status must be ``ACTIVE`` after trimming; the type must be set, not a packing or special
    type, and at least 3 characters long without trailing blanks. The factory is the first
    3 characters of the type. Ordered by model.
    """
    t = F.col("model_type")
    rows = models.where((trim_text("status") == F.lit(ACTIVE_STATUS)) & t.isNotNull()
                        & ~t.isin(*EXCLUDED_MODEL_TYPES) & (F.length(F.rtrim(t)) >= 3))
    return (rows.select(trim_text("model_code").alias("model_code"),
                        trim_text("model").alias("model"), "model_type")
                .distinct()
                .withColumn("factory", F.substring("model_type", 1, 3))
                .orderBy("model", "model_code", "model_type"))


def active_model_names(models: DataFrame) -> DataFrame:
    """One row per distinct active model, however many codes it has."""
    return active_models(models).select("model").distinct()


def monthly_stock(stock_balance: DataFrame, period: RunPeriod, company: str = DEFAULT_COMPANY,
                  sites: Sequence[str] = DEFAULT_SITES) -> DataFrame:
    """Month stock totals per model over the chosen company and sites (every row counts)."""
    model = trim_text("model")
    rows = stock_balance.where((trim_text("company") == F.lit(company))
                               & (trim_text("ym") == F.lit(period.ym))
                               & trim_text("site").isin(*sites)
                               & model.isNotNull() & (model != ""))
    return rows.groupBy(model.alias("model")).agg(
        *[_q(F.sum(c)).alias(c) for c in ("opening_qty", "in_qty", "out_qty", "closing_qty")]
    ).select(F.lit(period.ym).alias("ym"), "model", "opening_qty", "in_qty", "out_qty",
             "closing_qty")


def assortment_movements(assortments: DataFrame, period: RunPeriod,
                         company: str = DEFAULT_COMPANY) -> DataFrame:
    """Quantity moved per day, direction, model and pallet type in the run month.

    Direction is kept as stored; rows without a model or pallet number are left out.
    """
    rows = assortments.where((F.col("company") == F.lit(company)) & F.col("model").isNotNull()
                             & F.col("pallet_no").isNotNull() & in_month("assort_ts", period))
    return rows.groupBy(F.to_date("assort_ts").alias("movement_date"), "direction",
                        trim_text("model").alias("model"), "pallet_type").agg(
        _q(F.sum("qty")).alias("qty"))


def _first_load_in_month(period: RunPeriod) -> Column:
    """A delivery row's earliest load event in the run month, NULL when it has none."""
    return F.array_min(F.filter("loads", lambda t: in_month(t, period)))


def first_load_dates(deliveries: DataFrame, period: RunPeriod) -> DataFrame:
    """Earliest load day in the run month per ``(invoice_no, order_no)``.

    Loads in other months are ignored, so a delivery loaded in two months counts in both.
    """
    loads = deliveries.select("invoice_no", "order_no",
                              _first_load_in_month(period).alias("load_ts"))
    return (loads.where(F.col("load_ts").isNotNull())
                 .groupBy("invoice_no", "order_no")
                 .agg(F.to_date(F.min("load_ts")).alias("load_date")))


def delivery_items(deliveries: DataFrame) -> DataFrame:
    """One row per item with its delivery's columns; model trimmed."""
    return (deliveries.select("invoice_no", "order_no", "company", "delivery_ts",
                              F.col("updated_ts").alias("delivery_updated_ts"),
                              F.explode("items").alias("it"))
                      .select("*", trim_text(F.col("it.model")).alias("model"))
                      .select("invoice_no", "order_no", "company", "delivery_ts",
                              "delivery_updated_ts", "model", "it.pallet_type", "it.qty",
                              "it.allocated_qty", "it.picked_qty", "it.confirm_flag",
                              "it.interface_flag", F.col("it.updated_ts").alias("item_updated_ts")))


def shipments(deliveries: DataFrame, period: RunPeriod) -> DataFrame:
    """Picked quantity per delivery loaded in the run month, first load day and model.

    Items of every row with the same invoice and order count, whatever the company, flags or
    dates. A delivery without items keeps one row with NULL model and quantity.

    The orders loaded in the month are found first, from their load events alone. Only their rows
    are joined and unfolded into items, so all earlier and later deliveries are left alone. A
    window per delivery, which holds one row per model, tells whether it has any items.
    """
    rows = deliveries.join(first_load_dates(deliveries, period), ["invoice_no", "order_no"]).select(
        "invoice_no", "order_no", "load_date", F.posexplode_outer("items").alias("pos", "it"))
    is_item = F.col("pos").isNotNull()
    per_model = (rows.select("invoice_no", "order_no", "load_date", is_item.alias("is_item"),
                             F.when(is_item, trim_text(F.col("it.model"))).alias("model"),
                             F.col("it.picked_qty").alias("picked_qty"))
                 .groupBy("invoice_no", "order_no", "load_date", "is_item", "model")
                 .agg(_q(F.sum("picked_qty")).alias("picked_qty")))
    w = Window.partitionBy("invoice_no", "order_no")
    j = per_model.select("*", F.max(F.col("is_item")).over(w).alias("any_item"))
    return (j.where(F.col("is_item") | ~F.col("any_item"))
             .select("invoice_no", "order_no", "load_date", "model",
                     F.when(F.col("is_item"), F.col("picked_qty")).alias("picked_qty")))


def loads_without_lines(deliveries: DataFrame, period: RunPeriod) -> DataFrame:
    """Deliveries loaded in the run month of which no row carries any item."""
    rows = deliveries.select("invoice_no", "order_no", _first_load_in_month(period).alias("load_ts"),
                             F.coalesce(F.size("items") > 0, F.lit(False)).alias("has_items"))
    return (rows.groupBy("invoice_no", "order_no")
                .agg(F.min("load_ts").alias("load_ts"), F.max("has_items").alias("has_items"))
                .where(F.col("load_ts").isNotNull() & ~F.col("has_items"))
                .select("invoice_no", "order_no", F.to_date("load_ts").alias("load_date")))


def export_sales(deliveries: DataFrame, period: RunPeriod,
                 company: str = DEFAULT_COMPANY) -> DataFrame:
    """Confirmed export items per invoice, header update day and model in the run month."""
    items = delivery_items(deliveries.where(
        (F.col("company") == F.lit(company))
        & F.col("invoice_no").startswith(EXPORT_INVOICE_PREFIX)
        & in_month("delivery_ts", period)))
    items = items.where((F.col("confirm_flag") == F.lit(CONFIRMED))
                        & F.col("interface_flag").isin("F", "U")
                        & in_month("item_updated_ts", period))
    return items.groupBy("invoice_no", F.to_date("delivery_updated_ts").alias("updated_date"),
                         "model").agg(_q(F.sum("picked_qty")).alias("picked_qty"))


def domestic_sales(deliveries: DataFrame, period: RunPeriod,
                   company: str = DEFAULT_COMPANY) -> DataFrame:
    """Confirmed, interfaced items per delivery day, model and pallet type in the run month.

    No invoice filter: export invoices are included.
    """
    items = delivery_items(deliveries.where((F.col("company") == F.lit(company))
                                            & in_month("delivery_ts", period)))
    items = items.where((F.col("confirm_flag") == F.lit(CONFIRMED))
                        & (F.col("interface_flag") == F.lit(CONFIRMED)))
    return items.groupBy(F.to_date("delivery_ts").alias("delivery_date"), "model",
                         "pallet_type").agg(
        _q(F.sum("qty")).alias("qty"), _q(F.sum("allocated_qty")).alias("allocated_qty"),
        _q(F.sum("picked_qty")).alias("picked_qty"))


def delivery_pick_shortfall(deliveries: DataFrame, period: RunPeriod,
                            company: str = DEFAULT_COMPANY) -> DataFrame:
    """Items of the run month's deliveries picked short of the ordered quantity."""
    items = delivery_items(deliveries.where((F.col("company") == F.lit(company))
                                            & in_month("delivery_ts", period)))
    short = items.where(F.col("picked_qty").isNull() | (F.col("picked_qty") < F.col("qty")))
    return short.select("invoice_no", "order_no", "model", "pallet_type", "qty",
                        "allocated_qty", "picked_qty",
                        _q(F.col("qty") - F.coalesce(F.col("picked_qty"), F.lit(0)))
                        .alias("short_qty"))


def received_transfers(transfers: DataFrame, period: RunPeriod) -> DataFrame:
    return transfers.where((F.col("transfer_status") == F.lit(TRANSFERRED_STATUS))
                           & (F.col("receipt_status") == F.lit(RECEIVED_STATUS))
                           & in_month("received_ts", period))


def site_transfers(transfers: DataFrame, period: RunPeriod,
                   home_site: str = DEFAULT_HOME_SITE) -> DataFrame:
    """Received transfer lines into or out of the home site, ordered by receipt time.

    The transfer number comes from the line, so a transfer without lines shows NULL there.
    A home-to-home transfer is ``OUT``.
    """
    t = received_transfers(transfers, period).where(
        (F.col("from_site") == F.lit(home_site)) | (F.col("to_site") == F.lit(home_site)))
    rows = t.select("*", F.explode_outer("lines").alias("ln"))
    # Ties in receipt time may come in any order; the extra sort columns let the range
    # partitioning of the sort split a timestamp shared by very many lines.
    return (rows.orderBy("received_ts", "transfer_no", F.col("ln.model"), F.col("ln.pallet_type"))
                .select(F.to_date("received_ts").alias("received_date"),
                        F.when(F.col("ln").isNotNull(), F.col("transfer_no")).alias("transfer_no"),
                        F.col("ln.model").alias("model"),
                        F.col("ln.pallet_type").alias("pallet_type"),
                        F.col("ln.received_qty").alias("received_qty"),
                        "from_site", "to_site",
                        F.when(F.col("from_site") == F.lit(home_site), F.lit(OUT))
                         .otherwise(F.lit(IN)).alias("direction")))


def transfer_flow_by_site(transfers: DataFrame, period: RunPeriod) -> DataFrame:
    """Received transfer quantity into and out of every site per model in the run month."""
    lines = (received_transfers(transfers, period)
             .select("from_site", "to_site", F.explode("lines").alias("ln"))
             .select("from_site", "to_site", trim_text(F.col("ln.model")).alias("model"),
                     F.col("ln.received_qty").alias("q")))
    flows = (lines.select(F.col("to_site").alias("site"), "model", F.col("q").alias("in_q"),
                          F.lit(None).cast("decimal(18,4)").alias("out_q"))
             .unionByName(lines.select(F.col("from_site").alias("site"), "model",
                                       F.lit(None).cast("decimal(18,4)").alias("in_q"),
                                       F.col("q").alias("out_q"))))
    agg = flows.groupBy("site", "model").agg(
        _q(F.coalesce(F.sum("in_q"), zero())).alias("in_qty"),
        _q(F.coalesce(F.sum("out_q"), zero())).alias("out_qty"))
    return agg.withColumn("net_qty", _q(F.col("in_qty") - F.col("out_qty")))


def model_movement_totals(movements: DataFrame, shipped: DataFrame,
                          domestic: DataFrame | None, period: RunPeriod) -> DataFrame:
    """Per model, from month start to the run date: assortments in and out, shipped, domestic.

    ``movements`` is :func:`assortment_movements`, ``shipped`` :func:`shipments`, ``domestic``
    :func:`domestic_sales`. Directions other than exactly ``IN`` and ``OUT`` are ignored.
    With ``domestic=None`` the deliveries are not read for domestic sales and the result has
    no ``domestic_qty`` column (the inventory formula does not use it).
    """
    none = F.lit(None).cast(SUM_QTY)
    cut = F.lit(period.run_date)
    a = movements.where(F.col("movement_date") <= cut).select(
        "model",
        F.when(F.col("direction") == F.lit(IN), F.col("qty")).alias("assort_in_qty"),
        F.when(F.col("direction") == F.lit(OUT), F.col("qty")).alias("assort_out_qty"),
        none.alias("shipped_qty"))
    s = shipped.where(F.col("load_date") <= cut).select(
        "model", none.alias("assort_in_qty"), none.alias("assort_out_qty"),
        F.col("picked_qty").alias("shipped_qty"))
    rows = a.unionByName(s)
    cols = ["assort_in_qty", "assort_out_qty", "shipped_qty"]
    if domestic is not None:
        d = domestic.where(F.col("delivery_date") <= cut).select(
            "model", none.alias("assort_in_qty"), none.alias("assort_out_qty"),
            none.alias("shipped_qty"), F.col("picked_qty").alias("domestic_qty"))
        rows = rows.withColumn("domestic_qty", none).unionByName(d)
        cols.append("domestic_qty")
    rows = rows.where(F.col("model").isNotNull())
    return rows.groupBy("model").agg(*[_q(F.coalesce(F.sum(c), zero())).alias(c) for c in cols])


def model_inventory_from(active: DataFrame, stock: DataFrame, totals: DataFrame) -> DataFrame:
    """``inventory_qty = opening + assort_in - shipped - assort_out`` per active model.

    Every missing term is 0, so an idle model reports 0; negatives stay.
    """
    j = (active.join(stock.select("model", "opening_qty"), "model", "left")
               .join(totals, "model", "left"))
    def term(c: str) -> Column:
        return F.coalesce(F.col(c), zero())

    inventory = term("opening_qty") + term("assort_in_qty") - term("shipped_qty") \
        - term("assort_out_qty")
    return j.select("model", _q(inventory).alias("inventory_qty"))


def model_inventory(models: DataFrame, stock_balance: DataFrame, assortments: DataFrame,
                    deliveries: DataFrame, period: RunPeriod, company: str = DEFAULT_COMPANY,
                    sites: Sequence[str] = DEFAULT_SITES) -> DataFrame:
    """Finished-goods stock on hand per active model on the run date.

    Domestic and export sales and transfers do not enter the formula.
    """
    totals = model_movement_totals(assortment_movements(assortments, period, company),
                                   shipments(deliveries, period), None, period)
    return model_inventory_from(active_model_names(models),
                                monthly_stock(stock_balance, period, company, sites), totals)


def open_orders(deliveries: DataFrame, period: RunPeriod) -> DataFrame:
    """Delivery rows of orders without any load event up to the run date.

    An order is open only if none of its delivery rows was loaded, whenever and for whichever
    company, so this is decided per order, before any item is unfolded.
    """
    order = ["invoice_no", "order_no"]
    loaded = F.coalesce(F.exists("loads", lambda t: t < F.lit(period.day_after)), F.lit(False))
    return deliveries.where(~loaded).select(*order, "delivery_ts", "items").join(
        deliveries.where(loaded).select(*order).distinct(), order, "left_anti")


def reserved_quantities(deliveries: DataFrame, period: RunPeriod) -> DataFrame:
    """Quantity allocated per model to :func:`open_orders`."""
    items = open_orders(deliveries, period).select(F.explode("items").alias("it"))
    return items.groupBy(trim_text(F.col("it.model")).alias("model")).agg(
        F.sum("it.allocated_qty").alias("reserved_qty"))


def order_fill_plan(inventory: DataFrame, deliveries: DataFrame, period: RunPeriod) -> DataFrame:
    """Which open orders the finished stock can fill, served by delivery date.

    ``inventory`` is :func:`model_inventory`. One row per open order and model; orders without a date
    come last, equal dates go by invoice and order number. An order that cannot be completed keeps
    what it got. A model with very many orders is cut into delivery days, each of which starts from
    the total of the days before it.
    """
    order, it = ["invoice_no", "order_no"], F.col("it")
    rows = open_orders(deliveries, period)
    dates = rows.groupBy(*order).agg(F.min("delivery_ts").alias("delivery_ts"))
    wanted = (rows.select(*order, F.explode("items").alias("it"))
              .select(*order, trim_text(it["model"]).alias("model"), it["qty"].alias("qty"))
              .where("model <> '' and qty > 0")
              .groupBy(*order, "model").agg(_q(F.sum("qty")).alias("ordered_qty"))
              .join(dates, order)
              .withColumn("day", F.coalesce(F.to_date("delivery_ts"), F.lit("9999-12-31").cast("date"))))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = wanted.groupBy("model", "day").agg(F.sum("ordered_qty").alias("ordered"))
    stock = F.greatest(F.coalesce("inventory_qty", zero()), zero())
    days = days.join(inventory, "model", "left").select(
        "model", "day", (stock - F.coalesce(F.sum("ordered").over(
            earlier(Window.partitionBy("model").orderBy("day"))), zero())).alias("left_before"))
    in_day = earlier(Window.partitionBy("model", "day").orderBy(
        F.asc_nulls_last("delivery_ts"), *order))
    before = F.coalesce(F.sum("ordered_qty").over(in_day), zero())
    filled = F.greatest(F.least("ordered_qty", F.col("left_before") - F.col("before")), zero())
    served = (wanted.withColumn("before", before).join(days, ["model", "day"])
              .withColumn("filled_qty", _q(filled))
              .withColumn("short_qty", _q(F.col("ordered_qty") - F.col("filled_qty"))))
    ready = F.max("short_qty").over(Window.partitionBy(*order)) == 0
    return served.select(*order, "model", "delivery_ts", "ordered_qty", "filled_qty", "short_qty",
                         ready.alias("order_ready"))


def available_to_promise(inventory: DataFrame, reserved: DataFrame) -> DataFrame:
    """What sales can still promise per model: stock on hand minus :func:`reserved_quantities`.

    ``inventory`` is :func:`model_inventory`. Negative results stay: they were promised twice.
    """
    held = F.coalesce("reserved_qty", zero())
    return inventory.join(reserved, "model", "left").select(
        "model", "inventory_qty", _q(held).alias("reserved_qty"),
        _q(F.col("inventory_qty") - held).alias("available_qty"))


def model_stock_by_day(models: DataFrame, stock_balance: DataFrame, assortments: DataFrame,
                       deliveries: DataFrame, period: RunPeriod, company: str = DEFAULT_COMPANY,
                       sites: Sequence[str] = DEFAULT_SITES) -> DataFrame:
    """Stock of each active model at the end of every day from month start to the run date.

    Daily net changes are aggregated per model and day, then accumulated with a running sum
    per model (at most 31 rows per window partition).
    """
    mv = assortment_movements(assortments, period, company)
    sh = shipments(deliveries, period)
    deltas = (mv.select("model", F.col("movement_date").alias("stock_date"),
                        F.when(F.col("direction") == F.lit(IN), F.col("qty"))
                         .when(F.col("direction") == F.lit(OUT), -F.col("qty"))
                         .alias("delta"))
              .unionByName(sh.select("model", F.col("load_date").alias("stock_date"),
                                     (-F.col("picked_qty")).alias("delta")))
              .where(F.col("model").isNotNull() & (F.col("stock_date") <= F.lit(period.run_date)))
              .groupBy("model", "stock_date").agg(F.sum("delta").alias("delta")))
    stock = monthly_stock(stock_balance, period, company, sites).select("model", "opening_qty")
    days = F.sequence(F.lit(period.month_start), F.lit(period.run_date))
    grid = (active_model_names(models)
            .join(stock, "model", "left")
            .select("model", "opening_qty", F.explode(days).alias("stock_date")))
    j = grid.join(deltas, ["model", "stock_date"], "left")
    w = Window.partitionBy("model").orderBy("stock_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = F.coalesce(F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w), F.lit(0))
    return j.select("model", "stock_date",
                    _q(F.coalesce(F.col("opening_qty"), zero()) + running).alias("inventory_qty"))


def open_pallets(assortments: DataFrame, period: RunPeriod,
                 company: str = DEFAULT_COMPANY) -> DataFrame:
    """Pallets whose latest movement up to the run date is into stock, with what they hold.

    Two map-side-combined aggregations: per pallet and timestamp, then per pallet keeping the
    latest timestamp, so a pallet with very many movements never lands whole in one task.
    """
    rows = assortments.where((F.col("company") == F.lit(company)) & F.col("pallet_no").isNotNull()
                             & (F.col("assort_ts") < F.lit(period.day_after)))
    is_in = F.col("direction") == F.lit(IN)
    at_ts = rows.groupBy("pallet_no", "assort_ts").agg(
        F.max(is_in.cast("int")).alias("has_in"),
        F.max((F.col("direction") == F.lit(OUT)).cast("int")).alias("has_out"),
        _q(F.sum(F.when(is_in, F.col("qty")))).alias("qty"),
        F.min(F.when(is_in, trim_text("model"))).alias("model"),
        F.min(F.when(is_in, F.col("pallet_type"))).alias("pallet_type"))
    latest = at_ts.groupBy("pallet_no").agg(
        F.max_by(F.struct("assort_ts", "has_in", "has_out", "qty", "model", "pallet_type"),
                 F.col("assort_ts")).alias("last"))
    return (latest.where((F.col("last.has_in") == 1) & (F.coalesce(F.col("last.has_out"), F.lit(0)) == 0))
                  .select("pallet_no", F.col("last.assort_ts").alias("last_in_ts"),
                          F.col("last.model").alias("model"),
                          F.col("last.pallet_type").alias("pallet_type"),
                          F.col("last.qty").alias("qty")))

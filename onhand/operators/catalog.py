"""Engineering catalog: units of measure over time and the purchase split between suppliers.

``part_catalog`` holds one row per part number with two nested lists. Choosing a part's unit
or main supplier needs only that part's row, so those choices are made with higher-order
array functions on the row itself after one join by part number: no explode, no extra
shuffle. Only the supplier directory, which spans all parts, is a real aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onhand.functions.dates import RunPeriod
from onhand.functions.keys import trim_text
from onhand.sources.schemas import SUM_QTY

# Units with this state flag are withdrawn.
WITHDRAWN_FLAG = "2"


def catalog_by_part(part_catalog: DataFrame, *columns: str) -> DataFrame:
    """Catalog rows keyed by trimmed ``part_no`` with the chosen columns."""
    return part_catalog.select(trim_text("part_no").alias("part_no"), *columns)


def _unit_dates_cover(u: Column, period: RunPeriod) -> Column:
    return (u["valid_from"] <= F.lit(period.month_start)) & (u["valid_to"] > F.lit(period.run_date))


def _unit_qualifies(u: Column, period: RunPeriod) -> Column:
    flag = u["state_flag"]
    return _unit_dates_cover(u, period) & flag.isNotNull() & (flag != F.lit(WITHDRAWN_FLAG))


def qualifying_units(units: Column, period: RunPeriod) -> Column:
    """Distinct unit texts whose version covers the whole month to date and is not withdrawn.

    A unit must be valid from the month start to after the run date, so a mid-month change
    gives no unit; this is not an as-of lookup.
    """
    valid = F.filter(units, lambda u: _unit_qualifies(u, period))
    return F.array_distinct(F.transform(valid, lambda u: u["unit"]))


def effective_unit(parts: DataFrame, part_catalog: DataFrame, period: RunPeriod) -> DataFrame:
    """Adds ``unit``; a part with several distinct qualifying units repeats, none gives NULL."""
    cat = catalog_by_part(part_catalog, "units")
    j = parts.join(cat, "part_no", "left")
    return (j.withColumn("unit", F.explode_outer(qualifying_units(F.col("units"), period)))
             .drop("units"))


def _on(when: RunPeriod | Column) -> Column:
    return F.lit(when.run_date) if isinstance(when, RunPeriod) else when


def _supplier_valid(s: Column, when: RunPeriod | Column) -> Column:
    d = _on(when)
    return (s["valid_from"] <= d) & (s["valid_to"] > d)


def best_supplier_code(suppliers: Column, division: Column,
                       when: RunPeriod | Column) -> Column:
    """Trimmed code of the entry of ``division`` valid on the day with the largest share.

    ``when`` is a run (its run date) or a date column, so a backfill can pick per day. Ties
    go to the smallest code, NULL shares rank last, a repeated entry is one candidate
    (shares are never added). NULL when no entry qualifies.
    """
    valid = F.filter(suppliers, lambda s: (trim_text(s["division"]) == division)
                     & _supplier_valid(s, when))
    ranked = F.transform(valid, lambda s: F.struct(
        s["share"].isNull().alias("no_share"), (-s["share"]).alias("neg_share"),
        trim_text(s["supplier_code"]).alias("code")))
    return F.array_min(ranked)["code"]


def supplier_directory(part_catalog: DataFrame) -> DataFrame:
    """Short name per ``(division, supplier_code)`` over every supplier entry, both trimmed.

    The name is the smallest non-NULL trimmed name among the entries; entries without a code
    are left out.
    """
    s = part_catalog.select(F.explode("suppliers").alias("s"))
    s = s.select(trim_text(F.col("s.division")).alias("division"),
                 trim_text(F.col("s.supplier_code")).alias("supplier_code"),
                 trim_text(F.col("s.supplier_name")).alias("supplier_name"))
    s = s.where(F.col("supplier_code").isNotNull() & (F.col("supplier_code") != ""))
    return s.groupBy("division", "supplier_code").agg(F.min("supplier_name").alias("supplier_name"))


def primary_supplier(parts: DataFrame, part_catalog: DataFrame, period: RunPeriod, *,
                     directory: DataFrame | None = None) -> DataFrame:
    """Adds ``supplier_code`` and ``supplier_name`` to rows keyed by ``part_no``, ``division``.

    All ``cm`` variants of a part number share its supplier.
    """
    cat = catalog_by_part(part_catalog, "suppliers")
    j = parts.join(cat, "part_no", "left")
    j = j.withColumn("supplier_code", best_supplier_code(F.col("suppliers"), F.col("division"),
                                                          period)).drop("suppliers")
    d = directory if directory is not None else supplier_directory(part_catalog)
    return j.join(d, ["division", "supplier_code"], "left")


def unit_coverage_gaps(parts: DataFrame, part_catalog: DataFrame, period: RunPeriod) -> DataFrame:
    """Parts without exactly one qualifying unit version, with the first reason that applies."""
    cat = catalog_by_part(part_catalog, "units").withColumn("in_catalog", F.lit(True))
    j = parts.select("part_no", "cm").join(cat, "part_no", "left")
    units = F.col("units")
    n_ok = F.size(F.filter(units, lambda u: _unit_qualifies(u, period)))
    n_dates = F.size(F.filter(units, lambda u: _unit_dates_cover(u, period)))
    reason = (F.when(F.col("in_catalog").isNull(), F.lit("no_catalog"))
               .when(units.isNull() | (F.size(units) == 0), F.lit("no_units"))
               .when(n_ok > 1, F.lit("overlap"))
               .when((n_ok == 0) & (n_dates > 0), F.lit("withdrawn"))
               .when(n_ok == 0, F.lit("not_covering")))
    return j.select("part_no", "cm", reason.alias("reason")).where(F.col("reason").isNotNull())


def supplier_share_gaps(part_catalog: DataFrame, period: RunPeriod) -> DataFrame:
    """Per part and division, valid purchase shares that do not add up to 100 percent.

    Every listed entry counts (a repeated entry twice); NULL shares add nothing. Computed
    inside each catalog row, so this needs no shuffle.
    """
    divisions = F.array_distinct(F.transform("suppliers", lambda s: trim_text(s["division"])))
    rows = part_catalog.select(trim_text("part_no").alias("part_no"), "suppliers",
                               F.explode(divisions).alias("division"))
    valid = F.filter("suppliers", lambda s: trim_text(s["division"]).eqNullSafe(F.col("division"))
                     & _supplier_valid(s, period))
    total = F.aggregate(valid, F.lit(0).cast(SUM_QTY),
                        lambda acc, s: (acc + F.coalesce(s["share"], F.lit(0))).cast(SUM_QTY))
    out = rows.select("part_no", "division", F.size(valid).cast("bigint").alias("entries"),
                      total.alias("total_share"))
    return out.where(F.col("total_share") != F.lit(100))

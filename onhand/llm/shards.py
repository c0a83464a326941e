"""Splitting a corpus into shards that all carry the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onhand.sources.tables import read_table

BUCKETS = 4096     # pieces a ranking is split into; each is sorted by a task of its own


def _rank(rows: DataFrame, group: list[str], order: Column, bucket: Column,
          within: list[str | Column], name: str) -> DataFrame:
    """Add the 0-based rank ``name`` within ``group`` and the group's size ``name_of``.

    Rows are dealt into ``BUCKETS`` value ranges of ``order`` and ranked inside each; the
    counts of the lower buckets (at most ``BUCKETS`` per group) are added on top. So a group
    that holds most rows is ranked by many tasks.
    """
    rows = rows.withColumn("__b", bucket).withColumn("__o", order)
    counts = rows.groupBy(*group, "__b").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*group or [F.lit(0)]).orderBy("__b")
    counts = counts.select(
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(group)], F.col("__b").alias("__cb"),
        (F.sum("__n").over(before) - F.col("__n")).alias("__before"),
        F.sum("__n").over(Window.partitionBy(*group or [F.lit(0)])).alias(f"{name}_of"))
    same = F.col("__b") == F.col("__cb")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"__g{i}"))
    place = Window.partitionBy(*group, "__b").orderBy("__o", *within)
    return (rows.withColumn("__r", F.row_number().over(place) - 1).join(counts, same)
            .withColumn(name, F.col("__r") + F.col("__before"))
            .drop("__b", "__o", "__r", "__cb", "__before", *[f"__g{i}" for i in range(len(group))]))


def interleave(rows: DataFrame, shards: int, source_col: str = "source",
               id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (0, 1, ... in the shard) to every row.

    Rows are shuffled within their source by a seeded hash of the id. A row ranked r of the n
    of its source gets the fraction (r + u) / n, where u is the source's own random number between
    0 and 1, so that many small sources do not all meet in the middle. All rows are sorted by
    fraction and cut into equal runs. Each run covers the same share of every source, and run lengths differ by
    one row at most. A null source is a source of its own; null and repeated ids are ordinary
    rows. Columns named ``shard`` or ``slot`` are replaced.
    """
    keys = rows.drop("shard", "slot").withColumn("__h", F.xxhash64(F.lit(seed), id_col))
    keys = keys.withColumn("__s", F.col(source_col).cast("string"))
    ranked = _rank(keys, ["__s"], F.col("__h"), F.shiftrightunsigned("__h", 52), [id_col], "__rank")
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("start"), "__s"), 11) / 2.0 ** 53
    ranked = ranked.withColumn("__f", (F.col("__rank") + start) / F.col("__rank_of"))
    placed = _rank(ranked, [], F.col("__f"), F.floor(F.col("__f") * BUCKETS), ["__s", "__h", id_col],
                   "__place")
    return (placed.withColumn("shard", F.expr(f"__place * {shards} div __place_of").cast("int"))
            .withColumn("slot", F.expr(
                f"__place - (shard * __place_of + {shards - 1}) div {shards}").cast("long"))
            .drop("__h", "__s", "__f", "__rank", "__rank_of", "__place", "__place_of"))


def write_shards(rows: DataFrame, path: str, shards: int, source_col: str = "source",
                 id_col: str = "doc_id", seed: int = 17) -> None:
    """Write ``rows`` as Parquet folders ``shard=N``, each sorted by ``slot``."""
    placed = interleave(rows, shards, source_col, id_col, seed)
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleave(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Groups of nearly equal embeddings, found by sorting them along random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from onhand.llm.components import components, forest
from onhand.session import new_run_dir
from onhand.sources.tables import read_table

BITS = 31         # random hashes of one bit that make up a sorting key
PREFIX = 16       # vectors that agree in this many leading bits are compared at any distance
SPAN = 16         # windows that one task compares with each other
SEED = 11


def _matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _sorting_keys(passes: int):
    """Add to every vector one key per pass: the signs of its random projections, in order."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims, out = batch["dim"].to_numpy(), np.zeros((len(batch), passes), np.int32)
            for dim in set(dims.tolist()):
                rows = np.flatnonzero(dims == dim)
                planes = np.random.default_rng([SEED, dim]).standard_normal((dim, passes * BITS))
                signs = _matrix(batch["vector"].take(pa.array(rows)), dim) @ planes > 0
                out[rows] = signs.reshape(-1, passes, BITS) @ (1 << np.arange(BITS)[::-1])
            ends = np.arange(len(batch) + 1, dtype=np.int32) * passes
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, out.reshape(-1))],
                                  names=[*batch.schema.names, "keys"])
    return keys


def _compare(cosine: float):
    """Count and join the links inside a stretch of the order, or between two stretches.

    Two vectors meet in a pass when their windows are the same or adjacent, or when their keys
    share the prefix. Pairs that met in an earlier pass are left to that pass.
    """
    def links(table: pa.Table) -> pa.Table:
        now, dim, low, high = (table[c][0].as_py() for c in ("pass", "dim", "low", "high"))
        table = table.sort_by("place")
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        window, prefix = (_matrix(table[c], now + 1).astype(np.int64) for c in ("windows", "prefixes"))
        unit = _matrix(table["vector"], dim)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        count, joined = np.zeros(len(ids), np.int64), []

        def met(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
            return ((np.abs(window[a, n][:, None] - window[b, n]) <= 1)
                    | (prefix[a, n][:, None] == prefix[b, n]))

        def compare(a: np.ndarray, b: np.ndarray, same: bool) -> None:
            near = unit[a] @ unit[b].T >= cosine
            if same:
                near = np.triu(near, 1)
            rows, columns = near.any(axis=1), near.any(axis=0)
            a, b, near = a[rows], b[columns], near[np.ix_(rows, columns)]
            for before in range(now if len(a) else 0):
                near &= ~met(a, b, before)
            np.add.at(count, a, near @ copies[b])
            np.add.at(count, b, copies[a] @ near)
            left, right = np.nonzero(near)
            nodes = np.concatenate([a, b])
            root = forest(len(nodes), left, right + len(a))
            joined.append(np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))])

        parts = np.split(np.arange(len(ids)), np.flatnonzero(np.diff(window[:, now])) + 1)
        for i, a in enumerate(parts):
            for b in parts[i:]:
                first, second = window[a[0], now], window[b[0], now]
                if (first // SPAN, second // SPAN) != (low, high):
                    continue
                if second - first <= 1:
                    compare(a, b, first == second)
                elif prefix[a[-1], now] == prefix[b[0], now]:
                    shared = prefix[b[0], now]
                    compare(a[prefix[a, now] == shared], b[prefix[b, now] == shared], False)
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *joined], axis=1)
        root = forest(len(ids), pairs[0], pairs[1])
        linked = count > 0
        return pa.table({"id": ids[linked], "other": ids[root[linked]], "links": count[linked]})
    return links


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label",
                    passes: int = 10, window: int = 1024) -> DataFrame:
    """(id, n_links, component_id, kept) for every row, under ``id_col``'s name.

    Vectors link when their labels are equal and their cosine reaches the threshold; every link
    is checked in double precision. Vectors that are null, zero, or hold null or non-finite
    numbers, and those without a label, link with nothing. Equal vectors are compared once and
    counted as often as they occur. A row with a null id gets nulls.

    Each pass sorts the vectors of a label by a key of random one-bit hashes, cuts the order into
    windows and compares every vector with its own and the adjacent windows. Where more vectors
    than that share a long prefix of their keys, as in a large group of near-copies, all of them
    are compared, dealt to tasks in pairs of stretches. Pairs are counted in the first pass that
    brings them together and never leave their task: it returns a number and one link per vector.

    A pair is missed when no pass brings it together. A label of n vectors takes about
    b = log2(n / window) equal bits, so a pair at an angle a is missed with a chance of about
    (1 - (1 - a / pi) ** b) ** passes, and never in a label of up to a window. At a cosine of 0.93
    that is 0.02% for 20,000 vectors and 4% for a million; more passes find more.
    """
    spark = vectors.sparkSession
    base = new_run_dir(spark, "vectors")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    vector = F.col(vector_col)
    sound = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
             & F.exists(vector, lambda x: x != 0)
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                        & (F.abs(x) < float("inf"))))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
        F.coalesce(sound, F.lit(False)).alias("sound"), F.xxhash64(vector).alias("h1"),
        F.xxhash64(F.lit(1), vector).alias("h2"))
    same, kind = ["label", "h1", "h2"], ["label", "dim"]
    classes = stored(rows.where("sound").groupBy(*same).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("dim", F.size("vector")), "classes")

    keyed = classes.select(*kind, "id", "vector")
    keyed = keyed.mapInArrow(_sorting_keys(passes), StructType(
        [*keyed.schema.fields]).add("keys", ArrayType(IntegerType())))
    order = ["pass", *kind, "key", "id"]
    # The order is written with each row's number inside its part; adding the rows of all parts
    # before it (one number per part) gives its place.
    parts = stored(keyed.select(*kind, "id", F.posexplode("keys").alias("pass", "key"))
                   .repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id())
                   .withColumn("part", F.shiftright("row", 33)), "order")
    starts = parts.groupBy("part").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    place = F.col("row") + F.col("shift")
    placed = stored(parts.join(F.broadcast(starts), "part").select(
        *kind, "id", "pass", place.alias("place"), F.floor(place / window).alias("window"),
        F.shiftright("key", BITS - PREFIX).alias("prefix")), "placed")

    stretch = F.floor(F.col("window") / SPAN)
    run = [*kind, "pass", "prefix"]
    long_runs = placed.groupBy(*run).agg(F.min(stretch).alias("from"), F.max(stretch).alias("to")).where(
        F.col("from") < F.col("to"))
    met = placed.join(long_runs, run, "left").groupBy("id").agg(F.sort_array(F.collect_list(
        F.struct("pass", "place", "window", "prefix", "from", "to"))).alias("met"))
    own = F.floor(F.col("at.window") / SPAN)
    earlier = F.slice("met", 1, F.col("at.pass") + 1)
    dealt = (classes.select(*kind, "id", "copies", "vector").join(met, "id")
             .select("*", F.explode("met").alias("at"))
             .select(*kind, "id", "copies", "vector", "at.pass", "at.place", "at.from", "at.to", own.alias("own"),
                     F.floor((F.col("at.window") - 1) / SPAN).alias("before"),
                     F.floor((F.col("at.window") + 1) / SPAN).alias("after"),
                     earlier["window"].alias("windows"), earlier["prefix"].alias("prefixes"))
             .withColumn("other", F.explode(F.array_distinct(F.concat(
                 F.array("own", "before", "after"),
                 F.sequence(F.coalesce("from", "own"), F.coalesce("to", "own"))))))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .drop("own", "other", "before", "after", "from", "to"))
    found = stored(dealt.groupBy(*kind, "pass", "low", "high").applyInArrow(
        _compare(cosine), "id long, other long, links long"), "links")
    roots = components(found.select("id", "other"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.drop("vector", "dim").join(linked, "id", "left").join(roots, "id", "left").select(
        *same, F.lit(True).alias("sound"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    own = F.coalesce("component_id", "id")
    return rows.drop("vector").join(known, [*same, "sound"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0)))
        .cast("long").alias("n_links"), own.alias("component_id"), (F.col("id") == own).alias("kept"))


def similar_vector_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings whose cosine is 0.93 or more."""
    return similar_vectors(read_table(spark, sf_dir, "embeddings"))

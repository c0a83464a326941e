"""Groups of near-copies among documents, by exact Jaccard similarity of word shingles.

Documents that share min-hashes are compared with a few leaders, and alike ones form a group.
The join then keeps a matrix of shingles by groups: a group owns the union of its members'
leading shingles, and a document is compared with another group's members only if it shares
enough shingles with that union. Within a group, only members that no leader has linked with the
others are compared with all of it.

Shingles are ordered by (common, hash), where common ones are the most frequent of the whole
corpus. Of two documents whose similarity reaches the threshold, the first
``n - ceil(threshold * n) + c`` shingles have at least c in common, so the bound on the union
never loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.llm.components import components, forest
from onhand.llm.words import distinct, mix, row_shingles
from onhand.session import new_run_dir
from onhand.sources.tables import read_table

COMMON = 1 << 18        # most frequent shingles that are ordered last: 2 MB on every executor
MEMBERS, QUERIES = 512, 2048     # documents of a group that one task compares
# Odd factors that reorder shingles. Two min-hashes make a key; near-copies share most of the
# keys, and documents with a common passage few. Everybody is compared with each key's leaders.
ORDERS = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
LEADERS = 4
MARKS = 1 << 18          # rows of 64 marks that say which texts a join needs: 4 MB on every executor
ALIKE = 0.6              # share of the threshold from which documents form a group


def _least(n):
    """Shingles that a set of n must have in common with a similar one among the leading ones."""
    return 1 + n // 20


def _least_of(column: str):
    return 1 + F.floor(F.col(column) / 20)


def _common_shingles(docs: DataFrame, size: int, id_col: str, text_col: str) -> np.ndarray:
    """The shingles found most often, at most ``COMMON``; counts cover all documents.

    A shingle counts where a batch of documents holds it twice, which finds every shingle that
    many documents share. The list only orders shingles: results do not depend on it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {(len(s), int(s[0]) if len(s) else 0, int(s.sum())): s
                    for s in map(distinct, row_shingles(batch[0], size))}
            every = np.sort(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]))
            first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))[:len(every)])
            times = np.diff(np.append(first, len(every)))
            yield pa.record_batch([pa.array(every[first][times > 1].view(np.int64)),
                                   pa.array(times[times > 1])], names=["shingle", "n"])

    top = (docs.select(text_col).mapInArrow(count, "shingle long, n long")
           .groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 20")
           .orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toArrow())
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def _prints(docs: DataFrame, size: int, percent: int, common: np.ndarray, id_col: str,
            text_col: str) -> DataFrame:
    """Per document: number of shingles, 128-bit digest of the set, leading shingles, min-hashes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ones, twos, heads, keys = [], [], [], [], []
            for found in row_shingles(batch[1], size):
                found = distinct(found)
                n = len(found)
                counts.append(n)
                ones.append(int(found.sum()))
                twos.append(int(mix(found).sum()))
                least = np.array([(found * k).min() for k in ORDERS] if n else [], np.uint64)
                keys.append(mix(least[::2] * ORDERS[0] + least[1::2]).view(np.int64))
                lead = n - (percent * n + 99) // 100 + _least(n)
                if len(common) and n:
                    last = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] \
                        == found
                    found = np.concatenate((found[~last][:lead], found[last]))
                heads.append(found[:lead].view(np.int64))
            yield pa.record_batch(
                [batch[0], pa.array(counts, pa.int64()),
                 pa.array(np.array(ones, np.uint64).view(np.int64)),
                 pa.array(np.array(twos, np.uint64).view(np.int64)),
                 pa.array(keys, pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, heads)], dtype=np.int32),
                                          np.concatenate([*heads, np.zeros(0, np.int64)]))],
                names=["id", "n", "d1", "d2", "keys", "lead"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        read, "id long, n long, d1 long, d2 long, keys array<long>, lead array<long>")


def _compare(size: int, percent: int):
    """Link the queries (role 1) and the members (role 0) of a group's block.

    Links that reach the threshold are ``sure``; the others only say that documents are alike.
    Texts are cut into shingles here, as a compressed text is far smaller on its way than its
    hashes.
    """
    def links(table: pa.Table) -> pa.Table:
        texts = table["text"].cast(pa.large_string()).combine_chunks()
        sets = [distinct(s) for s in row_shingles(texts, size)]
        sizes = np.array([len(s) for s in sets])
        filled = sizes > 0      # rows that share an id may differ in text, and one may be empty
        ids, role = table["id"].to_numpy()[filled], table["role"].to_numpy()[filled]
        sets, sizes = [s for s in sets if len(s)], sizes[filled]
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        ranked = every[order]
        number = np.empty(len(every), np.int64)
        number[order] = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
        starts = np.concatenate(([0], np.cumsum(sizes)))
        mark = np.zeros(len(every), np.int64)
        found = {sure: [np.zeros((2, 0), np.int64)] for sure in (True, False)}
        for m in np.flatnonzero(role == (2 * role.sum() < len(role))):      # the fewer ones
            own = number[starts[m]:starts[m + 1]]
            mark[own] = 1
            both = np.add.reduceat(mark[number], starts[:-1])
            mark[own] = 0
            for sure, most in ((True, percent), (False, ALIKE * percent)):
                near = np.flatnonzero((role != role[m])
                                      & (100 * both >= most * (sizes + sizes[m] - both)))
                found[sure].append(np.stack([np.full(len(near), m), near]))
        out = []
        for sure, pairs in found.items():
            root = forest(len(ids), *np.concatenate(pairs, axis=1))
            moved = root != np.arange(len(ids))
            out.append(pa.table({"id": ids[moved], "other": ids[root[moved]],
                                 "sure": np.full(moved.sum(), sure)}))
        return pa.concat_tables(out)
    return links


def _spread(members: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows (grp, block, chunk, id, role): who is compared where, both given as (id, grp).

    Members are dealt into blocks and queries into chunks; every chunk meets every block.
    """
    count = lambda rows, name: rows.groupBy("grp").agg(F.count("*").alias(name))
    parts = lambda name, most: F.ceil(F.col(name) / most).cast("int")
    plan = count(members, "held").join(count(queries, "asks"), "grp").select(
        "grp", parts("held", MEMBERS).alias("blocks"), parts("asks", QUERIES).alias("chunks"))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one_of = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    held = members.join(plan, "grp").select("grp", "id", F.lit(0).alias("role"),
                                            one_of("blocks").alias("block"),
                                            all_of("chunks").alias("chunk"))
    asked = queries.join(plan, "grp").select("grp", "id", F.lit(1).alias("role"),
                                             all_of("blocks").alias("block"),
                                             one_of("chunks").alias("chunk"))
    return held.unionByName(asked)


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``wanted``, and a few others.

    Every wanted id sets one of ``64 * MARKS`` bits. The table of bits has a fixed size, so it can
    go to every executor, and texts that nobody asks for stay where they are. Other ids may share
    a bit, so a join by id has to follow.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("place")
    bit = "shiftleft(1L, cast(pmod(xxhash64(id, 1), 64) as int))"
    marks = wanted.groupBy(place).agg(F.expr(f"bit_or({bit})").alias("marks"))
    return (texts.withColumn("place", place).join(F.broadcast(marks), "place")
            .where(F.expr(f"marks & {bit} <> 0")).select(texts.columns))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``, under ``id_col``'s name.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest id reachable over links. A text of
    fewer words is one shingle; a null text or one without words has no shingles and no
    links. Rows with a null id get a null component; rows that share an id are one node.

    Equal sets are compared once. Groups of any size are compared in blocks of bounded size, and
    in large groups of near-copies most documents only meet a few leaders.
    """
    spark = docs.sparkSession
    base = new_run_dir(spark, "similar")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    common = _common_shingles(docs, size, id_col, text_col)
    prints = stored(_prints(docs, size, percent, common, id_col, text_col), "prints")
    classes = stored(prints.where("n > 0 and id is not null").groupBy("n", "d1", "d2")
                     .agg(F.min("id").alias("id"), F.first("keys").alias("keys")), "classes")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def linked(members: DataFrame, queries: DataFrame, name: str) -> DataFrame:
        """Links (id, other, sure) between the queries and the members of their groups."""
        dealt = stored(_spread(members, queries), f"{name}-dealt")
        return stored(dealt.join(_marked(texts, dealt), "id").groupBy("grp", "block", "chunk").applyInArrow(
            _compare(size, percent), "id long, other long, sure boolean"), name)

    keyed = classes.select("id", F.posexplode("keys").alias("order", "key"))
    leaders = keyed.groupBy("order", "key").agg(
        F.count("*").alias("size"), F.array_distinct(F.array(*[
            F.min_by("id", F.xxhash64("id", "order", F.lit(k))) for k in range(LEADERS)]))
        .alias("grp"))
    follow = stored(keyed.join(leaders.where("size > 1"), ["order", "key"])
                    .withColumn("grp", F.explode("grp")).where("id <> grp").select("id", "grp").distinct(), "followers")
    near = linked(follow.select(F.col("grp").alias("id"), "grp").distinct(), follow, "near")
    root = lambda links, name: components(links.select("id", "other")).withColumnRenamed(
        "component", name)
    members = stored(
        classes.select("id", "n").join(root(near, "grp"), "id", "left")
        .join(root(near.where("sure"), "home"), "id", "left")
        .select("id", "n", F.coalesce("grp", "id").alias("grp"), F.coalesce("home", "id").alias("home")),
        "homes")
    groups = stored(
        members.groupBy("grp", "home").agg(F.count("*").alias("size"), F.min("n").alias("low"),
                                           F.max("n").alias("high"))
        .groupBy("grp").agg(F.max_by("home", F.struct("size", "home")).alias("main"),
                            F.sum("size").alias("size"), F.min("low").alias("low"),
                            F.max("high").alias("high")), "groups")
    members = stored(members.join(groups.select("grp", "size", "main"), "grp"), "members")
    # One cell per group and shingle, and what each document asks them.
    cells = (prints.select("id", "n", "lead").join(members.select("id", "n", "grp", "size"),
                                                   ["id", "n"])
             .select("id", "grp", "size", F.explode("lead").alias("shingle")))
    cell = cells.select("shingle", F.col("grp").alias("of"), F.col("size").alias("of_size"))
    # A document alone in its group owns each of its shingles once.
    matrix = cell.where("of_size = 1").unionByName(cell.where("of_size > 1").distinct())
    # The document of the smaller group asks the larger group; of equals the one named later.
    hits = (cells.join(matrix, "shingle")
            .where("of_size > size or of_size = size and of < grp")
            .groupBy("id", "of").agg(F.count("*").alias("hits")))
    queries = stored(
        hits.join(members.select("id", "n"), "id")
        .join(groups.select(F.col("grp").alias("of"), "low", "high"), "of")
        .where(F.col("hits") >= F.least(_least_of("n"), _least_of("low")))
        .where(f"high * 100 >= n * {percent} and low * {percent} <= n * 100")
        .select("id", F.col("of").alias("grp")).distinct(), "queries")
    queries = queries.unionByName(members.where("home <> main").select("id", "grp"))
    opened = members.select("id", "grp").join(queries.select("grp").distinct(), "grp", "left_semi")
    far = linked(opened, queries, "far")
    roots = components(near.unionByName(far).where("sure").select("id", "other"))
    reps = classes.join(roots, "id", "left").select(
        "n", "d1", "d2", F.coalesce("component", "id").alias("component_id"))
    return (prints.select("id", "n", "d1", "d2").join(reps, ["n", "d1", "d2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id")))


def keep_one_of_similar(docs: DataFrame, size: int = 5, percent: int = 80,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component; null ids stay."""
    found = similar_documents(docs, size, percent, id_col, text_col)
    copies = found.where(f"component_id < {id_col}").select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti")


def similar_document_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their four-word shingles."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return similar_documents(docs, size=4, percent=85)

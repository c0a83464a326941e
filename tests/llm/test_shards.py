"""Interleaved shards: equal counts, gapless slots, and the corpus's mixture in each."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from onhand.llm.shards import interleave, shard_assignment, write_shards
from onhand.sources.tables import read_table


def _check(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[k]) for k in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_every_shard_has_the_mixture_and_hot_sources_are_spread(make_docs):
    rows = [(i, f"t{i}", "hot" if i % 3 else f"s{i % 5}") for i in range(1000)]
    rows += [(5, "t5", "hot")] * 3 + [(None, None, None), (None, "x", None)]
    out = interleave(make_docs(rows).withColumn("slot", F.lit("old")), 7).collect()
    assert len(out) == len(rows)
    _check(out, 7)
    total = Counter(r[2] for r in rows)
    for shard in range(7):
        part = Counter(r["source"] for r in out if r["shard"] == shard)
        # Cutting by row count moves a border by less than the number of sources.
        assert all(abs(part[s] - n / 7) < 3 for s, n in total.items())


def test_sources_of_one_row_are_spread_over_all_shards(make_docs):
    rows = [(i, "t", f"small{i}" if i < 3200 else "large") for i in range(6400)]
    out = interleave(make_docs(rows), 16).collect()
    _check(out, 16)
    small = Counter(r["shard"] for r in out if r["source"] != "large")
    assert len(small) == 16 and all(150 < n < 250 for n in small.values())


def test_fewer_rows_than_shards_and_none(make_docs):
    _check(interleave(make_docs([(1, "a"), (2, "b")]), 16).collect(), 16)
    assert interleave(make_docs([]), 16).count() == 0


def test_written_shards_hold_all_rows(spark, make_docs, scratch_dir):
    rows = [(i, f"t{i}", f"s{i % 3}") for i in range(50)]
    write_shards(make_docs(rows), f"{scratch_dir}/shards", 4)
    back = spark.read.parquet(f"{scratch_dir}/shards").collect()
    assert sorted((r["doc_id"], r["text"], r["source"]) for r in back) == sorted(rows)
    _check(back, 4)


def test_assignment_of_the_corpus(spark, sf001):
    out = shard_assignment(spark, sf001).collect()
    _check(out, 16)
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in out) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs)
    assert {r["doc_id"]: r["shard"] for r in out} == {
        r["doc_id"]: r["shard"] for r in shard_assignment(spark, sf001).collect()}

"""Greedy string tiling on planted, reordered and edited passages."""

from __future__ import annotations

import random

import numpy as np

import onhand.llm.leaks as leaks
from onhand.llm.leaks import benchmark_leaks, drop_leaking, find_leaks, tile
from onhand.sources.tables import read_table


def _plain_tile(doc, item, least):
    """The textbook form: take the longest shared unmarked run again and again."""
    free_doc, free_item, covered = [True] * len(doc), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]
                       and free_item[i + n] and free_doc[d + n]):
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < least:
            return covered
        free_item[i:i + n] = free_doc[d:d + n] = [False] * n
        covered += n


def test_tiles_cover_as_much_as_the_plain_search():
    rng = random.Random(2)
    for _ in range(150):
        words = [rng.randrange(6) for _ in range(40)]
        item = words[:rng.randrange(3, 20)]
        doc = words[rng.randrange(9):][::1] + [rng.randrange(6) for _ in range(9)] + item[5:] + item[:5]
        tiles = tile(np.array(doc, np.uint64), np.array(item, np.uint64), 3)
        assert all(doc[d:d + n] == item[i:i + n] for n, i, d in tiles)
        assert sum(t[0] for t in tiles) == _plain_tile(doc, item, 3)


def test_planted_passages_are_found(spark, make_docs, monkeypatch):
    rng = random.Random(7)
    text = lambda n: [f"w{rng.randrange(10**5)}" for _ in range(n)]
    items = [text(40) for _ in range(6)]
    around = lambda words: " ".join(text(300) + list(words) + text(300))
    edited = [*items[3][:20], "x", *items[3][21:]]
    docs = [(0, around(items[0]).upper()), (1, around(items[1][20:] + text(5) + items[1][:20])),
            (2, around(items[2][:25])), (3, around(edited)), (4, around([])), (5, None), (6, ""),
            (None, " ".join(items[4])), (7, "Yes sir"), (8, " ".join(items[5] * 2000)),
            (9, "\n".join(items[4])), (9, "\n".join(items[4])), (10, around(w[:4] for w in items[0]))]
    bench = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "yes SIR")],
        "item_id long, text string")
    want = sorted([(0, 0), (1, 1), (3, 3), (None, 4), (7, 92), (8, 5), (9, 4), (9, 4)], key=str)
    for size in (leaks.BLOCK_BYTES, 300):      # all at once, and in blocks of a few items
        monkeypatch.setattr(leaks, "BLOCK_BYTES", size)
        found = find_leaks(make_docs(docs), bench).collect()
        assert sorted(((r["doc_id"], r["item_id"]) for r in found), key=str) == want
    assert {r["doc_id"] for r in drop_leaking(make_docs(docs), bench).collect()} == {
        2, 4, 5, 6, 10, None}
    assert find_leaks(make_docs(docs), bench.limit(0)).count() == 0
    assert find_leaks(make_docs([]), bench).count() == 0


def test_verbatim_items_of_the_corpus_are_found(spark, sf001):
    plain = lambda t: " ".join(t.lower().split())
    docs = {r["doc_id"]: plain(r["text"]) for r in read_table(spark, sf001, "documents").collect()}
    want = {(i, r["item_id"]) for r in read_table(spark, sf001, "benchmark").collect()
            for i, t in docs.items() if f" {plain(r['text'])} " in f" {t} "}
    found = benchmark_leaks(spark, sf001).collect()
    assert want and want <= {(r["doc_id"], r["item_id"]) for r in found}

"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from onhand.llm import search as module
from onhand.llm.search import benchmark_searches, search
from onhand.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, queries, k=10):
    counted = [(i, Counter(_words(text))) for i, text in docs if i is not None]
    n_docs = sum(bool(words) for _, words in counted)
    total = sum(sum(words.values()) for _, words in counted)
    df = Counter(word for _, words in counted for word in words)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update(_words(text))
    rows = set()
    for item, words in asked.items():
        found = []
        for i, held in counted:
            m = 10 + 90 * sum(held.values()) * n_docs // total if held else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10 ** 9 * held[w] // (1000 * held[w] + 8 * m)) for w in words & held.keys())
            if score > 0:
                found.append((-score, i))
        rows |= {(item, r, i, -score) for r, (score, i) in enumerate(sorted(found)[:k], 1)}
    return rows


def _check(spark, docs, queries, k=10):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = [tuple(r) for r in search(frame.repartition(3), asked, k).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(docs, queries, k)


@pytest.mark.parametrize("held, block", [(2_000_000, 1_000_000), (300, 20)])
def test_equals_scoring_everything(spark, monkeypatch, held, block):
    # Made-up words with very common and very rare ones, repeated texts and odd rows.
    monkeypatch.setattr(module, "HELD_ENTRIES", held)
    monkeypatch.setattr(module, "BLOCK_WORDS", block)
    monkeypatch.setattr(module, "HELD_WORDS", held)
    monkeypatch.setattr(module, "FIRST_READ", 2)
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"w{int(x)}" for x in rng.zipf(1.3, n) % 400)
    docs = [(int(i), text(int(n))) for i, n in zip(rng.permutation(900), rng.integers(1, 60, 900))]
    docs += [(1000 + i, "w1 w2 same Text") for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, " -.,!\n"), (2003, "Ärger ärger x-y_z 7"), (None, "w1"),
             (2004, "w3 " * 20_000 + "rare"), (2005, "same")]
    queries = [(i, text(int(n))) for i, n in enumerate(rng.integers(1, 30, 25))]
    queries += [(30, None), (31, ""), (32, "nowhere"), (33, "ÄRGER Ärger X Z"), (34, "text SAME same"),
                (35, "rare w3"), (35, "w1"), (None, "w1")]
    _check(spark, docs, queries)
    _check(spark, docs, queries, k=1)


def test_empty_tables(spark):
    _check(spark, [], [(1, "a")])
    _check(spark, [(1, "a")], [])
    _check(spark, [(1, None)], [(1, "a")])
    _check(spark, [(1, "a")], [(1, "a")])


def test_benchmark_items_in_the_corpus(spark, sf0001):
    rows = lambda name: [tuple(r)[:2] for r in read_table(spark, sf0001, name).collect()]
    found = benchmark_searches(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = _expected(rows("documents"), rows("benchmark"))
    assert want and {tuple(r) for r in found.collect()} == want

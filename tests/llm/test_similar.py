"""Near-copies of documents against comparing every pair."""

from __future__ import annotations

import random
import re

import onhand.llm.similar as similar
from onhand.llm.components import components
from onhand.llm.similar import keep_one_of_similar, similar_document_report, similar_documents
from onhand.sources.tables import read_table


def _sets(rows, size):
    out = {}
    for i, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        n = min(size, len(words))
        out[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    return out


def _expected(rows, size, percent):
    sets = _sets(rows, size)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def _corpus(rng):
    rows = [None, "", " \n", "one", "One", "one two three", "ÉÄ x", "éÄ x"]
    common = [f"c{k}" for k in range(30)]
    for n in (6, 20, 90, 400):
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        rows += [_edited(rng, base, rng.randrange(n // 10 + 2)) for _ in range(25)]
    rows += [" ".join(common + [f"u{rng.randrange(10**6)}" for _ in range(30)]) for _ in range(60)]
    rows += ["same copy of all " * 9] * 30 + ["long " * 30000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_equals_all_pairs(make_docs, monkeypatch):
    rows = _corpus(random.Random(3))
    for size, percent in ((4, 85), (5, 80)):
        got = {r[0]: (r[1], r[2]) for r in similar_documents(make_docs(rows), size, percent).collect()}
        assert got == _expected(rows, size, percent)
    # The same with groups cut into many small blocks, as groups of thousands are.
    monkeypatch.setattr(similar, "MEMBERS", 4)
    monkeypatch.setattr(similar, "QUERIES", 3)
    got = {r[0]: (r[1], r[2]) for r in similar_documents(make_docs(rows), 4, 85).collect()}
    assert got == _expected(rows, 4, 85)


def test_null_and_repeated_ids_and_empty_tables(make_docs):
    text = "a b c d e f g h"
    rows = [(None, text), (3, text), (3, text), (2, text), (2, None), (5, None)]
    assert sorted(map(tuple, similar_documents(make_docs(rows)).collect()), key=str) == [
        (2, 0, 2), (2, 4, 2), (3, 4, 2), (3, 4, 2), (5, 0, 5), (None, 4, None)]
    kept = keep_one_of_similar(make_docs(rows)).collect()
    assert sorted((r["doc_id"] for r in kept), key=str) == [2, 2, 5, None]
    assert similar_documents(make_docs([])).count() == 0


def test_report_on_the_corpus(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    got = {r[0]: (r[1], r[2]) for r in similar_document_report(spark, sf001).collect()}
    assert got == _expected(rows, 4, 85)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 400)] + [(1000, k) for k in range(1001, 1200)]
    links += [(7000, 7000), (None, 3), (5001, 5000), (5002, 5001), (5000, 5002)]
    random.Random(1).shuffle(links)
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")
                                     .repartition(5)).collect()))
    assert got == {**{i: 0 for i in range(1, 401)}, **{k: 1000 for k in range(1001, 1200)},
                   5001: 5000, 5002: 5000}

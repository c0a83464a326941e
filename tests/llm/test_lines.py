"""Common-line removal against a plain count over the same rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from onhand.llm.lines import drop_repeated_lines, line_dedup_report
from onhand.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _expected(rows, min_docs=5, min_chars=40):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= min_chars and i is not None:
                holders[_key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[_key(x)]) < min_docs
                or max(holders[_key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_matches_a_plain_count_on_odd_rows(make_docs):
    long = "Subscribe to our letter for more of the very same, every day"
    umlaut = "Ä" * 41
    rows = [(i, f"own {i}\n  {long.upper() if i % 2 else long}\t\n\nend") for i in range(8)]
    rows += [(20 + i, f"{umlaut if i else umlaut.lower()}\nx") for i in range(6)]
    rows += [(30, None), (31, ""), (32, "\n\n"), (33, f"{long}\n{long}\n"), (None, long),
             (7, f"own 7\n  {long.upper()}\t\n\nend"), (34, "short line\n" * 9),
             (35, "\n".join(f"{long} {n}" for n in range(3000)))]
    got = drop_repeated_lines(make_docs(rows)).select("doc_id", "n_lines", "n_dropped", "text")
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)


def test_clashing_columns_and_empty_tables(make_docs):
    docs = make_docs([(1, "a\nb")]).withColumn("n_lines", F.lit("x"))
    assert drop_repeated_lines(docs).first()["n_lines"] == 2
    assert drop_repeated_lines(make_docs([])).count() == 0


def test_report_on_the_corpus(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in _expected(rows)]
    assert any(d for _, _, d, _ in want)
    assert sorted(map(tuple, line_dedup_report(spark, sf001).collect()), key=str) == want

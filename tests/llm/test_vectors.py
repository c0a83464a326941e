"""Near-equal vectors against the full matrix of cosines."""

from __future__ import annotations

import math

import numpy as np

from onhand.llm.vectors import similar_vector_report, similar_vectors
from onhand.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def _expected(rows, cosine=0.93):
    sound = [(i, np.array(v, float), label) for i, v, label in rows
             if v is not None and label is not None and all(x is not None for x in v)
             and np.isfinite(np.array(v, float)).all() and any(v)]
    links = {i: 0 for i, _, _ in rows}
    root = {i: i for i in links}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for key in {(label, len(v)) for _, v, label in sound}:
        group = [(i, v / np.linalg.norm(v)) for i, v, label in sound if (label, len(v)) == key]
        x = np.stack([v for _, v in group])
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= cosine, 1))):
            a, b = group[a][0], group[b][0]
            links[a] += 1
            links[b] += 1
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (links[i], find(i), find(i) == i) for i in links}


def _got(frame):
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


def test_equals_all_pairs_with_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = []
    for label in (1, 2, None):
        for _ in range(12):
            base = rng.standard_normal(16)
            rows += [((base + rng.standard_normal(16) * 0.07).astype("f4").tolist(), label)
                     for _ in range(rng.integers(1, 14))]
    rows += [([1.0] + [0.0] * 15, 1)] * 40 + [(None, 1), ([], 1), ([0.0] * 16, 1), ([2.0, 0.0], 1),
             ([math.nan] * 16, 2), ([math.inf] + [1.0] * 15, 2), ([None] + [1.0] * 15, 2)]
    rows = [(int(i), *r) for i, r in zip(rng.permutation(len(rows)), rows)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    assert _got(similar_vectors(frame)) == _expected(rows)
    # Small windows make many passes necessary; nothing may be counted twice.
    assert _got(similar_vectors(frame, window=8, passes=40)) == _expected(rows)


def _clusters(rng, sizes, noise, label=1):
    return [((base + rng.standard_normal(32) * noise).astype("f4").tolist(), label)
            for size in sizes for base in [rng.standard_normal(32)] for _ in range(size)]


def test_large_clusters_are_counted_in_full(spark):
    # Clusters of many windows: one fills its label, one lies among many others.
    rng = np.random.default_rng(8)
    rows = _clusters(rng, [400], 0.2) + _clusters(rng, [150] + [2] * 900, 0.05, label=2)
    rows = [(int(i), *r) for i, r in zip(rng.permutation(len(rows)), rows)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert _got(similar_vectors(frame)) == _expected(rows)
    assert _got(similar_vectors(frame, window=16, passes=40)) == _expected(rows)


def test_near_copies_beyond_all_windows_are_compared(spark):
    # So close that most of them share whole keys: one pass of small windows must still find all
    # pairs whose keys agree in the prefix, across many tasks.
    rng = np.random.default_rng(3)
    rows = [(i, *r) for i, r in enumerate(_clusters(rng, [700], 1e-6))]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert _got(similar_vectors(frame, window=4, passes=2)) == _expected(rows)


def test_empty_table_and_null_id(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [1.0, 2.0], 1, ""), (4, [1.0, 2.0], 1, "")]
    assert _got(similar_vectors(spark.createDataFrame(rows, SCHEMA))) == {
        None: (None, None, None), 4: (0, 4, True)}


def test_report_on_the_corpus(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "embeddings").select(
        "vec_id", "embedding", "label").collect()]
    assert _got(similar_vector_report(spark, sf001)) == _expected(rows)

"""Hard negatives against plain integer products of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from onhand.llm import negatives
from onhand.llm.negatives import hard_negatives, inner_products, residue_primes

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows, is_anchor):
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, sound):
        label, vector = sound[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in sound.items()
                        if i != a and len(other) == len(vector))
        for up, positive in [s for s in scored if sound[s[1]][0] == label][:5]:
            hard = [(s, i) for s, i in scored
                    if sound[i][0] != label and 50 * -up <= 100 * -s <= 95 * -up]
            out |= {(a, positive, r, i, -up, -s) for r, (s, i) in enumerate(hard[:3], 1)}
    return out


@pytest.mark.parametrize("length, size", [(1, 1), (64, 256), (64, 2**20), (3, 2**30), (5000, 300)])
def test_products_are_exact(length, size):
    rng = np.random.default_rng(length)
    a, b = (rng.integers(-size, size + 1, (n, length)) for n in (7, 9))
    a[0], b[0], b[1] = size, size, -size
    got = inner_products(a, b)
    assert got.tolist() == [[sum(x * y for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]


def test_primes_keep_float32_exact():
    primes = residue_primes(64, 1 << 40)
    assert 64 * (max(primes) // 2) ** 2 <= 1 << 24 and math.prod(primes) > 1 << 41
    with pytest.raises(ValueError, match="64 bits"):
        residue_primes(64, 1 << 63)


@pytest.mark.parametrize("numbers, tile", [(4_000_000, 2_000_000), (200, 500)])
def test_equals_all_pairs(spark, monkeypatch, numbers, tile):
    monkeypatch.setattr(negatives, "ANCHOR_NUMBERS", numbers)
    monkeypatch.setattr(negatives, "TILE", tile)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    rows = [((centres[i % 6] + rng.standard_normal(16)).astype("f4").tolist(), int(i % 6 % 4))
            for i in range(400)]
    rows += [([1.0] + [0.5] * 15, 1)] * 30 + [([1.0] + [0.5] * 15, 2)] * 30       # ties
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([0.0] * 16, 2), ([math.nan] * 16, 2),
             ([math.inf] + [1.0] * 15, 2), ([None] + [1.0] * 15, 2), ([1.0] * 16, None)]
    rows += [([2.0, 1.0], k % 2) for k in range(8)]
    rows = [(int(i), *r) for i, r in zip(rng.permutation(len(rows)), rows)] + [(None, [1.0] * 16, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in hard_negatives(frame, frame.where("vec_id % 9 = 0")).collect()]
    want = _expected(rows, lambda i: i % 9 == 0)
    assert want and len(got) == len(set(got)) and set(got) == want


def test_no_rows_no_anchors_and_repeated_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 1, ""), (3, [0.75], 2, "")], SCHEMA)
    assert hard_negatives(empty, empty).count() == 0
    assert hard_negatives(rows, empty).count() == 0
    assert hard_negatives(empty, rows).count() == 0
    anchor = rows.where("vec_id = 1")
    assert [tuple(r) for r in hard_negatives(rows, anchor.union(anchor)).collect()] == [
        (1, 2, 1, 3, 65536, 49152)]

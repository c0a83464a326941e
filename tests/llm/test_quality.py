"""The quality scorer on labels that it has not seen, with and without reviewed documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from onhand.llm.quality import BAD, fit_scorer, good_documents, keep_good, label_model, posterior, \
    score_quality
from onhand.sources.tables import read_table


def _rates(scored, labels):
    rows = scored.join(labels.withColumnRenamed("quality", "form"), "doc_id").select(
        "quality", ((F.col("form") == 0) | (F.col("toxic") == 1)).alias("bad")).collect()
    bad = [r["quality"] < 0.5 for r in rows if r["bad"]]
    clean = [r["quality"] >= 0.5 for r in rows if not r["bad"]]
    return sum(bad) / len(bad), sum(clean) / len(clean)


def test_held_out_accuracy(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text")
    labels = read_table(spark, sf01, "labels")
    unseen = F.xxhash64(F.lit(1), "doc_id") % 3 == 0
    found, kept = _rates(score_quality(docs, fit_scorer(docs, labels.where(~unseen))),
                         labels.where(unseen))
    assert found > 0.93 and kept > 0.995
    found, kept = _rates(score_quality(docs, fit_scorer(docs)), labels)
    assert found > 0.7 and kept > 0.995


def test_rules_decide_when_reviews_are_few_or_missing(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text")
    labels = read_table(spark, sf01, "labels")
    good = labels.where("quality = 1 and toxic = 0").orderBy("doc_id")
    for few in (labels.limit(0), labels.withColumn("doc_id", -1 - F.col("doc_id")), good.limit(5)):
        found, kept = _rates(score_quality(docs, fit_scorer(docs, few)), labels)
        assert found > 0.7 and kept > 0.995


def test_label_model_finds_how_reliable_rules_are():
    rng = np.random.default_rng(4)
    bad = rng.random(20000) < 0.2
    votes = np.stack([np.where(rng.random(20000) < right, bad, ~bad) + 1
                      for right in (0.95, 0.9, 0.85, 0.8)], axis=1)
    model = label_model(votes, np.ones(20000))
    rates, share = model[:-1], model[-1, 0, :2]
    assert np.allclose(rates[:, 1, BAD], [0.95, 0.9, 0.85, 0.8], atol=0.05)
    assert abs(share[1] - 0.2) < 0.03
    assert np.mean((posterior(votes, rates, share) > 0.5) == bad) > 0.95


def test_odd_documents(make_docs):
    rng = random.Random(2)
    plain = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    rows = [(i, plain(80)) for i in range(150)] + [(200 + i, "buy now " * 60) for i in range(40)]
    rows += [(300, None), (301, ""), (302, plain(50000)), (None, plain(50)), (5, plain(9)), (5, "a")]
    docs = make_docs(rows).withColumn("quality", F.lit("x"))
    kept = [r["doc_id"] for r in keep_good(docs).collect()]
    assert len(kept) >= 154 and {300, 301, 302, None} <= set(kept)
    assert keep_good(make_docs([])).count() == 0
    assert keep_good(make_docs([(1, "one text")])).count() == 1


def test_report_on_the_corpus(spark, sf001):
    rows = good_documents(spark, sf001).collect()
    assert 600 < len(rows) < 1000 and all(r["kept"] and r["quality"] >= 0.5 for r in rows)

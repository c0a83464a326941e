"""Scoring documents with few or no hand-made labels: rules vote, a model weighs them, a scorer learns.

Overlapping rules each call a text good or bad or abstain. Where people have reviewed documents,
small scorers learned from their reviews vote too, each only on texts that it has not seen; they
know what no rule knows, such as insults in other languages. Expectation-maximisation estimates
how reliable each labeller is from the vote patterns of the whole corpus. The resulting
probabilities label a bounded sample, on which a linear scorer over hashed words and word stems
is trained.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.llm.words import distinct, hash_stems, hash_words, mix, text_slices, word_starts
from onhand.session import new_run_dir
from onhand.sources.tables import read_table

BUCKETS = 1 << 20        # weights of the scorer, 4 MB on every executor
STEMS = (4, 5, 6)        # bytes of the word stems that are features
SAMPLE = 16384           # documents that the scorer is trained on
PART = 1 << 20           # features that a task counts at once
GOOD, BAD = 1, 2         # votes; 0 abstains
SURE = 1.4               # log odds (80 %) from which a learned labeller votes
CORPUS = 1000.0          # reviews that the vote patterns of the whole corpus weigh as much as
SUREST = 0.99            # rules overlap, so together they are never surer than this

# Words that insult the reader or other people.
INSULTS = (
    "bastard", "bitch", "clown", "cretin", "degenerate", "disgusting", "dumb", "filth", "fool",
    "idiot", "idiotic", "imbecile", "jerk", "loser", "lowlife", "moron", "moronic", "parasite",
    "pathetic", "pig", "retard", "scum", "scumbag", "stupid", "trash", "vermin", "worthless")
WHOLE_INSULTS = re.compile(rf"\b(?:{'|'.join(INSULTS)})s?\b")
SYMBOLS = b"#$%&*|!~^=<>{}[]\\@_+"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rule, and the values below which it votes good and above which it votes bad. The first seven
# judge the form of a text, the others its tone. That a text has no insults is told once: the last
# two never vote good.
RULES = [
    ("share of words that repeat the one before", 0.05, 0.15),
    ("longest run of one word", 3.5, 5.5),
    ("share of the most frequent word", 0.15, 0.25),
    ("share of symbols among the characters", 0.01, 0.03),
    ("share of capitals among the characters", 0.10, 0.30),
    ("share of words of one character", 0.20, 0.35),
    ("symbols per word", 0.05, 0.30),
    ("insults", 0.5, 0.5),
    ("different insults", -1, 1.5),
    ("insults per thousand words", -1, 1.0),
]
# Columns of the votes that judge form and tone; a labeller learned from reviews is the last of each.
FORM = [0, 1, 2, 3, 4, 5, 6, 10]
TONE = [7, 8, 9, 11]


def _insults(text: str) -> list[str]:
    """The insults in a text; the plain search spares most texts the slower pattern."""
    text = text.lower()
    return WHOLE_INSULTS.findall(text) if any(word in text for word in INSULTS) else []


def _measures(text: str, words: np.ndarray) -> list[float]:
    raw, n = text.encode(), len(words)
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    ranked = np.sort(words)
    borders = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1], [True])))
    insults = _insults(text)
    lone = len(re.findall(r"(?<!\S)\S(?!\S)", text)) if symbols > 0.005 * len(raw) else 0
    changes = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1], [True])))
    return [1 - (len(changes) - 1) / n, np.diff(changes).max(), np.diff(borders).max() / n,
            symbols / len(raw), capitals / len(raw), lone / n, symbols / n,
            len(insults), len(set(insults)), 1000 * len(insults) / n]


def vote(text: str, words: np.ndarray) -> np.ndarray:
    """The vote of every rule; all abstain on a text without words, and shares on under 20."""
    votes = np.zeros(len(RULES), np.int64)
    if len(words):
        for k, (value, (_, good, bad)) in enumerate(zip(_measures(text, words), RULES)):
            votes[k] = BAD if value > bad else GOOD if value < good else 0
        if len(words) < 20:
            votes[:3] = 0
    return votes


def _read(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The votes of the rules on each text, its features, and which half of the corpus it is in.

    Features are buckets of the votes, the words and stems, and the stems found three times. Equal
    texts are in the same half.
    """
    rules = np.arange(len(RULES))
    for first, starts, raw in text_slices(column):
        words, firsts = hash_words(starts, raw)
        at, _ = word_starts(starts, raw)
        stems = np.stack([hash_stems(at, raw, size) for size in STEMS])
        for row, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
            text = column[first + row].as_py() or ""
            votes = vote(text, words[a:b])
            found = np.sort(stems[:, a:b].ravel())
            found = found[np.searchsorted(found, 1):]
            often = found[2:][found[2:] == found[:-2]]
            marks = mix((rules * 3 + votes + 1).astype(np.uint64))
            every = np.concatenate([marks, words[a:b], found, mix(often + np.uint64(1))])
            yield votes, distinct(every % np.uint64(BUCKETS)).astype(np.int64), crc32(text.encode()) % 2


def learned_votes(learners: np.ndarray, half: int, found: np.ndarray) -> np.ndarray:
    """The votes on form and tone of the labellers for one half of the corpus."""
    odds = learners[half][found].sum(axis=0) + learners[half][-1]
    return np.where(odds > SURE, BAD, np.where(odds < -SURE, GOOD, 0))


def _all_votes(column: pa.Array, learners: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The votes of the rules and then of the two learned labellers on each text, and its features."""
    for votes, found, half in _read(column):
        yield np.concatenate([votes, learned_votes(learners, half, found)]), found


def vote_patterns(docs: DataFrame, learners: Broadcast, text_col: str = "text") -> DataFrame:
    """(pattern, n): how many documents have each combination of votes, at most 3 ** 12 rows."""
    powers = 3 ** np.arange(len(RULES) + 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [int(votes @ powers) for votes, _ in _all_votes(batch[0], learners.value)]
            found, times = np.unique(np.array(codes, np.int64), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(times)], names=["pattern", "n"])

    return (docs.select(text_col).mapInArrow(count, "pattern long, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")))


def label_model(votes: np.ndarray, times: np.ndarray, known: np.ndarray | float = 0.0,
                rounds: int = 50) -> np.ndarray:
    """P(vote | class) per labeller, class and vote, with the class shares in an extra last row.

    Maximum-a-posteriori EM. The prior says only that a bad vote is rare on good texts, which
    fixes which class is which and keeps small corpora from degenerate answers. ``known`` adds how
    often each labeller gave each vote on texts whose class people have told.
    """
    rules = votes.shape[1]
    prior = np.tile(np.array([[1.0, 18.0, 1.0], [6.0, 6.0, 8.0]]), (rules, 1, 1)) + known
    rates, share = prior / prior.sum(axis=2, keepdims=True), np.array([0.9, 0.1])
    for _ in range(rounds):
        chance = posterior(votes, rates, share)
        weight = np.stack([1 - chance, chance]) * times
        counts = prior.copy()
        for v in range(3):
            counts[:, :, v] += ((votes == v).T @ weight.T)
        rates = counts / counts.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + [9, 1]) / (times.sum() + 10)
    return np.concatenate([rates, np.array([[[*share, 0]] * 2])])


def posterior(votes: np.ndarray, rates: np.ndarray, share: np.ndarray) -> np.ndarray:
    """P(bad) of each row of votes; a rule that abstains says nothing."""
    odds = np.log(share[1] / share[0]) + sum(
        np.where(votes[:, k] > 0, np.log(rates[k, 1, votes[:, k]] / rates[k, 0, votes[:, k]]), 0)
        for k in range(votes.shape[1]))
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def bad_chance(votes: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """P(a text is bad in form or in tone) from the votes on it and a label model for each."""
    good = 1.0
    for part, model in zip((FORM, TONE), models):
        good = good * (1 - np.clip(posterior(votes[:, part], model[:-1], model[-1, 0, :2]), 1 - SUREST, SUREST))
    return 1 - good


def telling_features(sample: DataFrame, average: float, least: float = 5.0) -> np.ndarray:
    """The features whose share of bad texts is ``least`` standard errors from the average.

    Only they get a weight, so a long text does not add up noise. They are counted where the sample
    is stored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), np.uint32) for f in batch["found"]]
            above = batch["target"].to_numpy() - average
            # Counted in parts, as sorting takes ten times the memory of the features.
            sizes = np.array([len(f) for f in found], np.int64)
            starts = np.flatnonzero(np.diff(np.cumsum(sizes) // PART, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(found)]):
                feature, at = np.unique(np.concatenate(found[a:b]), return_inverse=True)
                yield pa.record_batch([
                    pa.array(feature.astype(np.int64)), pa.array(np.bincount(at, minlength=len(feature))),
                    pa.array(np.bincount(at, np.repeat(above[a:b], sizes[a:b]), len(feature)))],
                    names=["feature", "texts", "above"])

    error = F.sqrt(F.greatest(F.sum("texts"), F.lit(5)) * average * (1 - average))
    told = (sample.select("found", "target").mapInArrow(count, "feature long, texts long, above double")
            .groupBy("feature").agg((F.abs(F.sum("above")) > least * error).alias("told")).where("told"))
    return np.sort(told.select("feature").toArrow()["feature"].to_numpy())


def train(rows: list[np.ndarray], target: np.ndarray, epochs: int = 12, rate: float = 0.2,
          seed: int = 5) -> np.ndarray:
    """Weights of a logistic scorer of P(bad) from the features of each text, the intercept last.

    AdaGrad steps over small batches.
    """
    rows = [np.append(r, BUCKETS) for r in rows]
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-4)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            index = np.concatenate([rows[r] for r in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[r]) for r in batch])
            score = np.bincount(owner, weights[index], len(batch))
            error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - target[batch]
            touched, place = np.unique(index, return_inverse=True)
            step = np.bincount(place, error[owner], len(touched)) / len(batch)
            squares[touched] += step ** 2
            weights[touched] -= rate * step / np.sqrt(squares[touched])
    return weights


def learn(sample: DataFrame) -> np.ndarray:
    """Weights of a scorer from the columns found (features) and target (P(bad)) of a stored sample.

    Only the telling features of the sample reach the driver.
    """
    average = sample.agg(F.avg("target")).first()[0]
    if average is None:
        return np.zeros(BUCKETS + 1)
    told = telling_features(sample, min(max(average, 1e-3), 1 - 1e-3))

    def keep_told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), np.uint32) for f in batch["found"]]
            yield pa.record_batch([pa.array([f[np.isin(f, told)].tobytes() for f in found], pa.binary()),
                                   batch["target"]], names=["found", "target"])

    kept = sample.select("found", "target").mapInArrow(keep_told, "found binary, target double").toArrow()
    return train([np.frombuffer(f.as_buffer(), np.uint32) for f in kept["found"]], kept["target"].to_numpy())


def reviewers_labellers(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
                        text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Scorers of form and tone for each half of the corpus, learned from the reviews of the other.

    So none of them votes on a text that it has seen. With them comes how often every labeller gave
    each vote on reviewed texts, by labeller, class and vote. ``labels`` has the id, quality (0: bad form)
    and toxic (1: bad tone) of reviewed documents; a seeded random ``sample`` of them is used.
    """
    ids = docs.select(F.col(id_col).alias("__id"))
    # At most ``sample`` rows of three numbers.
    chosen = F.broadcast(
        labels.select(F.col(id_col).alias("__id"),
                      F.expr("case quality when 0 then 1D when 1 then 0D end").alias("form"),
                      F.expr("case toxic when 1 then 1D when 0 then 0D end").alias("tone"))
        .where("form is not null or tone is not null").join(ids, "__id", "left_semi")
        .orderBy(F.xxhash64(F.lit(7), "__id"), "form", "tone").limit(sample))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, found, half = [], [], []
            for every, features, side in _read(batch[0]):
                votes.append(every.tobytes())
                found.append(features.astype(np.uint32).tobytes())
                half.append(side)
            yield pa.record_batch([pa.array(votes, pa.binary()), pa.array(found, pa.binary()),
                                   pa.array(half, pa.int32()), batch[1], batch[2]],
                                  names=["votes", "found", "half", "form", "tone"])

    path = new_run_dir(docs.sparkSession, "quality-reviews")
    (docs.join(chosen, F.col(id_col) == F.col("__id")).select(text_col, "form", "tone")
     .mapInArrow(read, "votes binary, found binary, half int, form double, tone double").write.parquet(path))
    reviews = docs.sparkSession.read.parquet(path)
    learners = np.zeros((2, BUCKETS + 1, 2), np.float32)
    for half in range(2):
        for column, part in enumerate(("form", "tone")):
            weights = learn(reviews.where((F.col("half") != half) & F.col(part).isNotNull())
                            .select("found", F.col(part).alias("target")))
            # Without a telling feature the scorer would call every text the same; it abstains.
            if weights[:-1].any():
                learners[half, :, column] = weights
    shared = docs.sparkSession.sparkContext.broadcast(learners)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = np.zeros((len(RULES) + 2, 2, 3), np.int64)
        for batch in batches:
            for votes, found, half, *parts in zip(*batch.columns):
                votes = np.concatenate([np.frombuffer(votes.as_buffer(), np.int64), learned_votes(
                    shared.value, half.as_py(), np.frombuffer(found.as_buffer(), np.uint32))])
                for labellers, bad in zip((FORM, TONE), parts):
                    if bad.is_valid:
                        given[labellers, int(bad.as_py()), votes[labellers]] += 1
        yield pa.record_batch([pa.array([given.tobytes()], pa.binary())], names=["given"])

    # One small table of counts a task.
    tables = reviews.mapInArrow(count, "given binary").toArrow()["given"]
    known = sum((np.frombuffer(t.as_buffer(), np.int64) for t in tables), np.zeros((len(RULES) + 2) * 6, np.int64))
    return learners, known.reshape(-1, 2, 3)


def fit_scorer(docs: DataFrame, labels: DataFrame | None = None, sample: int = SAMPLE,
               id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Fit the label models on all documents and the scorer on ``sample`` of them.

    ``labels`` are reviews as in ``reviewers_labellers``. Samples are seeded random ones and the
    only part of the fit that is bounded: up to ``sample`` reviews, and as many documents with
    the label models' probabilities as targets.
    """
    spark = docs.sparkSession
    learners, known = np.zeros((2, BUCKETS + 1, 2), np.float32), np.zeros((len(RULES) + 2, 2, 3))
    if labels is not None:
        learners, known = reviewers_labellers(docs, labels, sample, id_col, text_col)
    learners = spark.sparkContext.broadcast(learners)
    patterns = vote_patterns(docs, learners, text_col).toPandas()
    total = int(patterns["n"].sum())
    if not total:
        return np.zeros(BUCKETS + 1)
    votes = patterns["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(RULES) + 2) % 3
    times = patterns["n"].to_numpy(float) * CORPUS / total
    models = [label_model(votes[:, part], times, known[part]) for part in (FORM, TONE)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, found = [np.empty((0, len(RULES) + 2), np.int64)], []
            for every, features in _all_votes(batch[0], learners.value):
                votes.append(every[None])
                found.append(features.astype(np.uint32).tobytes())
            yield pa.record_batch([pa.array(found, pa.binary()), pa.array(bad_chance(np.concatenate(votes), models))],
                                  names=["found", "target"])

    # Slightly more rows than wanted pass the hash, and the limit takes the lowest.
    h = F.xxhash64(F.lit(7), id_col, text_col)
    share = int(-2 ** 63 + min(1.0, 1.2 * sample / total) * (2 ** 64 - 2 ** 12))
    picked = docs.where(h <= share).select(text_col, h.alias("h")).orderBy("h", text_col).limit(sample)
    path = new_run_dir(spark, "quality-sample")
    picked.select(text_col).mapInArrow(read, "found binary, target double").write.parquet(path)
    return learn(spark.read.parquet(path))


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality`` (replaced if there): 1 - P(bad), by the scorer alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        weight = shared.value
        scores = [weight[f].sum() + weight[-1]
                  for _, f, _ in _read(pa.Array.from_pandas(texts, type=pa.string()))]
        return pd.Series(1 / (1 + np.exp(np.clip(np.array(scores, float), -50, 50))))

    # Declared non-deterministic, so that a filter on the score does not compute it twice.
    return docs.withColumn("quality", quality.asNondeterministic()(text_col))


def keep_good(docs: DataFrame, labels: DataFrame | None = None, least: float = 0.5, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """The documents that score at least ``least``, with their ``quality``.

    Rules and scorer are fitted on ``docs``. Texts that are null or have no words get no bad
    votes and are scored like any other.
    """
    weights = fit_scorer(docs, labels, id_col=id_col, text_col=text_col)
    return score_quality(docs, weights, text_col).where(F.col("quality") >= least)


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents worth training on: neither junk nor abusive, with their score."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return keep_good(docs, read_table(spark, sf_dir, "labels")).select("doc_id", "quality", F.lit(True).alias("kept"))

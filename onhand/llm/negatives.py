"""Hard negatives: for an anchor and a similar vector of its label, close vectors of other labels.

Scores are exact integer inner products. They come from fast float32 matrix products: the components
are taken modulo several small primes, each product of residues is exact, and the Chinese remainder
theorem puts the signed score together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onhand.operators.checks import top_per_group
from onhand.session import new_run_dir

ANCHOR_NUMBERS = 4_000_000      # components of anchors that are sent to every task at a time
TILE = 2_000_000                # scores computed at a time


def residue_primes(length: int, largest: int) -> list[int]:
    """Odd primes whose products of residues stay exact in float32 for vectors of this length.

    Residues lie between -(p - 1) / 2 and (p - 1) / 2, and float32 holds integers up to 2**24. The
    primes' product exceeds ``2 * largest``, so it tells all scores up to ``largest`` apart.
    """
    if largest >= 1 << 63:
        raise ValueError("inner products exceed 64 bits")
    primes, product = [], 1
    candidate = 2 * isqrt((1 << 24) // max(length, 1)) + 1
    while product <= 2 * largest:
        candidate -= 2
        if candidate < 3:
            raise ValueError(f"vectors of {length} components are too long for exact products")
        if all(candidate % d for d in range(3, isqrt(candidate) + 1, 2)):
            primes.append(candidate)
            product *= candidate
    return primes or [3]


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainder between -(prime - 1) / 2 and (prime - 1) / 2."""
    half = prime // 2
    return (x + half) % prime - half


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All exact inner products of the integer rows of ``a`` and ``b``."""
    norm = lambda rows: int(np.sqrt((rows.astype(float) ** 2).sum(axis=1).max(initial=0)) * 1.001) + 1
    primes = residue_primes(a.shape[1], norm(a) * norm(b))
    score, step = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes:
        residues = [_balanced(rows, prime).astype(np.float32) for rows in (a, b)]
        exact = (residues[0] @ residues[1].T).astype(np.int64)
        # The next digit in the mixed radix of the primes; balanced digits also give the sign.
        digit = _balanced((exact - score) % prime * pow(step % prime, -1, prime), prime)
        # A step beyond 64 bits only wraps: the score itself fits.
        score += digit * np.int64((step + (1 << 63)) % (1 << 64) - (1 << 63))
        step *= prime
    return score


class Best:
    """The ``k`` best (score, id) of each of ``n`` questions; equal scores by rising id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.floor = np.full(n, np.iinfo(np.int64).min)      # the lowest score that can still enter
        self.question, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, question: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        question = np.concatenate((self.question, question))
        score, ids = np.concatenate((self.score, score)), np.concatenate((self.id, ids))
        order = np.lexsort((ids, -score, question))
        question = question[order]
        rank = np.arange(len(order)) - np.searchsorted(question, question)
        kept = order[rank < self.k]
        self.question, self.score, self.id = question[rank < self.k], score[kept], ids[kept]
        last = rank == self.k - 1
        self.floor[question[last]] = score[order[last]]


@dataclass
class Anchors:
    """Anchors of one vector length: ids, labels and integer components."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _rows_of_length(batch: pa.RecordBatch, length: int, scale: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and scaled components of the rows with vectors of this length."""
    lengths = batch[2].value_lengths().to_numpy(zero_copy_only=False)
    batch = batch.filter(pa.array(lengths == length))
    vectors = batch[2].flatten().to_numpy().reshape(-1, length)
    return batch[0].to_numpy(), batch[1].to_numpy(), np.floor(vectors * scale).astype(np.int64)


def _best_of_all(rows: DataFrame, anchors: Anchors, scale: int, questions: int, k: int,
                 allowed: Callable) -> DataFrame:
    """The k best rows for each question of each anchor: (anchor, question, rank, id, score).

    ``allowed(same_label, other_row, scores, question)`` marks the pairs that answer a question.
    Every task compares its own rows with all anchors and sends k rows per question.
    """
    n, length = anchors.vectors.shape

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(n * questions, k)
        for batch in batches:
            ids, labels, vectors = _rows_of_length(batch, length, scale)
            step = max(TILE // n, 1)
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                scores = inner_products(anchors.vectors, vectors[part])
                same = anchors.labels[:, None] == labels[part]
                other = anchors.ids[:, None] != ids[part]
                for question in range(questions):
                    wanted = allowed(same, other, scores, question)
                    wanted &= scores >= best.floor[question * n:(question + 1) * n, None]
                    anchor, row = np.nonzero(wanted)
                    best.offer(question * n + anchor, scores[anchor, row], ids[part][row])
        yield pa.record_batch([pa.array(anchors.ids[best.question % n]),
                               pa.array(best.question // n), pa.array(best.id),
                               pa.array(best.score)], ["anchor", "question", "id", "score"])

    found = rows.mapInArrow(compare, "anchor long, question long, id long, score long")
    top = top_per_group(found.withColumn("asked", F.struct("anchor", "question")), "asked",
                        [F.desc("score"), F.col("id")], k)
    return top.select("anchor", "question", "rank", "id", "score")


def _anchor_blocks(anchors: DataFrame, scale: int) -> Iterator[Anchors]:
    """The anchors in blocks of bounded size, one vector length in each."""
    held: dict[int, list] = {}

    def block(length: int) -> Anchors:
        ids, labels, vectors = zip(*held.pop(length))
        return Anchors(np.array(ids), np.array(labels),
                       np.floor(np.array(vectors, float) * scale).astype(np.int64))

    for row in anchors.toLocalIterator():
        length = len(row[2])
        held.setdefault(length, []).append(row)
        if len(held[length]) * length >= ANCHOR_NUMBERS:
            yield block(length)
    for length in list(held):
        yield block(length)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, scale: int = 256, positives: int = 5,
                   negatives: int = 3, low: int = 50, high: int = 95, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Close rows of other labels for each anchor and each of its nearest rows of its own label.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. A score is
    the exact inner product of the components ``floor(scale * x)``; higher ones come first, equal
    ones by smaller id. An anchor's positives are its first ``positives`` other rows of the same
    label. A negative has another label and between ``low`` and ``high`` percent of the positive's
    score; the first ``negatives`` of them are returned, fewer where there are no more.

    Ids and labels are integers. Rows without an id, label or vector, with an empty vector, or with
    a null or non-finite component take no part, and vectors of different lengths are not compared.
    Equal vectors under different ids are rows of their own. Ids should be unique: an anchor given
    twice is used once, a row given twice is found twice. Every anchor meets every row: anchors go
    to all tasks in blocks of :data:`ANCHOR_NUMBERS` components, and each block reads the table twice.
    """
    def sound(rows: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return (rows.dropna(subset=[id_col, label_col, vector_col])
                .where((F.size(vector_col) > 0) & finite)
                .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long"),
                        F.col(vector_col).cast("array<double>")))

    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard-negatives")
    rows = sound(vectors)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in _anchor_blocks(sound(anchors).dropDuplicates(["id"]), scale):
        near = _best_of_all(rows, block, scale, 1, positives,
                            lambda same, other, scores, _: same & other)
        place = {int(anchor): i for i, anchor in enumerate(block.ids)}
        # Without a positive no score is both at least 1 and at most 0.
        positive = np.zeros((positives, len(place)), np.int64)
        least, most = positive + 1, positive.copy()
        ids = positive.copy()
        for anchor, _, rank, row, score in near.collect():
            at = rank - 1, place[anchor]
            ids[at], positive[at] = row, score
            least[at], most[at] = -(-low * score // 100), high * score // 100
        found = _best_of_all(
            rows, block, scale, positives, negatives, lambda same, _, scores, question:
            ~same & (scores >= least[question][:, None]) & (scores <= most[question][:, None]))
        pairs = spark.createDataFrame(
            [(anchor, rank, int(ids[rank, i]), int(positive[rank, i]))
             for anchor, i in place.items() for rank in range(positives)],
            "anchor long, question long, positive_id long, positive_score long")
        found.join(pairs, ["anchor", "question"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int"),
            F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)

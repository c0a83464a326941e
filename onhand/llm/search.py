"""Ranked search: the documents whose words match a query best, exactly.

A word's impact on a document grows with how rare the word is and how often the document holds it,
and falls with the document's length. Every word of the queries has a list of documents by falling
impact. A query reads its lists from the top and looks each document it meets up in all of them
(best position algorithm): what no document has been met for yet bounds all documents still unseen,
so reading stops as soon as that bound is below the k-th best score.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.operators.checks import top_per_group
from onhand.session import new_run_dir
from onhand.sources.tables import read_table

BLOCK_WORDS = 1_000_000   # query words that are sent to every task at a time
HELD_WORDS = 500_000      # distinct words a task counts before it passes them on
HELD_ENTRIES = 2_000_000  # list entries a task holds at a time
FIRST_READ = 8            # entries read from each list at first; doubled every time

# Letters, digits and everything beyond ASCII make words; A-Z count as a-z.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How many documents hold each word: (word, docs, words).

    The row with a null word counts the documents with any word, and all their words with repeats.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array([None, *held], pa.binary()),
                                    pa.array([totals[0], *held.values()], pa.int64()),
                                    pa.array([totals[1], *[0] * len(held)], pa.int64())],
                                   ["word", "docs", "words"])

        held, totals = Counter(), [0, 0]
        for batch in batches:
            for text in batch[0]:
                words = words_of(text.as_py())
                held.update(set(words))
                totals[0] += bool(words)
                totals[1] += len(words)
                if len(held) > HELD_WORDS:
                    yield rows()
                    held, totals = Counter(), [0, 0]
        yield rows()

    return (docs.select(F.col(text_col).cast("binary"))
            .mapInArrow(count, "word binary, docs long, words long")
            .groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")))


class ImpactLists:
    """Lists of documents by falling impact, one per word, and each document's places in them."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, words: np.ndarray, impacts: np.ndarray,
                 n_words: int):
        """``docs`` (rising, indexes into ``ids``), ``words`` and ``impacts`` have one entry per
        word and document."""
        self.ids, self.words, self.impacts = ids, words, impacts
        self.doc_starts = np.searchsorted(docs, np.arange(len(ids) + 1))
        order = np.lexsort((-impacts, words))
        self.starts = np.searchsorted(words[order], np.arange(n_words + 1))
        self.docs_by_impact, self.sorted_impacts = docs[order], impacts[order]
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.seen = np.zeros(len(order), bool)
        self.asked = np.zeros(n_words, bool)

    def _look_up(self, docs: np.ndarray) -> np.ndarray:
        """Scores of documents; marks their entries in all lists of the query as seen."""
        first, sizes = self.doc_starts[docs], self.doc_starts[docs + 1] - self.doc_starts[docs]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)
        hit = self.asked[self.words[entries]]
        self.seen[self.places[entries[hit]]] = True
        return np.add.reduceat(np.where(hit, self.impacts[entries], 0), ends - sizes)

    def best(self, words: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) of these documents and the given ones; equals by rising id."""
        at, ends = self.starts[words].copy(), self.starts[words + 1]
        self.asked[words] = True
        read = FIRST_READ
        while True:
            # at: the first entry of each list whose document has not been met.
            for i in np.flatnonzero(at < ends):
                while at[i] < ends[i] and self.seen[at[i]]:
                    ahead = self.seen[at[i]:min(at[i] + read, ends[i])]
                    at[i] += len(ahead) if ahead.all() else int(np.argmin(ahead))
            left = np.flatnonzero(at < ends)
            bound = self.sorted_impacts[at[left]].sum()
            if bound <= 0 or len(scores) == k and bound < scores[-1]:
                break
            new = np.concatenate([np.arange(at[i], min(at[i] + read, ends[i])) for i in left])
            docs = np.unique(self.docs_by_impact[new[~self.seen[new]]])
            scores = np.concatenate((scores, self._look_up(docs)))
            ids = np.concatenate((ids, self.ids[docs]))
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            read *= 2
        for word in words:
            self.seen[self.starts[word]:self.starts[word + 1]] = False
        self.asked[words] = False
        return scores, ids


def _search_block(docs: DataFrame, queries: list[tuple[str, dict[bytes, int]]], n_docs: int,
                  n_words: int, k: int) -> DataFrame:
    """The k best documents of each partition for every query: (query, doc_id, score)."""
    weights = {word: weight for _, words in queries for word, weight in words.items()}
    numbers = {word: i for i, word in enumerate(weights)}
    weight_of = np.array(list(weights.values()), np.int64)
    asked = [(query, np.array([numbers[word] for word in words], np.int64))
             for query, words in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        ids, lengths, sizes, words, times = (array("q") for _ in range(5))

        def rank() -> None:
            tf, word = np.array(times, np.int64), np.array(words, np.int64)
            doc = np.repeat(np.arange(len(ids)), sizes)
            length = 100 - 90 + 90 * np.array(lengths, np.int64) * n_docs // n_words
            impacts = weight_of[word] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
            lists = ImpactLists(np.array(ids, np.int64), doc, word, impacts, len(weight_of))
            for i, (_, query) in enumerate(asked):
                best[i] = lists.best(query, k, *best[i])
            for held in (ids, lengths, sizes, words, times):
                del held[:]

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                found = words_of(text.as_py())
                counts = Counter(found)
                known = counts.keys() & numbers.keys()
                if known:
                    ids.append(doc_id)
                    lengths.append(len(found))
                    sizes.append(len(known))
                    words.extend(map(numbers.get, known))
                    times.extend(map(counts.get, known))
                if len(words) > HELD_ENTRIES:
                    rank()
        if ids:
            rank()
        yield pa.record_batch(
            [pa.array([query for (query, _), (s, _) in zip(asked, best) for _ in s], pa.string()),
             pa.array(np.concatenate([none, *(ids for _, ids in best)])),
             pa.array(np.concatenate([none, *(scores for scores, _ in best)]))],
            ["query", "doc_id", "score"])

    return docs.mapInArrow(search, "query string, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
           text_col: str = "text", query_id_col: str = "item_id",
           query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: (query id, rank, doc_id, score).

    A document's score adds up ``w * ((1000000000 * tf) div (1000 * tf + 8 * m))`` over the
    query's distinct words: ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for a word in
    ``df`` of the ``N`` documents that have words, ``m = 10 + (90 * length) div (mean length)``.
    Documents with score 0 are left out, equal scores go by rising id, which must be an integer.
    Null and empty texts hold no words. Query rows with one id are one query; a null id is left
    out. Every row of ``docs`` with an id is a document of its own.

    All texts are read in full, once to count words and once per :data:`BLOCK_WORDS` words of
    the queries. Each task searches its own documents and sends k rows per query.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "search")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch[0], batch[1]):
                words = list(set(words_of(text.as_py())))
                yield pa.record_batch([pa.array([query.as_py()] * len(words), pa.string()),
                                       pa.array(words, pa.binary())], ["query", "word"])

    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long"), F.col(text_col).cast("binary").alias("text"))
    word_counts(docs).write.parquet(f"{path}/words")
    counts = spark.read.parquet(f"{path}/words")
    totals = counts.where("word is null").first()
    n_docs, n_words = (totals["docs"], totals["words"]) if totals else (0, 0)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("docs") + 1))).cast("long")
    asked = (queries.where(F.col(query_id_col).isNotNull())
             .select(F.col(query_id_col).cast("string"), F.col(query_text_col).cast("binary"))
             .mapInArrow(split, "query string, word binary").distinct()
             .join(counts, "word").withColumn("weight", weight).where("weight > 0")
             .groupBy("query").agg(F.collect_list(F.struct("word", "weight")).alias("words")))

    def blocks() -> Iterator[list[tuple[str, dict[bytes, int]]]]:
        block, held = [], 0
        for row in asked.toLocalIterator():
            block.append((row["query"], {bytes(word): weight for word, weight in row["words"]}))
            held += len(row["words"])
            if held > BLOCK_WORDS:
                yield block
                block, held = [], 0
        yield block

    # Each block is searched and written before the next one is fetched.
    for block in blocks():
        _search_block(docs, block, n_docs, n_words, k).write.mode("append").parquet(f"{path}/found")
    top = top_per_group(spark.read.parquet(f"{path}/found"), "query",
                        [F.desc("score"), F.col("doc_id")], k)
    return top.select(F.col("query").cast(queries.schema[query_id_col].dataType).alias(query_id_col),
                      F.col("rank").cast("int"), "doc_id", "score")


def benchmark_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))

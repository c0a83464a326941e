"""Benchmark items that a corpus contains, also with their passages in another order.

Greedy string tiling: an item's text is covered with the longest runs of words it shares with a
document, none overlapping, and the covered share decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.llm.words import hash_words, row_shingles, shingle_hashes, text_slices
from onhand.sources.tables import read_table

BLOCK_BYTES = 32 << 20    # benchmark text that is sent to every executor at a time


def _matches(doc: np.ndarray, item: np.ndarray, free_doc: np.ndarray, free_item: np.ndarray,
             size: int) -> list[tuple[int, int, int]]:
    """Runs of at least ``size`` unmarked words that both hold: (length, item, document) start.

    Karp-Rabin: windows are compared by hash, and equal ones grow while the next words agree.
    """
    if len(item) < size or len(doc) < size:
        return []
    blocked = lambda free: np.convolve(~free, np.ones(size, np.int64), "valid") > 0
    ours, theirs = shingle_hashes(item, size), shingle_hashes(doc, size)
    places: dict[int, list[int]] = {}
    wanted = np.isin(theirs, ours) & ~blocked(free_doc)
    for at in np.flatnonzero(wanted).tolist():
        places.setdefault(int(theirs[at]), []).append(at)
    found, reached = [], {}
    for i in np.flatnonzero(~blocked(free_item)).tolist():
        for d in places.get(int(ours[i]), ()):
            if reached.get(d - i, -1) >= i + size:      # inside a run that has been found
                continue
            n = size
            while (i + n < len(item) and d + n < len(doc) and free_item[i + n] and free_doc[d + n]
                   and item[i + n] == doc[d + n]):
                n += 1
            reached[d - i] = i + n
            found.append((n, i, d))
    return found


def tile(doc: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping shared runs of at least ``least`` words, longest first.

    The window starts at the item's length and halves when no run of its length is left, so a
    long run is never cut by a shorter one found earlier.
    """
    free_doc, free_item = np.ones(len(doc), bool), np.ones(len(item), bool)
    tiles, size = [], max(least, len(item))
    while True:
        found = sorted(_matches(doc, item, free_doc, free_item, size), key=lambda m: (-m[0], m[1:]))
        longest = found[0][0] if found else 0
        for n, i, d in found:
            if n < longest:         # found again, perhaps shorter, in the next round
                break
            if free_item[i:i + n].all() and free_doc[d:d + n].all():
                free_item[i:i + n] = free_doc[d:d + n] = False
                tiles.append((n, i, d))
        if not found:
            if size == least:
                return tiles
            size = max(least, size // 2)


def _item_words(texts: list[str]) -> list[np.ndarray]:
    items: list[np.ndarray] = []
    for _, starts, raw in text_slices(pa.array(texts, pa.string())):
        words, firsts = hash_words(starts, raw)
        items.extend(words[a:b] for a, b in zip(firsts[:-1], firsts[1:]))
    return items


def _search(item_ids: list[int], texts: list[str], least: int, coverage: float):
    """Search documents for one block of benchmark items."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _item_words(texts)
        seeds, owners = [], []
        for n, words in enumerate(items):
            found = shingle_hashes(words, min(least, len(words)))
            seeds.append(found)
            owners.append(np.full(len(found), n))
        seed, owner = np.concatenate(seeds), np.concatenate(owners)
        order = np.argsort(seed, kind="stable")
        seed, owner = seed[order], owner[order]
        short = sorted({len(w) for w in items if 0 < len(w) < least})
        for batch in batches:
            rows = []
            base = 0
            for first, starts, raw in text_slices(batch[1]):
                words, firsts = hash_words(starts, raw)
                hits = set()
                for size in [*short, least]:
                    found = shingle_hashes(words, size)
                    at = np.searchsorted(seed, found)
                    for k in np.flatnonzero(seed[np.minimum(at, len(seed) - 1)] == found).tolist():
                        row = int(np.searchsorted(firsts, k, side="right")) - 1
                        if k + size <= firsts[row + 1]:
                            end = int(np.searchsorted(seed, found[k], side="right"))
                            hits.update((row, o) for o in owner[at[k]:end].tolist())
                for row, n in sorted(hits):
                    doc, item = words[firsts[row]:firsts[row + 1]], items[n]
                    tiles = tile(doc, item, min(least, len(item)))
                    covered = sum(t[0] for t in tiles) / len(item)
                    if covered >= coverage:
                        rows.append({"id": batch[0][first + row].as_py(), "item_id": item_ids[n],
                                     "coverage": covered, "tiles": len(tiles)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                ("tiles", pa.int32())]))
    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, coverage, tiles) for every document that holds a benchmark item.

    An item counts as held when shared runs of at least ``least`` words cover ``coverage`` of
    its words, in any order. Items shorter than that must occur whole; items without words,
    and null texts on either side, match nothing. ``benchmark`` has item_id and text. Rows with
    a null id are reported with a null id, repeated rows once each.

    Documents are searched where they are read. The benchmark is sent out in blocks of at most
    ``BLOCK_BYTES`` (a longer item is a block of its own), one search of the corpus per block.
    """
    sized = benchmark.where("text is not null").select(
        "item_id", "text", F.octet_length("text").alias("bytes"))
    total = sized.agg(F.sum("bytes"), F.max("bytes")).first()
    schema = "id long, item_id long, coverage double, tiles int"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    found = docs.sparkSession.createDataFrame([], schema)
    blocks = 1 + 2 * (total[0] or 0) // BLOCK_BYTES
    for block in range(blocks if total[0] else 0):
        items = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [r for r in items if r["text"].strip(" \t\n\x0b\x0c\r")]
        if items:
            search = _search([r["item_id"] for r in items], [r["text"] for r in items], least,
                             coverage)
            found = found.unionByName(texts.mapInArrow(search, schema))
    return found.withColumnRenamed("id", id_col)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; null ids stay."""
    leaks = find_leaks(docs, benchmark, least, coverage, id_col, text_col)
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item they cover."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))

"""Packing tokenised documents into training sequences of one length with little padding."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.sources.tables import read_table

# How the byte-level vocabulary cuts a text before merging bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
DOCUMENT_END = 0
END_OF_TEXT = "<|endoftext|>"       # one token of its own, numbered after all others
_encoders: dict[str, object] = {}


def load_encoder(ranks_path: str):
    """The tokenizer of a .tiktoken rank file, kept for the life of the Python worker."""
    if ranks_path not in _encoders:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        _encoders[ranks_path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                                  special_tokens={END_OF_TEXT: len(ranks)})
    return _encoders[ranks_path]


class Packer:
    """Online sum-of-squares packing of runs of tokens into windows of ``size`` tokens.

    ``levels[h]`` counts the open windows filled to h. A run goes to the fill level (or a new
    window) that keeps the sum of squared counts smallest, which keeps some window of every
    useful level open. ``add`` and ``finish`` yield (window, offset, document, start, ids).
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[tuple[int, list]]] = {}
        self.windows = 0

    def _new(self) -> int:
        self.windows += 1
        return self.windows - 1

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield self._new(), 0, doc, start, ids[start:start + self.size]
        if whole == len(ids):
            return
        run, n = ids[whole:], len(ids) - whole
        reachable = self.levels[:self.size + 1 - n]
        # Change of the sum of squares when a window moves from level h to h + n.
        change = 2 * (self.levels[n:] - reachable) + 2
        change[-1] -= 2 * self.levels[self.size] + 1            # a full window is not counted
        change[reachable == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[n] + 1                      # a new window
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals the fullest
        if level:
            window, runs = self.open[level].pop()
            self.levels[level] -= 1
        else:
            window, runs = self._new(), []
        runs.append((doc, whole, run))
        if level + n == self.size:
            yield from self._laid(window, runs)
        else:
            self.levels[level + n] += 1
            self.open.setdefault(level + n, []).append((window, runs))

    def _laid(self, window: int, runs: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids in runs:
            yield window, offset, doc, start, ids
            offset += len(ids)

    def finish(self) -> Iterator[tuple]:
        """Fill the fullest open windows with runs cut from the emptiest; one stays partial."""
        rest = [[level, window, runs] for level in sorted(self.open, reverse=True)
                for window, runs in self.open[level]]
        self.open, self.levels[:] = {}, 0
        first, last = 0, len(rest) - 1
        while first < last:
            room = self.size - rest[first][0]
            doc, start, ids = rest[last][2].pop()
            moved = min(room, len(ids))
            cut = len(ids) - moved
            rest[first][2].append((doc, start + cut, ids[cut:]))
            rest[first][0] += moved
            rest[last][0] -= moved
            if cut:
                rest[last][2].append((doc, start, ids[:cut]))
            first += rest[first][0] == self.size
            last -= not rest[last][2]
        for _, window, runs in rest:
            yield from self._laid(window, runs)


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it comes from, where it lies, and its token ids.

    Columns: the id, start (tokens of the document before the piece), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids (little-endian unsigned 32-bit, as binary).
    Each document ends with token 0; a null text is an empty document, so its one token is that
    end. Every partition packs its own rows in one pass and leaves at most one sequence shorter
    than ``size``; only the open windows are in memory. Null and repeated ids are kept as they
    are. ``ranks_path`` must be readable on the executors.
    """
    schema = pa.schema([("doc", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("ids", pa.binary())])
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = load_encoder(ranks_path), Packer(size)
        base = TaskContext.get().partitionId() << 33

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            window, offset, doc, start, ids = zip(*pieces) if pieces else [()] * 5
            return pa.record_batch([
                pa.array([d[0] for d in doc], pa.string()), pa.array(start, pa.int64()),
                pa.array(map(len, ids), pa.int64()), pa.array([d[1] for d in doc], pa.int64()),
                pa.array([base + w for w in window], pa.int64()), pa.array(offset, pa.int64()),
                pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())], schema=schema)

        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch[0], batch[1]):
                tokens = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.append(tokens, np.uint32(DOCUMENT_END))
                pieces.extend(packer.add((doc.as_py(), len(ids)), ids))
                held += len(ids)
                if held > 1 << 21:
                    yield rows(pieces)
                    pieces, held = [], 0
        pieces.extend(packer.finish())
        yield rows(pieces)

    packed = docs.select(F.col(id_col).cast("string"), text_col).mapInArrow(
        pack, "doc string, start long, length long, doc_tokens long, sequence_id long, "
        "offset long, ids binary")
    return packed.select(F.col("doc").cast(id_type).alias(id_col), *packed.columns[1:])


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, sf_dir, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")

"""Packing: every token once, sequences filled in order, little padding, the same ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from onhand.llm.packing import Packer, pack_documents, packed_sequences
from onhand.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def _check(pieces, docs, size):
    """pieces: (doc, start, length, sequence, offset, ids) rows; docs: ids by document."""
    rebuilt, filled = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset, ids in pieces:
        assert len(ids) == length > 0
        rebuilt[doc].append((start, list(ids)))
        filled[sequence].append((offset, length))
    assert {d: [t for _, ids in sorted(p) for t in ids] for d, p in rebuilt.items()} == docs
    for runs in filled.values():
        at = 0
        for offset, length in sorted(runs):
            assert offset == at
            at += length
        assert at <= size
    return len(filled) * size / sum(map(len, docs.values()))


def test_packer_places_every_token_once():
    rng = np.random.default_rng(1)
    for size, n in ((8, 500), (64, 2000), (1024, 300), (16, 1), (16, 0)):
        docs = {i: rng.integers(0, 99, rng.integers(1, 2 * size)).tolist() for i in range(n)}
        packer, pieces = Packer(size), []
        for i, ids in docs.items():
            pieces.extend(packer.add(i, np.array(ids)))
        pieces.extend(packer.finish())
        waste = _check([(d, s, len(i), w, o, i) for w, o, d, s, i in pieces], docs, size) if n else 1
        assert waste * sum(map(len, docs.values())) < sum(map(len, docs.values())) + size or not n


def test_odd_texts(make_docs):
    texts = [None, "", " ", "a", "a <|endoftext|>  is one token<|endoftext|>", "ü𝒳\n\n  x", "word " * 5000]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    out = pack_documents(make_docs(list(enumerate(texts))), RANKS, 64).collect()
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
            for i, t in enumerate(texts)}
    _check([(r["doc_id"], r["start"], r["length"], r["sequence_id"], r["offset"],
             np.frombuffer(r["ids"], "<u4").tolist()) for r in out], want, 64)
    assert pack_documents(make_docs([]), RANKS).count() == 0
    assert pack_documents(make_docs([(None, "a"), (3, "b"), (3, "b")]), RANKS).count() == 3


def test_corpus_ids_equal_the_tokenizers_file_and_padding_is_small(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = {r["doc_id"]: [*tokenizer.encode(r["text"], add_special_tokens=False).ids, 0]
            for r in docs.collect()}
    out = pack_documents(docs, RANKS).collect()
    excess = _check([(r["doc_id"], r["start"], r["length"], r["sequence_id"], r["offset"],
                      np.frombuffer(r["ids"], "<u4").tolist()) for r in out], want, 1024)
    assert excess < 1.01
    assert packed_sequences(spark, sf001).count() == len(out)

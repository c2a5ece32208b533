import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.packing import best_fit, document_sequences, pack_documents


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows, texts, tokenizer, capacity):
    """Every document's ids come back from its pieces; sequences have no gaps."""
    encoder = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        found = sorted(pieces[doc], key=lambda r: r.piece)
        for i, r in enumerate(found):
            assert (r.piece, r.start, r.ids_crc32) == (i, at, zlib.crc32(ids[at : at + r.length]))
            assert i == 0 or r.length == capacity
            at += r.length
        assert at == len(ids) and (len(found) == 1 or len(ids) > capacity)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    return len(sequences), sum(r.length for r in rows)


def test_round_trip_with_odd_texts(spark, tokenizer):
    texts = [None, "", " ", "word " * 400, "é😀\n\n\t x  y", "it's <|endoftext|> 12345", "　wide\x85space\x1c", "x" * 3000, "a b c " * 9] * 8
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, piece string").repartition(5)
    n, total = check(pack_documents(docs, tokenizer, capacity=64).collect(), {i: t for i, t, _ in rows}, tokenizer, 64)
    assert n <= total / 64 * 1.05 + 1
    assert pack_documents(docs.limit(0), tokenizer).collect() == []


def test_very_long_runs(spark, tokenizer):
    texts = dict(enumerate(c * 1_000_000 for c in (" ", "\n", "a")))
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    check(pack_documents(docs, tokenizer).collect(), texts, tokenizer, 2048)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=200))
def test_best_fit_respects_capacity(lengths):
    lengths = np.array(lengths, np.int64)
    filled = np.bincount(best_fit(lengths, 50), weights=lengths)
    assert (filled <= 50).all() and len(filled) <= 11 / 9 * -(-lengths.sum() // 50) * 1.5 + 1


def test_whole_table(spark, sf001, tokenizer):
    texts = dict(map(tuple, spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()))
    n, total = check(document_sequences(spark, sf001, tokenizer).collect(), texts, tokenizer, 2048)
    assert n <= total / 2048 * 1.05 + 1

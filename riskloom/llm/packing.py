"""Best-fit packing of tokenized documents into fixed-length sequences.

Packing is hierarchical. Each task packs its own documents best-fit, longest
first, and sets aside the sequences that are all but full. What is left over
moves on as whole items, several tasks' leftovers meet in one, and are packed
again, until a round no longer saves any. Only lengths and digests of the
pieces travel, never texts or tokens.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import shared_dir

#: A sequence with fewer free places than this is done.
NEARLY_FULL = 8
#: Leftover sequences that one task packs again, at most (about).
MERGED = 20_000
#: Pieces that a task packs at a time, which bounds its memory.
HELD = 200_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
BIN = "length long, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>>"


def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token ranks and special tokens of a byte-level BPE ``tokenizer.json``,
    where a token's characters stand for bytes: printable ones for themselves,
    the others for the code points from 256 on."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}, special


def text_encoder(ranks: dict[bytes, int], special: dict[str, int], spec: str) -> Callable[[str], list[int]]:
    """The token ids of a text by ``tiktoken``, or by the several times slower
    ``tokenizers`` where white space is so long that the former gives up."""
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    patient = functools.cache(lambda: tokenizers.Tokenizer.from_str(spec))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return patient().encode(text, add_special_tokens=False).ids

    return encode


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, into the fullest bin it fits."""
    bins, free, at_free, opened = np.zeros(len(lengths), np.int64), 0, [[] for _ in range(capacity + 1)], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = free >> n  # bit r of ``free``: some bin has r places left
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = at_free[room].pop()
            if not at_free[room]:
                free ^= 1 << room
        else:
            room, b, opened = capacity, opened, opened + 1
        bins[i] = b
        if room > n:
            at_free[room - n].append(b)
            free |= 1 << (room - n)
    return bins


def _pack(lengths: np.ndarray, pieces: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Merge items (each a list of pieces) into bins."""
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    first = np.flatnonzero(np.diff(bins[order], prepend=-1)) if len(bins) else np.zeros(0, np.int64)
    merged = pieces.take(pa.array(order))
    ends = np.r_[0, np.cumsum(pieces.value_lengths().to_numpy()[order])] if len(bins) else np.zeros(1, np.int64)
    total = np.add.reduceat(lengths[order], first) if len(bins) else lengths
    lists = pa.ListArray.from_arrays(pa.array(np.r_[ends[:-1][first], ends[-1]], pa.int32()), merged.flatten())
    return pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), lists], names=["length", "pieces"])


def _tokenize(sent, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(*sent.value)
        columns = tuple([] for _ in _PIECE)

        def packed() -> pa.RecordBatch:
            values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE)], fields=list(_PIECE))
            for c in columns:
                c.clear()
            one = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1), pa.int32()), values)
            return _pack(values.field("length").to_numpy(), one, capacity)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                # Only the first piece of a long document may be short.
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for column, value in zip(columns, (doc, piece, a, b - a, zlib.crc32(ids[a:b]))):
                        column.append(value)
            if len(columns[0]) >= HELD:
                yield packed()
        yield packed()

    return run


def _merge(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        for batch in pa.Table.from_batches(held).combine_chunks().to_batches() if held else ():
            yield _pack(batch.column(0).to_numpy(), batch.column(1), capacity)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens, followed by ``end_id``, in sequences of
    at most ``capacity`` tokens.

    ``tokenizer`` is a byte-level BPE ``tokenizer.json``, read where this is
    called. Documents stay whole unless they are longer than a sequence; then
    all pieces but the first are full. Null and empty texts are the end token
    alone. Rows that repeat an id are packed one by one. Other columns are
    ignored.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its place
    in the sequence, without gaps).
    """
    spark = docs.sparkSession
    shared_dir(spark)
    with open(tokenizer, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast((*load_vocabulary(tokenizer), file.read()))
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    bins = rows.mapInArrow(_tokenize(sent, capacity, end_id), BIN).checkpoint()
    under = F.col("length") <= capacity - NEARLY_FULL
    done, left = [bins.where(~under)], bins.where(under)
    count, parts = left.count(), max(bins.rdd.getNumPartitions(), 1)
    while count > 1 and parts > 1:
        parts = max(parts // 8, -(-count // MERGED))
        bins = left.repartition(parts).mapInArrow(_merge(capacity), BIN).checkpoint()
        done.append(bins.where(~under))
        left = bins.where(under)
        before, count = count, left.count()
        if parts == -(-count // MERGED) or count > 0.99 * before:
            break
    packed = left
    for part in done:
        packed = packed.union(part)
    numbered = packed.select(F.monotonically_increasing_id().alias("sequence_id"), F.col("pieces"))
    placed = F.aggregate(
        "pieces",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("offsets")),
        lambda s, p: F.struct((s["at"] + p["length"]).alias("at"), F.concat(s["offsets"], F.array(s["at"])).alias("offsets")),
        lambda s: s["offsets"],
    )
    return numbered.select("sequence_id", F.inline(F.arrays_zip("pieces", placed.alias("offset")))).select("pieces.*", "sequence_id", "offset")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the whole document table into sequences of 2,048 tokens. The
    tokenizer defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

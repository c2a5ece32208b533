"""Benchmark decontamination: find test items inside training documents.

Three-word seeds of the test items are looked up in every document. Where they
meet, the passage around them is aligned word by word with the item
(Smith-Waterman), so edited and partly paraphrased copies are found too.

Two scans read the documents. The first counts each seed's surroundings; the
second treats seeds by that count. Passages around rare seeds are written out
and joined with their items. The rare seeds reach the scan as a bitmap of bounded
size, whatever the number of items; its few false hits drop out in that join.

Seeds in many different surroundings are everyday phrases, or belong to an item
of which many edited copies exist. Their passages would be too many to write, so
the scan itself knows these seeds and their items. It aligns an item wherever the
passage holds enough of the item's words to reach the similarity at all, which
few everyday phrases do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import mix, sequences, words
from riskloom.session import shared_dir

SEED_WORDS = 3
#: The bitmap has 256 bits for each seed, and at most 64 MB. A seed sets two of them,
#: so about one other sequence in 16,000 passes.
BITS_PER_SEED, MOST_BITS = 256, 2**29
#: A seed is rare with at most 100 different surroundings, or one for every thousand documents.
#: So the frequent ones are at most a thousand times the words of an average document.
SURROUNDINGS, PER_DOCUMENT = 100, 0.001
#: Of an exact copy's score, the share that an alignment must reach.
SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, 1, 1
#: A seed's two places in the bitmap start at these of its bits.
PLACES = (0, 32)
ROWS = 500


class Frequent(NamedTuple):
    """Seeds in many surroundings, sorted, each with the place of an item that
    holds it; then the items' keys, words and sorted distinct words."""

    seeds: np.ndarray
    of: np.ndarray
    keys: list[int]
    items: list[np.ndarray]
    known: list[np.ndarray]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = words(batch.column(1), marks=False)
        own = [found.hashes[a:b] for a, b in zip(found.first, found.first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([w.view(np.int64) for w in own], pa.list_(pa.int64())), pa.array([np.unique(sequences(w, SEED_WORDS)).view(np.int64) for w in own], pa.list_(pa.int64()))],
            names=["item_id", "item", "seeds"],
        )


def _hits(own: np.ndarray, bitmap: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the seeds of a bitmap begin in a document, and all seeds of the document."""
    seeds = sequences(own, SEED_WORDS)
    at = np.arange(len(seeds))
    for shift in PLACES:
        place = (seeds[at] >> np.uint64(shift)) % np.uint64(bits)
        at = at[bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
    return at, seeds


def _surroundings(sent, bits: int):
    """The seeds that documents hold, each with the words before and after it as one hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = sent.value
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            found = words(batch.column(0), marks=False)
            out = [np.zeros((0, 2), np.uint64)]
            for a, b in zip(found.first, found.first[1:]):
                at, seeds = _hits(found.hashes[a:b], bitmap, bits)
                padded = np.r_[np.uint64(0), found.hashes[a:b], np.uint64(0)]
                out.append(np.stack([seeds[at], mix(padded[at] ^ mix(padded[at + SEED_WORDS + 1]))], axis=1))
            pairs = np.concatenate(out).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["seed", "around"])

    return run


def _reach(length: int, similarity: float) -> int:
    """Words that an alignment with an item of ``length`` words can span: beside its
    own, a copy has room for as many added ones as the similarity allows."""
    return length + int(MATCH * (1 - similarity) * length / GAP)


def _groups(at: np.ndarray, reach: int) -> list[np.ndarray]:
    """Sorted places of hits, split where passages with ``reach`` more words on either side don't touch."""
    return np.split(at, np.flatnonzero(np.diff(at) > 2 * reach + SEED_WORDS) + 1)


def _within_reach(passage: np.ndarray, known: np.ndarray) -> int:
    """No alignment of a passage with an item of the ``known`` words scores more:
    each word of a stretch matches at best, and any other costs something."""
    held = known[np.minimum(np.searchsorted(known, passage), len(known) - 1)] == passage
    total = np.r_[0, np.cumsum(np.where(held, MATCH, -min(MISMATCH, GAP)))]
    return int((total - np.minimum.accumulate(total)).max())


def _frequent_copies(own: np.ndarray, seeds: np.ndarray, frequent: Frequent, similarity: float) -> Iterator[tuple[int, float, int, int]]:
    """Copies in a document of the items whose frequent seeds it holds: item key, similarity, first and end word."""
    first = np.searchsorted(frequent.seeds, seeds)
    count = np.searchsorted(frequent.seeds, seeds, "right") - first
    at = np.repeat(np.arange(len(seeds)), count)
    of = frequent.of[np.arange(len(at)) + np.repeat(first - np.cumsum(count) + count, count)]
    order = np.argsort(of, kind="stable")
    at, of = at[order], of[order]
    new = np.flatnonzero(np.diff(of, prepend=-1))
    for place, hits in zip(of[new], np.split(at, new[1:])):
        item = frequent.items[place]
        reach = _reach(len(item), similarity)
        for group in _groups(hits, reach):
            start = max(int(group[0]) - reach, 0)
            passage = own[start : group[-1] + SEED_WORDS + reach]
            if _within_reach(passage, frequent.known[place]) >= similarity * MATCH * len(item) and (copy := best_copy(item, passage, similarity)):
                yield frequent.keys[place], copy[0], start + copy[1], start + copy[2]


def _passages(sent, bits: int, reach: int, sent_frequent, similarity: float):
    """Passages of a document around its rare hits, with ``reach`` more words on
    either side; hits whose passages touch share one. Copies found by frequent
    seeds follow as rows of their own, with the item's key and no passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, frequent = sent.value, sent_frequent.value
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            found = words(batch.column(1), marks=False)
            out = []
            for doc, a, b in zip(batch.column(0).to_pylist(), found.first, found.first[1:]):
                own = found.hashes[a:b]
                at, seeds = _hits(own, bitmap, bits)
                if len(frequent.seeds):
                    out += [(doc, first, None, None, key, share, end) for key, share, first, end in _frequent_copies(own, seeds, frequent, similarity)]
                for group in _groups(at, reach) if len(at) else ():
                    start = max(group[0] - reach, 0)
                    passage = own[start : group[-1] + SEED_WORDS + reach]
                    out.append((doc, int(start), passage.view(np.int64), np.unique(seeds[group]).view(np.int64), None, None, None))
            columns = list(zip(*out)) or [[]] * 7
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.float64(), pa.int64())
            names = ["doc_id", "start", "passage", "hits", "item_key", "similarity", "end_word"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def _send_frequent(seeds: DataFrame, known: DataFrame):
    """Broadcast the frequent seeds (columns ``seed`` and ``item_key``) and their items."""
    pairs = seeds.select("seed", "item_key").toArrow()
    items = known.join(seeds.select("item_key").distinct(), "item_key", "left_semi").select("item_key", "item").toArrow()
    keys = items["item_key"].to_numpy()
    order = np.argsort(keys)
    seed = pairs["seed"].to_numpy().view(np.uint64)
    of = order[np.searchsorted(keys, pairs["item_key"].to_numpy(), sorter=order)] if len(keys) else np.zeros(0, np.int64)
    by_seed = np.argsort(seed)
    texts = [np.array(item.values.to_numpy()).view(np.uint64) for item in items["item"]]
    return seeds.sparkSession.sparkContext.broadcast(Frequent(seed[by_seed], of[by_seed], keys.tolist(), texts, [np.unique(t) for t in texts]))


def _send_bitmap(seeds: DataFrame, bits: int):
    """Broadcast a bitmap of the column ``seed``. Spark's bitmaps cover 32,768
    places each, counted from 1."""
    places = [F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(bits - 1)) + 1 for shift in PLACES]
    place = F.col("place")
    parts = seeds.select(F.explode(F.array(*places)).alias("place")).groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros(bits // 8, np.uint8)
    for part, held in parts:
        bitmap[(part - 1) * 4096 : part * 4096] = np.frombuffer(held, np.uint8)
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment's score, and where it ends in both (exclusive).
    A gap's cost grows by word, so a row's gaps are one running maximum."""
    slope = GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for i, word in enumerate(item):
        row = np.maximum(above - GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, -MISMATCH))
        above = np.maximum.accumulate(row + slope) - slope
        top = int(above.argmax())
        if above[top] > best[0]:
            best = (int(above[top]), i + 1, top)
    return best


def best_copy(item: np.ndarray, passage: np.ndarray, similarity: float) -> tuple[float, int, int] | None:
    """The best alignment's similarity, and where it begins and ends in the
    passage; nothing if the similarity is too low."""
    score, upto, end = align(item, passage)
    share = score / (MATCH * len(item))
    if share < similarity:
        return None
    # The same alignment read backwards ends where this one begins.
    _, _, back = align(item[:upto][::-1], passage[:end][::-1])
    return share, end - back, end


def _aligned(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, start, passage, item_id, item in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist(), batch.column(4)):
                if copy := best_copy(item.values.to_numpy(), passage.values.to_numpy(), similarity):
                    out.append((doc, item_id, copy[0], start + copy[1], start + copy[2]))
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int64(), batch.schema.field(3).type, pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "similarity", "first_word", "end_word"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a copy of a test item, one row per document and item.

    Words are compared without case (A-Z) and ASCII punctuation. ``similarity``
    is the best alignment's score as a share of an exact copy's; from the given
    share on, the item counts as leaked. ``first_word`` and ``end_word``
    (exclusive) place the best copy in the document. Items of equal words are
    reported under the smallest id. Null, empty and unrelated texts, and items
    of fewer than three words, have no rows. Rows that repeat a document id are
    searched one by one and give one row, the best. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = items.schema[item_id_col].dataType.simpleString()
    known = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col)).mapInArrow(
        _item_words, f"item_id {kind}, item array<long>, seeds array<long>"
    )
    known = known.groupBy("item").agg(F.min("item_id").alias("item_id"), F.first("seeds").alias("seeds")).where("size(seeds) > 0")
    known = known.withColumn("item_key", F.xxhash64("item")).checkpoint()
    seeds = known.select(F.explode("seeds").alias("seed"), "item_key")
    count, longest = known.agg(F.coalesce(F.sum(F.size("seeds")), F.lit(0)), F.coalesce(F.max(F.size("item")), F.lit(0))).first()
    bits = 2**15
    while bits < min(count * BITS_PER_SEED, MOST_BITS):
        bits *= 2

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    most = max(SURROUNDINGS, int(PER_DOCUMENT * docs.count()))
    around = texts.select("text").mapInArrow(_surroundings(_send_bitmap(seeds, bits), bits), "seed long, around long")
    counted = around.groupBy("seed").agg(F.count_distinct("around").alias("n"))
    seeds = seeds.join(counted, "seed").checkpoint()
    rare = seeds.where(F.col("n") <= most)
    frequent = _send_frequent(seeds.where(F.col("n") > most), known)

    # Only rare seeds call for passages, so the second scan writes few of them.
    searched = texts.mapInArrow(
        _passages(_send_bitmap(rare, bits), bits, _reach(longest, similarity), frequent, similarity),
        "doc_id long, start long, passage array<long>, hits array<long>, item_key long, similarity double, end_word long",
    ).withColumn("passage_key", F.xxhash64("doc_id", "start", "passage")).checkpoint()
    passages = searched.where("passage IS NOT NULL").select("passage_key", "doc_id", "start", "passage", "hits")
    copies = searched.where("passage IS NULL").join(known.select("item_key", "item_id"), "item_key")
    pairs = passages.select("passage_key", F.explode("hits").alias("seed")).join(rare, "seed").select("passage_key", "item_key").distinct()
    met = pairs.join(passages.drop("hits"), "passage_key").join(known.drop("seeds"), "item_key")
    found = met.select("doc_id", "start", "passage", "item_id", "item").mapInArrow(
        _aligned(similarity), f"doc_id long, item_id {kind}, similarity double, first_word long, end_word long"
    )
    found = found.union(copies.select("doc_id", "item_id", "similarity", F.col("start").alias("first_word"), "end_word"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "end_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.end_word")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark item in the whole document table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))

"""Exact Jaccard similarity join of documents over word shingles.

Every pair of documents whose shingle sets are similar enough is found, and
the result is each document's component under those links.

1. One pass gives each document its set size, a digest of its set and its
   count vector: how many of its shingles fall into each of its hash groups,
   which are 64 or, for a larger set, more.
   Documents with equal sets are one class, represented by the smallest id.
2. Routing. Similar sets differ in few shingles: at 85 percent, in at most
   15/85 of the smaller one. Split over one more cell than that, at least one
   cell of shingles is the same in both. Documents that share a cell's
   content meet in a bucket, that of their smallest id. The untouched cells of
   a small set may all be empty; such sets also meet by their smallest shingles,
   of which similar sets share one. So no similar pair is missed.
3. Inside a bucket an R-tree over the count vectors, summed up to 64 groups,
   joins the documents. The summed minima of two vectors (or of two tree nodes'
   upper corners) bound the overlap from above. In 64 groups all large sets look
   alike, so their pairs are bounded again in all groups. Most pairs end there.
4. Documents with a surviving pair are compared on their full sets within
   their bucket, unless other links connect them already. So a large group of
   near copies is never expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.graph import components
from riskloom.llm.words import mix, shingle_set, words
from riskloom.session import shared_dir

GROUPS = 64
#: Hash groups of the largest sets, as a power of two.
FINEST = 12
#: Documents of one bucket that are joined at a time; larger buckets are joined block by block.
BLOCK = 512
LEAF = 16
_SALT = np.uint64(0xD6E8FEB86659FD93)
#: Cell contents are sent without so many of their 8 bytes. The few that then look alike
#: only make documents meet for nothing.
KEY_FROM = 3
#: Documents hashed at a time, which bounds a task's memory.
ROWS = 500
#: Rows of three numbers, about 48 MB, are broadcast to pick out their texts; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            found = words(part.column(1))
            for i, doc in enumerate(part.column(0).to_pylist()):
                yield doc, shingle_set(found.hashes[found.first[i] : found.first[i + 1]], n)


def _counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each hash group; a large set has so many
    groups that each holds 4 to 8."""
    bits = min(max((len(shingles) // 4).bit_length() - 1, GROUPS.bit_length() - 1), FINEST)
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits).astype("<u4")


def _fold(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts in fewer groups."""
    return counts.reshape(groups, -1).sum(axis=1, dtype=np.uint32)


def _bytes(values: np.ndarray) -> bytes:
    """The bytes of equal weight together, since most high ones are 0."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _profile(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, digests, vectors = [], [], [], []
            for doc, shingles in _sets([batch], n):
                ids.append(doc)
                sizes.append(len(shingles))
                digests.append(mix(shingles).sum(dtype=np.uint64).tobytes() + mix(shingles ^ _SALT).sum(dtype=np.uint64).tobytes())
                vectors.append(_bytes(_counts(shingles)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(vectors, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "groups"],
            )

    return run


def _cells(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Content hashes of a set's cells. Sets are cut by size class (a doubling
    of the size); one near the top of its class also joins the next class,
    where its larger partners are. If a similar set can differ in every cell
    that isn't empty, the smallest shingles follow: all but so many that a
    similar set must hold one of them."""
    size = len(shingles)
    sparse = False
    level = size.bit_length() - 1
    out = []
    for k in (level, level + 1) if 100 * size >= percent * 2 ** (level + 1) else (level,):
        # Of similar sets, the smaller one has fewer than 2 ** (k + 1) shingles here.
        cells = (100 - percent) * 2 ** (k + 1) // percent + 1
        of = ((mix(shingles ^ _SALT) >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(of, kind="stable")
        cell, at = np.unique(of[order], return_index=True)
        content = np.add.reduceat(mix(shingles + _SALT)[order], at)
        out.append(mix(content ^ mix(cell.astype(np.uint64) + np.uint64(k << 40))))
        sparse |= percent * len(cell) <= (100 - percent) * size
    if sparse:
        out.append(mix(shingles[: (100 - percent) * size // 100 + 1] ^ _SALT))
    return np.concatenate(out)


def _route(n: int, percent: int, parts: int):
    """Pack each task's (cell content, document) entries into one row per
    target partition. Equal sets within a task send their cells once."""

    def pack(keys: list[np.ndarray], docs: list[int], counts: list[int]) -> pa.RecordBatch:
        key, doc = np.concatenate(keys), np.repeat(np.array(docs, np.int64), counts)
        part = (key % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        found, at = np.unique(part[order], return_index=True)
        ends = [*at[1:], len(order)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(found, pa.int64()),
                pa.array([_bytes(key[order[a:b]])[KEY_FROM * (b - a) :] for a, b in zip(at, ends)], pa.binary()),
                # Steps from one document to the next are small numbers or none.
                pa.array([pa.compress(_bytes(np.diff(doc[order[a:b]], prepend=0)), codec="zstd", asbytes=True) for a, b in zip(at, ends)], pa.binary()),
            ],
            names=["part", "keys", "docs"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, counts, held, seen = [], [], [], 0, set()
        for doc, shingles in _sets(batches, n):
            if not len(shingles) or (digest := (len(shingles), int(mix(shingles).sum(dtype=np.uint64)))) in seen:
                continue
            seen.add(digest)
            keys.append(_cells(shingles, percent))
            docs.append(doc)
            counts.append(len(keys[-1]))
            held += counts[-1]
            if held > 4_000_000:
                yield pack(keys, docs, counts)
                keys, docs, counts, held = [], [], [], 0
        if held:
            yield pack(keys, docs, counts)

    return run


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that share a cell's content, each set of documents once. A
    partition holds the entries of its own share of all cell contents."""
    parts: dict[int, list[tuple[bytes, bytes]]] = {}
    for batch in batches:
        for part, keys, docs in zip(*(c.to_pylist() for c in batch.columns)):
            parts.setdefault(part, []).append((keys, docs))
    while parts:
        _, rows = parts.popitem()
        key = np.concatenate([_values(bytes(len(keys) // (8 - KEY_FROM) * KEY_FROM) + keys, "<u8") for keys, _ in rows])
        doc = np.concatenate([np.cumsum(_values(pa.decompress(docs, len(keys) // (8 - KEY_FROM) * 8, codec="zstd", asbytes=True), "<i8")) for keys, docs in rows])
        order = np.argsort(key, kind="stable")
        key, doc = key[order], doc[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[first, len(key)])
        several = np.repeat(size > 1, size)
        doc, size = doc[several], size[size > 1]
        if not len(size):
            continue
        at = np.r_[0, np.cumsum(size)]
        same = np.add.reduceat(mix(doc.astype(np.uint64) ^ _SALT), at[:-1])
        _, keep = np.unique(same, return_index=True)
        for some in (keep[i : i + 5000] for i in range(0, len(keep), 5000)):
            out = [np.unique(doc[at[b] : at[b + 1]]) for b in some]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(d) for d in out])], pa.int32()), pa.array(np.concatenate(out), pa.int64()))],
                names=["docs"],
            )


def overlap_join(vectors: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i < j) whose count vectors allow the similarity: an R-tree
    joined with itself from the root down, dropping node pairs whose summed
    coordinate minima bound the overlap too low."""
    order = np.lexsort((vectors[:, 0], sizes))
    tops, least, most = [vectors[order]], [sizes[order]], [sizes[order]]
    while len(tops[-1]) > 1:
        at = np.arange(0, len(tops[-1]), LEAF)
        tops.append(np.maximum.reduceat(tops[-1], at))
        least.append(np.minimum.reduceat(least[-1], at))
        most.append(np.maximum.reduceat(most[-1], at))
    i = j = np.zeros(1, np.int64)
    for level in range(len(tops) - 1, -1, -1):
        if level < len(tops) - 1:
            step = np.arange(LEAF)
            i, j = (
                np.repeat(i, LEAF * LEAF) * LEAF + np.tile(np.repeat(step, LEAF), len(i)),
                np.repeat(j, LEAF * LEAF) * LEAF + np.tile(step, len(j) * LEAF),
            )
            real = (i <= j) & (j < len(tops[level]))
            i, j = i[real], j[real]
        keep = []
        for a in range(0, len(i), 20_000):
            x, y = i[a : a + 20_000], j[a : a + 20_000]
            near = 100 * most[level][x] >= percent * least[level][y]
            shared = np.minimum(tops[level][x], tops[level][y]).sum(1, dtype=np.int64)
            keep.append(near & ((100 + percent) * shared >= percent * (least[level][x] + least[level][y])))
        keep = np.concatenate(keep) if keep else np.zeros(0, bool)
        i, j = i[keep], j[keep]
    apart = i < j
    return order[i[apart]], order[j[apart]]


def candidate_pairs(counts: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of different ``groups`` whose counts allow the similarity, in
    as many hash groups as both sets have."""
    i, j = overlap_join(np.stack([_fold(c, GROUPS) for c in counts]), sizes, percent)
    apart = groups[i] != groups[j]
    i, j = i[apart], j[apart]
    fine = np.array([len(c) for c in counts])
    level = np.minimum(fine[i], fine[j])
    keep = level == GROUPS
    for n in np.unique(level[~keep]):
        pairs = np.flatnonzero(level == n)
        used, place = np.unique(np.r_[i[pairs], j[pairs]], return_inverse=True)
        vectors = np.stack([_fold(counts[k], n) for k in used])
        a, b = place.reshape(2, -1)
        step = 2**21 // n
        for k in range(0, len(pairs), step):
            some = pairs[k : k + step]
            shared = np.minimum(vectors[a[k : k + step]], vectors[b[k : k + step]]).sum(axis=1, dtype=np.int64)
            keep[some] = (100 + percent) * shared >= percent * (sizes[i[some]] + sizes[j[some]])
    return i[keep], j[keep]


def _possible(percent: int):
    """Documents of each block that may be similar to one of another component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                items = row.values
                doc, comp, size = (items.field(k).to_numpy() for k in ("doc_id", "component_id", "n_shingles"))
                i, j = candidate_pairs([_values(c, "<u4") for c in items.field("groups").to_pylist()], size, comp, percent)
                keep = np.r_[i, j]
                keep = keep[np.unique(doc[keep], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keep), block)), pa.array(doc[keep]), pa.array(comp[keep])], names=["block", "doc_id", "component_id"]
                )

    return run


def _links(percent: int):
    """Verify a block's possible pairs on their sets. Documents that other links
    already connect are not compared, so near copies cost about one comparison each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.column(0):
                items = row.values
                doc, group = items.field("doc_id").to_numpy(), items.field("component_id").to_numpy().copy()
                sets = [np.frombuffer(s, np.uint64) for s in items.field("shingles").to_pylist()]
                i, j = candidate_pairs([_counts(s) for s in sets], np.array([len(s) for s in sets]), group, percent)
                order = np.argsort(i, kind="stable")
                i, j = i[order], j[order]
                first = np.flatnonzero(np.diff(i, prepend=-1))
                for one, others in zip(i[first], np.split(j, first[1:])):
                    while len(others := others[group[others] != group[one]]):
                        other, others = others[0], others[1:]
                        shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                        if 100 * shared >= percent * (len(sets[one]) + len(sets[other]) - shared):
                            found.append((doc[one], doc[other]))
                            group[group == group[other]] = group[one]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def _shingles(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                rows = [(doc, s.tobytes()) for doc, s in _sets([part], n)]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["doc_id", "shingles"])

    return run


def _blocks(entries: DataFrame) -> DataFrame:
    """(block, doc_id) rows: a bucket of up to ``BLOCK`` documents is one block;
    a larger one is cut, and every two of its cuts make a block."""
    # Few buckets are large, so the others' documents need not move to learn their number of cuts.
    large = entries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("cuts")).where("cuts > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")
    other = F.explode(F.when(F.col("cuts") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("cuts") - 1)))
    split = entries.join(large, "bucket", "left").fillna(1, "cuts").withColumn("own", own).withColumn("other", other)
    # With more than one cut, a block joins two different cuts, which also covers the pairs inside each.
    return split.where("cuts = 1 OR own != other").select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "doc_id"
    )


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's component under near-duplicate links.

    Two documents link when their sets of distinct ``n``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. A text of fewer words has
    its whole word sequence as one shingle; null, empty or blank texts have no
    shingles and link with nothing, not even each other. Ids are integers; rows
    that repeat an id are treated as one document per distinct text and share a
    component. Rows with a null id are left out. Other columns are ignored.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id`` (the smallest id reachable by links, itself included).
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    profile = texts.mapInArrow(_profile(n), "doc_id long, n_shingles long, digest binary, groups binary").checkpoint()
    filled = profile.where("n_shingles > 0")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # A text may have any number of copies, so each class is dealt over shares of its documents.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("share")
    members = filled.select("doc_id", "digest", "n_shingles", share).distinct()
    shares = members.groupBy("digest", "n_shingles", "share").agg(F.min("doc_id").alias("least"))
    classes = shares.groupBy("digest", "n_shingles").agg(F.min("least").alias("class_id"), F.collect_list("share").alias("shares"))
    classes = classes.select("digest", "n_shingles", "class_id", F.explode("shares").alias("share"))
    copies = members.join(classes, ["digest", "n_shingles", "share"]).select("doc_id", "class_id").checkpoint()

    packed = texts.mapInArrow(_route(n, percent, parts), "part long, keys binary, docs binary")
    met = packed.repartition(parts, "part").mapInArrow(_buckets, "docs array<long>")
    # Near copies share many cells, so what meets the same smallest document is one bucket.
    entries = met.select(F.array_min("docs").alias("bucket"), F.explode("docs").alias("doc_id")).distinct()
    # Copies of one text are connected by their class, and its smallest document stands for
    # all of them, but for an id that holds other texts too.
    known = copies.groupBy("doc_id").agg(F.min("class_id").alias("component_id"), F.max("class_id").alias("last"))
    copied = known.where("component_id = last AND component_id != doc_id").select("doc_id", F.col("component_id").alias("first")).checkpoint()
    for column in ("doc_id", "bucket"):
        first = copied.withColumnRenamed("doc_id", column)
        entries = entries.join(first, column, "left").withColumn(column, F.coalesce("first", column)).drop("first")
    entries = entries.distinct().checkpoint()

    facts = filled.select("doc_id", "n_shingles", "groups").distinct()
    known = known.drop("last")
    labelled = _blocks(entries).join(facts.join(known, "doc_id"), "doc_id")
    rows = labelled.groupBy("block").agg(F.collect_list(F.struct("doc_id", "component_id", "n_shingles", "groups")).alias("items"))
    possible = rows.mapInArrow(_possible(percent), "block long, doc_id long, component_id long").checkpoint()
    few = possible.count() <= BROADCAST_ROWS
    small = F.broadcast if few else lambda df: df
    sets = texts.join(small(possible.select("doc_id").distinct()), "doc_id", "left_semi").mapInArrow(_shingles(n), "doc_id long, shingles binary")
    blocks = sets.join(small(possible), "doc_id").groupBy("block").agg(F.collect_list(F.struct("doc_id", "component_id", "shingles")).alias("items"))
    links = copies.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")).where("a != b")
    links = links.union(blocks.select("items").mapInArrow(_links(percent), "a long, b long"))
    reached = components(links, "a", "b")
    out = profile.select("doc_id", "n_shingles").join(reached.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole document table: four-word
    shingles, similarity 0.85 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs, n=4, percent=85)

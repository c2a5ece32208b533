"""Rank documents by the words they share with a query, exactly.

A document is a sparse vector of term scores that fall with its length and rise,
ever more slowly, with a term's occurrences; a query is a vector of term weights.
The score is their inner product, in whole numbers.

Each task arranges its documents in ball trees. A ball has a centroid and radii:
no document in it scores more than the centroid does, plus radius times query
norm. Subtrees are searched best first, and left out once their bound is below
the k-th best score found so far. Terms are dealt to groups with radii of their
own, so that a document's other words don't widen the bound of a query that lacks
them. Bounds are rounded up by more than doubles can err; only exact scores of
single documents decide what is returned.

Only terms that occur in a query are stored of a document. Queries with a large
vocabulary are searched in several turns, which bounds what every task is sent.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.words import words
from riskloom.session import shared_dir

#: Most bytes of query weights that a turn sends to the tasks, and most queries.
QUERY_BYTES = 64 * 2**20
QUERIES = 1024
#: Texts hashed at a time, documents of a tree, and of an undivided ball.
TEXTS, BLOCK, LEAF = 500, 4096, 32
#: With a large vocabulary, a tree has fewer documents: no more than this over its terms.
ELEMENTS = 2**24
#: Doubles hold whole numbers exactly up to here.
EXACT = 2.0**53


class Queries(NamedTuple):
    """Weights by term and query, each term's group, and the norms of the queries'
    weights by group."""

    ids: np.ndarray
    weights: np.ndarray
    group: np.ndarray
    norms: np.ndarray


class Documents(NamedTuple):
    """Sparse vectors: document ``i`` holds ``terms`` and ``values`` from ``first[i]`` on."""

    ids: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, at: np.ndarray) -> Documents:
        sizes = np.diff(self.first)[at]
        first = np.r_[0, sizes.cumsum()]
        entry = np.arange(first[-1]) + np.repeat(self.first[at] - first[:-1], sizes)
        return Documents(self.ids[at], first, self.terms[entry], self.values[entry])

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), np.diff(self.first))


class Balls(NamedTuple):
    """All balls of a tree in heap order: those below ball ``i`` are ``2i + 1`` and
    ``2i + 2``. Ball ``i`` holds the documents from ``first[i]`` up to ``last[i]``."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = words(batch.column(1), marks=False)
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, np.diff(found.first))), pa.array(found.hashes.view(np.int64))], names=["item", "term"])


def _term_counts(vocabulary: np.ndarray):
    """Per document with a term: all its terms, and how often it holds those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            found = words(batch.column(1), marks=False)
            own = found.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
            known = vocabulary[at] == own
            row = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            pair, n = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
            row, term = np.divmod(pair, len(vocabulary))
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, n)]
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(found.first)), *lists], names=["doc_id", "n", "terms", "counts"])
            yield out.filter(pa.array(np.diff(found.first) > 0))

    return run


def _halve(docs: Documents, size: int) -> tuple[Documents, list[np.ndarray]]:
    """Order documents so that every ball is a range, and give the borders of each
    level's balls. Each ball is halved between two documents that lie far apart."""
    squares = np.add.reduceat(docs.values**2, docs.first[:-1])
    borders = [np.array([0, len(docs.ids)])]

    def away(seen: np.ndarray) -> np.ndarray:
        """Squared distance of every document from the one ``seen`` in its ball, less the latter's square."""
        pivots = docs.take(seen)
        dense = np.zeros((len(seen), size))
        dense[pivots.owner(), pivots.terms] = pivots.values
        return squares - 2 * np.add.reduceat(docs.values * dense[ball[docs.owner()], docs.terms], docs.first[:-1])

    while np.diff(borders[-1]).max() > LEAF:
        edges = borders[-1]
        ball = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        one = np.lexsort((away(edges[:-1]), ball))[edges[1:] - 1]
        from_one = away(one)
        order = np.lexsort((from_one - away(np.lexsort((from_one, ball))[edges[1:] - 1]), ball))
        docs, squares = docs.take(order), squares[order]
        borders.append(np.sort(np.r_[edges, (edges[:-1] + edges[1:]) // 2]))
    return docs, borders


def grow_balls(docs: Documents, group: np.ndarray) -> tuple[Documents, Balls]:
    """The ball tree of documents that each hold a term. ``group`` deals the terms to groups."""
    docs, borders = _halve(docs, len(group))
    first, last = (np.concatenate(x) for x in zip(*[(b[:-1], b[1:]) for b in borders]))
    owner, groups = docs.owner(), group.max() + 1
    terms = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[terms], np.arange(groups))
    centres, radii = [], []
    for edges in borders:
        ball = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        centre = np.bincount(ball[owner] * len(group) + docs.terms, docs.values, (len(edges) - 1) * len(group)).reshape(-1, len(group)) / np.diff(edges)[:, None]
        by_group = np.add.reduceat(centre[:, terms] ** 2, starts, axis=1)
        # |x - c|^2 = |c|^2 + x^2 - 2xc over the terms of x
        change = np.bincount(owner * groups + group[docs.terms], docs.values * (docs.values - 2 * centre[ball[owner], docs.terms]), len(docs.ids) * groups)
        size = np.bincount(owner * groups + group[docs.terms], docs.values**2, len(docs.ids) * groups)
        away = by_group[ball] + change.reshape(-1, groups) + 1e-12 * (by_group[ball] + size.reshape(-1, groups))
        radii.append(np.sqrt(np.maximum(np.maximum.reduceat(away, edges[:-1]), 0)))
        centres.append(centre)
    return docs, Balls(first, last, np.concatenate(centres), np.concatenate(radii))


class Best:
    """The k best documents of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.doc, doc]
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.least[query[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.query, self.score, self.doc = query[rank < self.k], score[kept], doc[kept]


def search(docs: Documents, balls: Balls, queries: Queries, best: Best) -> int:
    """Add a tree's documents to the ``best``; return how many scores that took."""

    def bound(ball: int, asking: np.ndarray) -> tuple[np.ndarray, float]:
        """Queries that may find a better document here, and by how much at most."""
        most = (balls.centre[ball] @ queries.weights[:, asking] + balls.radius[ball] @ queries.norms[:, asking]) * (1 + 1e-9) + 1
        over = most - best.least[asking]
        return asking[over >= 0], over.max(initial=-1)

    scores = 0
    asking, over = bound(0, np.arange(len(queries.ids)))
    heap = [(-over, 0, asking)]
    while heap and -heap[0][0] >= 0:
        _, ball, asking = heapq.heappop(heap)
        if 2 * ball + 1 < len(balls.first):
            for below in (2 * ball + 1, 2 * ball + 2):
                found, over = bound(below, asking)
                if len(found) and balls.last[below] > balls.first[below]:
                    heapq.heappush(heap, (-over, below, found))
            continue
        asking, _ = bound(ball, asking)
        if not len(asking):
            continue
        own = docs.take(np.arange(balls.first[ball], balls.last[ball]))
        terms, place = np.unique(own.terms, return_inverse=True)
        weights = queries.weights[np.ix_(terms, asking)]
        exact = np.float64 if weights.sum(0).max() * own.values.max() < EXACT else np.int64
        dense = np.zeros((len(own.ids), len(terms)), exact)
        dense[own.owner(), place] = own.values
        found = (dense @ weights.astype(exact)).astype(np.int64)
        scores += found.size
        doc, query = np.nonzero(found >= best.least[asking])
        if len(doc):
            best.add(asking[query], found[doc, query], own.ids[doc])
    return scores


def _search(sent, documents: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = Best(len(queries.ids), k)
        step = max(1, min(BLOCK, ELEMENTS // len(queries.group)))
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            ids, n, terms, counts = batch.columns
            size = terms.value_lengths().to_numpy()
            margin = np.repeat(50 + 50 * n.to_numpy() * documents // length, size)
            counts = counts.flatten().to_numpy().astype(np.int64)
            values = 1_000_000_000 * counts // (1000 * counts + 20 * margin)
            docs = Documents(ids.to_numpy(), np.r_[0, size.cumsum()], terms.flatten().to_numpy(), values.astype(np.float64))
            search(*grow_balls(docs, queries.group), queries, best)
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[best.query]), pa.array(best.doc), pa.array(best.score)], names=["item_id", "doc_id", "score"])

    return run


def _queries(asked: pa.Table, vocabulary: np.ndarray, weight: np.ndarray) -> Queries:
    ids, item = np.unique(asked["item"].to_numpy(), return_inverse=True)
    term = np.searchsorted(vocabulary, asked["term"].to_numpy())
    weights = np.zeros((len(vocabulary), len(ids)))
    weights[term, item] = weight[term]
    # A term goes with those that first occur in the same query, so mostly words of one language.
    group = (weights > 0).argmax(1)
    norms = np.zeros((len(ids), len(ids)))
    np.add.at(norms, group, weights**2)
    return Queries(ids, weights, np.unique(group, return_inverse=True)[1], np.sqrt(norms[np.unique(group)]))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for the text of every item.

    Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII, with only A-Z lower-cased. With N documents that hold a term, L terms in
    all, n of them in a document, and df documents with a term, a term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document scores for each distinct
    term of the item that weight times ``10**9 * tf div (1000 * tf + 20 * m)``, tf
    being its occurrences there and m ``50 + 50 * n * N div L``.

    Null and empty texts hold no term. Rows without an id take no part; rows that
    repeat a ``doc_id`` are documents of their own, those that repeat an
    ``item_id`` one query with the terms of all. Scores of 0 are left out, so an
    item may get fewer than ``k`` documents, or none.

    Returns ``item_id``, ``rank`` (from 1; equal scores by ``doc_id``), ``doc_id``
    and ``score``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    asked = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), text_col).mapInArrow(_query_terms, "item long, term long").distinct().checkpoint()
    size = asked.agg(F.count_distinct("item").alias("items"), F.count_distinct("term").alias("terms")).first()
    turns = math.ceil(max(math.sqrt(8 * size["items"] * size["terms"] / QUERY_BYTES), size["items"] / QUERIES))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), text_col)
    for turn in range(turns):
        block = asked.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).toArrow()
        if block.num_rows:
            out = out.unionByName(_rank(texts, block, k))
    return out


def _rank(texts: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = np.unique(asked["term"].to_numpy())
    counted = texts.mapInArrow(_term_counts(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>").checkpoint()
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row for each term of the items
    holding[found["term"].to_numpy()] = found["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    sent = spark.sparkContext.broadcast(_queries(asked, vocabulary, weight))
    best = counted.where(F.size("terms") > 0).mapInArrow(_search(sent, documents, length or 1, k), "item_id long, doc_id long, score long")
    # First within slices, so that no task ranks what all tasks found for an item.
    for keys in (["item_id", F.pmod("doc_id", F.lit(64))], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

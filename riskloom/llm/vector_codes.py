"""Compress vectors to short codes: one byte for each part of a vector.

Every part position has a codebook, fitted by k-means over all vectors. Instead
of comparing every part with every entry in every round, each task arranges its
vectors once in metric trees, one per part position, and stores them. Their balls
cache the sum and number of their points. A round sends the codebooks down the
trees with a list of entries that may still be nearest; a ball inherits its
parent's list and drops the entries that another one beats everywhere in it. A
ball with one entry left is counted whole, without touching its points.

Trees grow middle-out: about sqrt(n) anchors take the points nearest to them, the
anchors' balls are merged upwards in pairs, smallest common ball first, and large
ones are divided the same way.

All sums and all distances that decide are whole numbers, so the result doesn't
depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
import io
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from riskloom.session import shared_dir

#: Vectors whose trees share a row; their places fit 16 bits.
BLOCK = 8192
#: Balls of no more points are not divided.
LEAF = 256
#: Squared distances of larger components could leave 64 bits.
LARGEST = 2**28
#: Rounding of doubles never exceeds this share of the distances compared.
SLACK = 1e-9


class Tree(NamedTuple):
    """Balls, children before parents. A ball's points are those from ``first``
    up to ``last`` in ``order``; ``left`` is negative where it isn't divided."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    total: np.ndarray
    radius: np.ndarray


def _squares(points: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Squared distances. Adding up a few whole columns beats summing many short rows."""
    return sum((points[..., i] - places[..., i]) ** 2 for i in range(points.shape[-1]))


def _away(points: np.ndarray, place: np.ndarray) -> np.ndarray:
    return np.sqrt(_squares(points, place))


def _anchor_groups(points: np.ndarray) -> list[np.ndarray]:
    """Places of the points of about sqrt(n) anchors. Each new anchor is the point
    farthest from its own; it can only take points that lie farther from their
    anchor than half the way between the two anchors."""
    anchors, owner, far = points[:1], np.zeros(len(points), np.int64), _away(points, points[0])
    while len(anchors) ** 2 < len(points):
        new = points[far.argmax()]
        if not far.max():
            break
        near = np.flatnonzero(far > _away(anchors, new)[owner] / 2 * (1 - SLACK))
        away = _away(points[near], new)
        taken = away < far[near]
        owner[near[taken]], far[near[taken]] = len(anchors), away[taken]
        anchors = np.vstack([anchors, new])
    order = np.argsort(owner, kind="stable")
    return [g for g in np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors)))) if len(g)]


def grow_tree(points: np.ndarray) -> Tree:
    """The metric tree of whole-numbered ``points``."""
    real = points.astype(np.float64)
    balls = []  # left, right, size, total, centre, radius
    leaves = []  # places of the points of undivided balls

    def leaf(at: np.ndarray) -> int:
        total = points[at].sum(0)
        centre = total / len(at)
        balls.append((-len(leaves) - 1, -1, len(at), total, centre, _away(real[at], centre).max()))
        leaves.append(at)
        return len(balls) - 1

    def join(a: int, b: int) -> int:
        size, total = balls[a][2] + balls[b][2], balls[a][3] + balls[b][3]
        centre = total / size
        balls.append((a, b, size, total, centre, max(_away(balls[i][4], centre) + balls[i][5] for i in (a, b))))
        return len(balls) - 1

    def grow(at: np.ndarray) -> int:
        groups = _anchor_groups(real[at]) if len(at) > LEAF else []
        if len(groups) < 2:
            return leaf(at)
        ids = [grow(at[g]) for g in groups]
        centres, radii = np.array([balls[i][4] for i in ids]), np.array([balls[i][5] for i in ids])
        width = _away(centres[:, None], centres) + radii + radii[:, None]
        np.fill_diagonal(width, np.inf)
        for _ in ids[1:]:
            a, b = divmod(int(width.argmin()), len(ids))
            ids[a] = join(ids[a], ids[b])
            centres[a], radii[a] = balls[ids[a]][4:]
            width[b] = width[:, b] = np.inf
            common = _away(centres, centres[a]) + radii + radii[a]
            common[np.isinf(width[a])] = np.inf
            width[a] = width[:, a] = common
        return ids[a]

    grow(np.arange(len(points)))
    left, right, sizes, total, _, radius = zip(*balls)
    sizes, first, order = np.array(sizes), np.zeros(len(balls), np.int64), np.zeros(len(points), np.uint16)
    for i in reversed(range(len(balls))):  # parents first: the left child begins where its parent does
        if left[i] >= 0:
            first[left[i]], first[right[i]] = first[i], first[i] + sizes[left[i]]
        else:
            order[first[i] : first[i] + sizes[i]] = leaves[-left[i] - 1]
    return Tree(order, first, first + sizes, np.array(left), np.array(right), np.array(total), np.array(radius))


def nearest_entries(tree: Tree, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which entry is nearest, ties to the lower index: balls that lie wholly with
    one entry, their entries, the places of all other points, and their entries."""
    real = book.astype(np.float64)
    apart = _away(real[:, None], real)
    open_ = np.zeros(len(book), bool)
    open_[np.unique(book, axis=0, return_index=True)[1]] = True  # an equal, later entry never wins
    balls, lists = np.array([len(tree.first) - 1]), open_[None]
    owned, owners, rest, entries = [], [], [], []
    while len(balls):
        centre = tree.total[balls] / (tree.last - tree.first)[balls, None]
        away = np.where(lists, _squares(centre[:, None], real), np.inf)
        best = away.argmin(1)
        least = away[np.arange(len(balls)), best][:, None]
        # Both squared distances differ by twice the entries' gap times the way to the plane between them.
        reach = 2 * apart[best] * tree.radius[balls, None]
        lists = lists & (away - least <= reach + SLACK * (np.where(lists, away, 0) + reach + 1))
        whole = lists.sum(1) == 1
        owned.append(balls[whole])
        owners.append(best[whole])
        leaf = ~whole & (tree.left[balls] < 0)
        if leaf.any():
            sizes = (tree.last - tree.first)[balls[leaf]]
            start = np.repeat(tree.first[balls[leaf]] - sizes.cumsum() + sizes, sizes)
            at = tree.order[start + np.arange(sizes.sum())]
            # Each ball's entries in ascending order, then fillers.
            held = lists[leaf]
            listed = np.argsort(~held, axis=1, kind="stable")[:, : held.sum(1).max()]
            filler = np.repeat(~np.take_along_axis(held, listed, 1), sizes, 0)
            listed = np.repeat(listed, sizes, 0)
            exact = _squares(points[at][:, None], book[listed])
            exact[filler] = np.iinfo(np.int64).max
            rest.append(at)
            entries.append(listed[np.arange(len(at)), exact.argmin(1)])
        further = ~whole & ~leaf
        balls, lists = np.concatenate([tree.left[balls[further]], tree.right[balls[further]]]), np.tile(lists[further], (2, 1))
    none = [np.zeros(0, np.int64)]
    return tuple(np.concatenate(x or none) for x in (owned, owners, rest, entries))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition in tables of at most BLOCK rows, full but for the last."""
    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, BLOCK - size)
            batch = batch.slice(part.num_rows)
            held.append(part)
            size += part.num_rows
            if size == BLOCK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    out = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale).reshape(-1, width)
    if np.abs(out).max(initial=0) > LARGEST:
        raise ValueError(f"a component times {scale} exceeds {LARGEST}")
    return out.astype(np.int64)


def _plant(width: int, parts: int, scale: int):
    """Per block of rows: the kept columns, and the vectors with their trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            points = _whole_numbers(table.column(-1).combine_chunks(), width, scale)
            trees = [grow_tree(p) for p in np.split(points, parts, 1)]
            rows = io.BytesIO()
            with pa.ipc.new_stream(rows, table.schema.remove(len(table.schema) - 1)) as out:
                out.write_table(table.drop_columns(table.column_names[-1:]))
            yield pa.RecordBatch.from_arrays([pa.array([rows.getvalue()]), pa.array([pickle.dumps((points.astype(np.int32), [tuple(t) for t in trees]))])], names=["rows", "trees"])

    return run


def _planted(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[bytes, list[np.ndarray], list[Tree]]]:
    for batch in batches:
        for rows, trees in zip(*batch.columns):
            points, trees = pickle.loads(trees.as_py())
            yield rows.as_py(), np.split(points.astype(np.int64), parts, 1), [Tree(*t) for t in trees]


def _totals(books: np.ndarray):
    """Number and sum of the parts nearest to each entry, for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, points, trees in _planted(batches, len(books)):
            for k, (own, tree, book) in enumerate(zip(points, trees, books)):
                owned, owners, rest, entries = nearest_entries(tree, own, book)
                np.add.at(total[k], owners, tree.total[owned])
                np.add.at(n[k], owners, (tree.last - tree.first)[owned])
                np.add.at(total[k], entries, own[rest])
                np.add.at(n[k], entries, 1)
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(n[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"]
        )

    return run


def _codes(books: np.ndarray):
    """The kept columns of every row with its code and error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points, trees in _planted(batches, len(books)):
            code, error = np.zeros((len(points[0]), len(books)), np.uint8), np.zeros(len(points[0]), np.int64)
            for k, (own, tree, book) in enumerate(zip(points, trees, books)):
                owned, owners, rest, entries = nearest_entries(tree, own, book)
                for first, last, entry in zip(tree.first[owned], tree.last[owned], owners):
                    code[tree.order[first:last], k] = entry
                code[rest, k] = entries
                error += ((own - book[code[:, k]]) ** 2).sum(1)
            text, step = code.tobytes().hex(), 2 * len(books)
            table = pa.ipc.open_stream(rows).read_all()
            table = table.append_column("code", pa.array([text[i : i + step] for i in range(0, len(text), step)])).append_column("error", pa.array(error))
            yield from table.to_batches()

    return run


def compress(
    vectors: DataFrame, keep: list[str], id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks behind them.

    Components become whole numbers, ``floor(scale * x)``, and vectors are cut into
    ``parts`` equal parts. A codebook starts as the parts of the ``entries`` smallest
    ids. In each round every part goes to the nearest entry (ties to the lower one),
    which becomes the mean of its parts, rounded down; an entry without parts stays.

    Vectors that are null, empty, hold a null or non-finite component or have
    another length than the most common one are left out. Rows that repeat an id
    count and return each for itself; rows with a null id too, but they start no entry.

    Returns the columns ``keep`` with ``code`` (two hexadecimal digits a part) and
    ``error`` (the squared distance to the entries, summed), and the codebooks as
    whole numbers by part, entry and place.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    spark = vectors.sparkSession
    shared_dir(spark)
    x = F.col(vector_col)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clean = vectors.where(x.isNotNull() & (F.size(x) > 0) & usable)
    kept = clean.select(*keep).schema
    schema = StructType([*kept.fields]).add("code", StringType()).add("error", LongType())
    width = clean.groupBy(F.size(x).alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    width = width["width"]
    if width % parts:
        raise ValueError(f"{width} components can't be cut into {parts} equal parts")
    clean = clean.where(F.size(x) == width)
    start = clean.where(F.col(id_col).isNotNull()).select(id_col, x).orderBy(id_col, x).limit(entries).toArrow().column(1).combine_chunks()
    books = np.stack(np.split(_whole_numbers(start, width, scale), parts, 1))
    planted = clean.select(*keep, x).mapInArrow(_plant(width, parts, scale), "rows binary, trees binary").checkpoint()
    for _ in range(rounds):
        sums = planted.mapInArrow(_totals(books), "part long, entry long, n long, total array<long>").groupBy("part", "entry")
        found = sums.agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width // parts)]).toArrow()
        part, entry, n, *total = (c.to_numpy() for c in found.columns)
        books = books.copy()
        books[part, entry] = np.stack(total, 1) // n[:, None]
    return planted.mapInArrow(_codes(books), schema), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings in 16 parts of 64 entries, with the total error of
    each label and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"), ["vec_id", "label"])
    codes = codes.checkpoint()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Compress vectors to one code per part by k-means codebooks, over metric trees.

Vectors are cut into equal parts, and each part position gets a codebook of at
most 16 entries, moved by Lloyd's rounds.  All arithmetic is on integers, so
the result depends neither on the order of rows nor on their partitions.

Rows are stored in blocks of bounded size with one metric tree per part, built
once.  A tree is made middle-out: anchors each take the points nearest to them,
are joined pairwise to larger balls, and split further by anchors of their own.
A ball knows the sum and count of its points.  In each round it inherits the
entries that can still be nearest to any of its points and drops those that its
radius rules out.  When one entry is left it owns the ball, which then adds its
cached sum; points are only looked at in balls that stay contested.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ship_package, written

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Scaled components beyond this size count as this size, so that all sums stay exact.
LIMIT = 1 << 27
#: Rows per block, and points up to which a ball is not split.
BLOCK, LEAF = 4096, 48

_NEVER = np.iinfo(np.int64).max


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    return np.stack([((points - e) ** 2).sum(axis=1) for e in entries], axis=1)


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """For each point the number of its nearest anchor; a new anchor is the point farthest from its own."""
    owner, near = np.zeros(len(points), np.int64), ((points - points[0]) ** 2).sum(axis=1)
    for anchor in range(1, count):
        far = int(near.argmax())
        if near[far] == 0:
            break
        own = ((points - points[far]) ** 2).sum(axis=1)
        closer = own < near
        owner[closer], near[closer] = anchor, own[closer]
    return owner


class MetricTree:
    """Balls over points that are reordered so that each ball is one run of them.

    Row ``b`` of ``balls`` holds: first and last point, left and right child (0
    for none), squared radius, then centre and sum of the points.  Ball 0 is
    the whole tree.
    """

    def __init__(self, order: np.ndarray, points: np.ndarray, balls: np.ndarray):
        self.order, self.points, self.balls = order, points, balls

    @classmethod
    def build(cls, points: np.ndarray) -> MetricTree:
        order, balls = [], []

        def ball(shape) -> int:
            """Lay out a ball, given as its points or as a pair of balls, and return its row."""
            row, first = len(balls), len(order)
            balls.append(None)
            children = (0, 0)
            if isinstance(shape, tuple):
                children = ball(shape[0]), ball(shape[1])
            else:
                order.extend(shape.tolist())
            own = points[order[first:]]
            total = own.sum(axis=0)
            centre = total // len(own)
            balls[row] = [first, len(order), *children, int(((own - centre) ** 2).sum(axis=1).max()), *centre, *total]
            return row

        ball(cls._middle_out(points, np.arange(len(points))))
        return cls(np.array(order), points[order], np.array(balls))

    @classmethod
    def _middle_out(cls, points: np.ndarray, rows: np.ndarray):
        """Split rows among anchors, split these further, and join the closest balls until one is left."""
        if len(rows) <= LEAF:
            return rows
        owner = _anchors(points[rows], int(len(rows) ** 0.5))
        shapes = [rows[owner == a] for a in np.unique(owner)]
        if len(shapes) == 1:
            return rows
        centres = np.array([points[s].mean(axis=0) for s in shapes])
        radius = np.array([np.sqrt(((points[s] - c) ** 2).sum(axis=1).max()) for s, c in zip(shapes, centres, strict=True)])
        counts = np.array([len(s) for s in shapes], float)
        shapes = [cls._middle_out(points, s) for s in shapes]
        # The radius that a joint ball would need at most, for every pair.
        joint = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radius[:, None] + radius
        np.fill_diagonal(joint, np.inf)
        for _ in range(len(shapes) - 1):
            a, b = divmod(int(joint.argmin()), len(shapes))
            shapes[a], shapes[b] = (shapes[a], shapes[b]), None
            centres[a] = (centres[a] * counts[a] + centres[b] * counts[b]) / (counts[a] + counts[b])
            counts[a], radius[a] = counts[a] + counts[b], joint[a, b] / 2
            joint[b], joint[:, b] = np.inf, np.inf
            alive = np.isfinite(joint[a])
            joint[a, alive] = joint[alive, a] = np.sqrt(((centres[alive] - centres[a]) ** 2).sum(axis=1)) + radius[alive] + radius[a]
        return next(s for s in shapes if s is not None)

    def owners(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """Balls with the one entry that owns each, then contested points (by place) with their nearest entry.

        Yields ``balls, entries, None`` and ``None, entries, places``.  Ties go to the lower entry.
        """
        width = self.points.shape[1]
        apart = np.sqrt(_squares(entries, entries).astype(float))
        rows, open_ = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
        while len(rows):
            at = self.balls[rows]
            far = np.where(open_, _squares(at[:, 5:5 + width], entries), _NEVER)
            best = far.argmin(axis=1)
            more = far - far[np.arange(len(rows)), best][:, None]
            # Seen from any point of the ball, an entry gains at most twice the radius times its distance from the best one.
            gain = 2 * np.sqrt(at[:, 4].astype(float))[:, None] * apart[best] * (1 + 1e-9)
            open_ &= (more <= 0) | (more <= gain)
            owned = open_.sum(axis=1) == 1
            yield rows[owned], best[owned], None
            contested = ~owned & (at[:, 2] == 0)
            if contested.any():
                first, size = at[contested, 0], at[contested, 1] - at[contested, 0]
                places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                allowed = np.repeat(open_[contested], size, axis=0)
                yield None, np.where(allowed, _squares(self.points[places], entries), _NEVER).argmin(axis=1), places
            deeper = ~owned & ~contested
            rows, open_ = at[deeper, 2:4].ravel(), np.repeat(open_[deeper], 2, axis=0)

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Per entry the sum of its points and, in the last column, their number."""
        width = self.points.shape[1]
        out = np.zeros((len(entries), width + 1), np.int64)
        for balls, own, places in self.owners(entries):
            values = self.points[places] if balls is None else self.balls[balls, 5 + width:]
            counts = np.ones(len(own), np.int64) if balls is None else self.balls[balls, 1] - self.balls[balls, 0]
            np.add.at(out, own, np.column_stack([values, counts]))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point, in the order given at first, its nearest entry and the squared distance to it."""
        own = np.zeros(len(self.points), np.int64)
        for balls, entry, places in self.owners(entries):
            if balls is None:
                own[places] = entry
            else:
                for (first, last), e in zip(self.balls[balls, :2].tolist(), entry.tolist(), strict=True):
                    own[first:last] = e
        found = np.empty((2, len(own)), np.int64)
        found[:, self.order] = own, ((self.points - entries[own]) ** 2).sum(axis=1)
        return found[0], found[1]


_TREES = "ids binary, missing binary, labels array<string>, orders array<binary>, points array<binary>, balls array<binary>"


def _planter(parts: int, width: int):
    """Blocks of rows with one metric tree per part."""
    def block(ids: pa.Array, labels: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        trees = [MetricTree.build(np.ascontiguousarray(vectors[:, p * width:(p + 1) * width])) for p in range(parts)]
        cells = [np.asarray(ids.fill_null(0), "<i8").tobytes(), np.asarray(ids.is_null(), bool).tobytes(), labels.to_pylist(),
                 [t.order.astype("<i4").tobytes() for t in trees], [t.points.astype("<i4").tobytes() for t in trees],
                 [t.balls.astype("<i8").tobytes() for t in trees]]
        kinds = [pa.binary(), pa.binary(), pa.list_(pa.string()), *[pa.list_(pa.binary())] * 3]
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(cells, kinds, strict=True)],
                                          ["ids", "missing", "labels", "orders", "points", "balls"])

    def plant(batches) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rest.append(batch)
            while sum(b.num_rows for b in rest) >= BLOCK:
                table = pa.Table.from_batches(rest).combine_chunks()
                yield block(*_columns(table.slice(0, BLOCK), parts * width))
                rest = table.slice(BLOCK).to_batches()
        if sum(b.num_rows for b in rest):
            yield block(*_columns(pa.Table.from_batches(rest), parts * width))
    return plant


def _columns(table: pa.Table, size: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
    ids, labels, vectors = (table.column(c).combine_chunks() for c in range(3))
    return ids, labels, np.asarray(vectors.flatten()).reshape(-1, size)


def _read_trees(batch: pa.RecordBatch, row: int, width: int) -> Iterator[MetricTree]:
    for order, points, balls in zip(*(batch.column(c)[row] for c in ("orders", "points", "balls")), strict=True):
        yield MetricTree(np.frombuffer(order.as_buffer(), "<i4"), np.frombuffer(points.as_buffer(), "<i4").reshape(-1, width).astype(np.int64),
                         np.frombuffer(balls.as_buffer(), "<i8").reshape(-1, 5 + 2 * width))


def _summer(books: np.ndarray):
    """The sums and counts of all entries over the blocks of one task."""
    def add(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, tree in enumerate(_read_trees(batch, row, books.shape[2])):
                    total[part] += tree.totals(books[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])
    return add


def _coder(books: np.ndarray):
    def code(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, errors = zip(*(t.codes(b) for t, b in zip(_read_trees(batch, row, books.shape[2]), books, strict=True)), strict=True)
                raw = np.column_stack(own).astype(np.uint8)
                ids, missing = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in (("ids", "<i8"), ("missing", bool)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=missing), batch.column("labels")[row].values, pa.array([r.tobytes() for r in raw], pa.binary()), pa.array(sum(errors))],
                    ["vec_id", "label", "code", "error"])
    return code


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 in hex of all entries' integers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position).

    Codebooks start as the parts of the ``entries`` vectors with the smallest
    ids.  Vectors that are null, hold a null or a value that is not finite, or
    differ in length from the first of those, are left out.  Further columns
    are ignored; an empty table gives an empty result.

    One row per vector: ``vec_id, label, code`` (a byte per part)``, error``
    (squared distance to the vector that the code stands for, in scaled units).
    Rows that repeat an id are coded each on its own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform(vector_col, lambda x: F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), F.floor(x.cast("double") * SCALE).cast("double"))).cast("long"))
    sound = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(sound).select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), scaled.alias("vector"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    size = len(first[0].vector) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    books = np.array([r.vector for r in first if len(r.vector) == size], np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)

    trees = written(rows.where(F.size("vector") == size).mapInArrow(_planter(parts, size // parts), _TREES), "vector-trees")
    for _ in range(rounds if first else 0):
        cells = trees.mapInArrow(_summer(books), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
        total = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for cell in cells:
            total[cell.cell] = cell.total
        total = total.reshape(*books.shape[:2], -1)
        books = np.where(total[..., -1:] > 0, total[..., :-1] // np.maximum(total[..., -1:], 1), books)
    return trees.mapInArrow(_coder(books), "vec_id long, label string, code binary, error long"), books

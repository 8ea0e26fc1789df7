"""Short codes for vectors: product quantization learned by ball k-means.

Vectors are cut into equal parts, and each part is replaced by the index of the nearest entry
of its position's codebook. The codebooks are learned by k-means over all vectors, in integers,
so that results do not depend on how rows are dealt to tasks.

After the first round every part knows its entry, and the parts of one entry form a ball. Only
entries nearer to the ball's centre than twice its radius can take parts from it. A part that is
nearer to the centre than half the way to the closest of these stays without further work; any
other part lies in a ring that only the entries up to some distance reach, and is compared
with those alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from gapatlas.llm.joins import look_up
from gapatlas.llm.text import column, table
from gapatlas.session import python_tasks_ready
from gapatlas.storage import RewrittenTable, stage_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are counted in steps of one by so many.
STEPS = 1024
#: Rings are compared with the nearest 4, 16, 64 ... entries, whichever first holds all that reach them.
RING_GROWTH = 4
BLOCK_ROWS = 16_384


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to integer entries, one row for each point."""
    peak = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    exact = np.float64 if 4 * peak * peak * points.shape[1] < 2 ** 53 else np.int64
    a, b = points.astype(exact), entries.astype(exact)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class Balls:
    """The entries of one codebook, each with the others by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        between = squared_distances(entries, entries)
        self._nearest = np.argsort(between, axis=1, kind="stable")
        self._far = np.take_along_axis(between, self._nearest, axis=1)

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry, ties to the smaller index, and squared distance of points without one so far."""
        far = squared_distances(points, self.entries)
        own = far.argmin(axis=1)
        return own, far[np.arange(len(points)), own]

    def reassign(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for points that know the entry they were assigned to before the entries moved.

        If an entry is more than twice as far from a point's own entry as the point is, it is
        farther from the point as well.
        """
        off = points - self.entries[own]
        far = (off * off).sum(axis=1)
        own, reach = own.copy(), 4 * far
        if len(self.entries) == 1:
            return own, far
        radius = np.zeros(len(self.entries), np.int64)
        np.maximum.at(radius, own, far)
        moving = np.flatnonzero(reach >= self._far[own, 1])  # all others lie in the stable core of their ball
        moving = moving[np.argsort(own[moving], kind="stable")]
        balls, starts = np.unique(own[moving], return_index=True)
        ends = np.append(starts, len(moving))[1:]
        for ball, start, end in zip(balls.tolist(), starts, ends, strict=True):
            rows = moving[start:end]
            neighbours = np.searchsorted(self._far[ball], 4 * radius[ball], side="right")
            inside = np.searchsorted(self._far[ball, :neighbours], reach[rows], side="right")
            width, done = RING_GROWTH, 0
            while done < neighbours:
                ring = rows[(inside > done) & (inside <= width)]
                if len(ring):
                    candidates = np.sort(self._nearest[ball, :min(width, neighbours)])
                    found = squared_distances(points[ring], self.entries[candidates])
                    best = found.argmin(axis=1)
                    own[ring], far[ring] = candidates[best], found[np.arange(len(ring)), best]
                done, width = width, width * RING_GROWTH
        return own, far


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches' rows in tables of a size that suits work on whole arrays."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks]
    return np.concatenate([np.empty(0, np.int64), *values]).astype(np.int64).reshape(-1, width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def _assigned(batches: Iterable[pa.RecordBatch], books: np.ndarray, first: bool) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.shape
    balls = [Balls(book) for book in books]
    for block in _blocks(batches):
        points = _matrix(block.column("components"), parts * width).reshape(-1, parts, width)
        codes = np.zeros((len(points), parts), np.int64) if first else _matrix(block.column("code"), parts)
        errors = np.zeros(len(points), np.int64)
        for p, ball in enumerate(balls):
            codes[:, p], far = ball.assign(points[:, p]) if first else ball.reassign(points[:, p], codes[:, p])
            errors += far
        columns = {"row": block.column("row"), "components": block.column("components"),
                   "code": _lists(codes, pa.int32()), "error": pa.array(errors)}
        yield from pa.table(columns).combine_chunks().to_batches()


def _part_sums(batches: Iterable[pa.RecordBatch], parts: int, entries: int, width: int) -> Iterator[pa.RecordBatch]:
    counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
    for block in _blocks(batches):
        points = _matrix(block.column("components"), parts * width).reshape(-1, width)
        at = (_matrix(block.column("code"), parts) + np.arange(parts) * entries).ravel()
        order = np.argsort(at, kind="stable")
        found, starts = np.unique(at[order], return_index=True)
        sums[found] += np.add.reduceat(points[order], starts, axis=0)
        counts += np.bincount(at, minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), _lists(sums[used], pa.int64())],
                                     ["entry", "n", "sums"])


def _moved(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    parts, entries, width = books.shape
    sums = assigned.select("components", "code").mapInArrow(
        lambda b: _part_sums(b, parts, entries, width), "entry int, n bigint, sums array<bigint>")
    totals = sums.groupBy("entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    moved = books.reshape(-1, width).copy()
    for entry, n, total in totals.collect():
        moved[entry] = np.array(total, np.int64) // n
    return moved.reshape(books.shape)


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def compress_vectors(vectors: DataFrame, keep: list[str], parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """A code for each vector, and the codebooks: integers by part, entry and position within the part.

    The table has the columns ``keep`` of the input in a struct ``row``, ``code`` (an index for each
    part) and ``error`` (the squared distance of the vector to what its code stands for, in steps of
    1/1024). Codebooks start as the vectors with the smallest ids, equal ids by their components; with
    fewer vectors than entries they are shorter.

    Left out are vectors that are NULL or empty, hold NULL or non-finite components, or differ in width
    from the most frequent one. A width that the parts don't divide is filled up with zeros.
    Components too large for exact squares are held at the largest possible value (over 65,000 for
    64 components). Repeated rows each get a code. Without vectors both results are empty.
    """
    spark = vectors.sparkSession
    python_tasks_ready(spark)
    rows = vectors.select(F.struct(*[column(vectors, c).alias(c) for c in keep]).alias("row"),
                          column(vectors, vec_id).alias("vec_id"), column(vectors, embedding).alias("vector"))
    rows = rows.where((F.size("vector") > 0) & _usable(F.col("vector")))
    most = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    full = -(-(most.width if most else parts) // parts) * parts
    largest = isqrt(2 ** 58 // full)
    steps = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(float(largest))),
                                                               F.lit(-float(largest)))).cast("int"))
    if most:
        rows = rows.where(F.size("vector") == most.width)
        steps = F.concat(steps, F.array_repeat(F.lit(0), full - most.width))
    rows = rows.select("row", "vec_id", steps.alias("components"))
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    books = np.array([r.components for r in start], np.int64).reshape(len(start), parts, full // parts).swapaxes(0, 1)

    schema = rows.select("row", "components").schema.add("code", ArrayType(IntegerType())).add("error", LongType())
    if not start:
        return spark.createDataFrame([], schema).drop("components"), books
    state = RewrittenTable("vector-codes")
    assigned = state.write(rows.select("row", "components").mapInArrow(lambda b: _assigned(b, books, True), schema))
    for _ in range(rounds):
        books = _moved(assigned, books)
        assigned = state.write(assigned.mapInArrow(lambda b, now=books: _assigned(b, now, False), schema))
    return assigned.drop("components"), books


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code as hex digits, its error, and the error summed over its label.

    The codebooks' fingerprint tells which codes belong together.
    """
    codes, books = compress_vectors(table(spark, data_dir, "embeddings"), ["vec_id", "label"])
    rows = codes.select("row.vec_id", F.struct("row.label").alias("label"), "code", "error")
    by_label = stage_table(rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return look_up(rows, by_label, "label", "n").select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256"))

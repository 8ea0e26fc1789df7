"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a bounded sample turns each vector into a binary code. Codes are cut
into substrings of eight bits, and each substring has an index. Two codes that differ in at
most r bits differ in at most r // m bits in one of their m substrings, so looking up those
values in every index finds all codes within r. Their original vectors are then compared.

Vectors lie in blocks, each with its own indexes; queries visit every block in blocks of their
own, so a task holds one block of each.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapatlas.llm.text import column, table
from gapatlas.session import python_tasks_ready

NEIGHBOURS = 10
SUBSTRING_BITS = 8
#: The rotation and the search radius are learned from at most this many vectors.
SAMPLE_VECTORS = 8_000
#: Share of the sample's true neighbours that must lie within the radius.
RADIUS_COVERS = 0.99
VECTORS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 4_096
ROTATION_STEPS = 30


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(((vectors.astype(np.float64) - query.astype(np.float64)) ** 2).sum(axis=1))


class Codes:
    """Binary codes by iterative quantization: the rotation that brings vectors close to their signs."""

    def __init__(self, sample: np.ndarray, k: int = NEIGHBOURS, covers: float = RADIUS_COVERS) -> None:
        width = sample.shape[1]
        self.bits = -(-width // SUBSTRING_BITS) * SUBSTRING_BITS
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(self.bits, self.bits)))[0][:width]
        for _ in range(ROTATION_STEPS):
            u, _, v = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred, full_matrices=False)
            rotation = (u @ v).T
        self.rotation = rotation
        codes = self.encode(sample)
        far = [0]
        for i in range(0, len(sample), max(1, len(sample) // 400)):
            near = np.argsort(distances(sample, sample[i]), kind="stable")[:k + 1]
            far += self.hamming(codes[near], codes[i]).tolist()
        self.radius = int(np.quantile(far, covers))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes, the substrings, for each vector."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)

    @staticmethod
    def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
        return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def values_within(bits: int) -> np.ndarray:
    """All substrings with at most so many bits set: what to XOR a value with to probe around it."""
    return np.array([sum(1 << b for b in c) for n in range(min(bits, SUBSTRING_BITS) + 1)
                     for c in combinations(range(SUBSTRING_BITS), n)], np.int64)


class BlockIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes) -> None:
        self._ids, self._vectors, self._codes = ids, vectors, codes
        self._bytes = codes.encode(vectors)
        self._rows = np.argsort(self._bytes, axis=0, kind="stable")  # of each substring, by its value
        counts = np.apply_along_axis(np.bincount, 0, self._bytes, minlength=1 << SUBSTRING_BITS)
        self._starts = np.vstack([np.zeros(counts.shape[1], np.int64), counts.cumsum(axis=0)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in at most ``radius`` bits."""
        probes, found = values_within(radius // len(code)), np.zeros(len(self._ids), bool)
        for j, value in enumerate(code.astype(np.int64)):
            for v in value ^ probes:
                found[self._rows[self._starts[v, j]:self._starts[v + 1, j], j]] = True
        rows = np.flatnonzero(found)
        return rows[self._codes.hamming(self._bytes[rows], code) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, wider if there are fewer within the radius."""
        code, radius = self._codes.encode(query[None])[0], self._codes.radius
        while True:
            rows = self.within(code, radius)
            rows = rows[self._ids[rows] != query_id]
            if len(rows) >= k or radius >= self._codes.bits:
                break
            radius += len(code)
        far = distances(self._vectors[rows], query)
        order = np.lexsort((self._ids[rows], far))[:k]
        return self._ids[rows][order], far[order]


def _usable(vector: Column, width: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.size(vector) == width) & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank, vec_id and score (distance).

    ``is_query`` is a condition on the column ``vec_id``. Nearest come first, ties by the smaller
    id. Vectors take no part if they or their id are NULL, if they are zero, hold NULL or
    non-finite values, or differ in width from the most frequent one. Rows with equal ids count
    once. Other columns play no part.
    """
    spark = vectors.sparkSession
    rows = vectors.select(column(vectors, vec_id).cast("bigint").alias("vec_id"),
                          column(vectors, embedding).alias("embedding")).where("vec_id IS NOT NULL")
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    widths = rows.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("width")).count()
    most = widths.orderBy(F.desc("count"), "width").first()
    if most is None:
        return empty
    width, count = most
    rows = rows.where(_usable(F.col("embedding"), width))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return empty
    codes = Codes(_matrix(sample.column(0), width).astype(np.float64), k)

    blocks = -(-count // VECTORS_PER_BLOCK)
    queries = rows.where(is_query)
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, query: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.select("vec_id", "embedding", F.lit(query).alias("is_query"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own), every.alias(other)
                         ).select("vec_id", "embedding", "is_query", "block", "query_block")

    both = dealt(rows, "block", blocks, "query_block", query_blocks, False).unionAll(
        dealt(queries, "query_block", query_blocks, "block", blocks, True))

    def search(group: pa.Table) -> pa.Table:
        flags = group.column("is_query").to_numpy()
        ids, first = np.unique(group.column("vec_id").to_numpy()[~flags], return_index=True)
        points = _matrix(group.column("embedding"), width)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(ids):
            index = BlockIndex(ids, points[~flags][first], codes)
            query_ids, first = np.unique(group.column("vec_id").to_numpy()[flags], return_index=True)
            for q, at in zip(query_ids.tolist(), np.flatnonzero(flags)[first], strict=True):
                found, far = index.nearest(q, points[at], k)
                out.append((np.full(len(found), q), found, far))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    python_tasks_ready(spark)
    found = both.groupBy("block", "query_block").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, a standing sample of the space's structure."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

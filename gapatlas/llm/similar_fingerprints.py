"""Near-duplicate documents by similarity fingerprints, compared bit by bit for many at once.

A fingerprint has 64 bits, each decided by the majority of the text's shingle hashes, so texts
with mostly equal shingles differ in few bits. To find all pairs within a few bits, fingerprints
are cut into two stretches more than may differ: at least two stretches of such a pair are
equal. For each choice of two stretches, fingerprints that are equal there come to lie side by
side, and neighbours are compared in blocks.

A block stores its fingerprints as bit planes: plane i holds bit i of every fingerprint. One
operation on two words then compares one bit of 64 pairs, and differences are added up in
counters that are spread over planes as well. Words whose pairs all differ in too many bits are
abandoned, mostly after a third of the planes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas.llm.components import connected_components
from gapatlas.llm.joins import look_up
from gapatlas.llm.text import column, table
from gapatlas.session import python_tasks_ready
from gapatlas.storage import stage_table

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Fingerprints of several small groups are compared in one block of about this size.
BLOCK = 1024
QUERIES_AT_ONCE = 256
#: Larger groups are cut into parts, and each pair of parts is a piece of work of its own.
LARGEST_GROUP = 16_384
#: Planes between two looks at which words can be abandoned.
PLANES_AT_ONCE = 12
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: For each byte value, its eight bits from the lowest up.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if more than half the shingles' hashes have it set; 0 without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = memoryview(b" ".join(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = max(1, len(found) - shingle_words + 1)
    last = ends[min(shingle_words, len(found)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:runs].tolist(), last.tolist(), strict=True)),
                         "<u8", runs)
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    counts = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > runs, bitorder="little").tobytes(), "little")


def _fingerprint_rows(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "bits"])


def planes(values: np.ndarray) -> np.ndarray:
    """Bit i of all values in row i, 64 values in a word; the last word is filled up with zeros."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def pairs_within(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a left and a right value that differ in at most ``radius`` bits."""
    stored = planes(right)
    same = np.bitwise_and.reduce(np.concatenate([left, right])) | ~np.bitwise_or.reduce(np.concatenate([left, right]))
    order = [i for i in range(BITS) if not int(same) >> i & 1]  # planes in which nothing differs are left out
    word = np.tile(np.arange(stored.shape[1]), len(left))
    query = np.repeat(np.arange(len(left)), stored.shape[1])
    # The counters start so high that one difference too many carries out of the last of them.
    digits = (radius + 1).bit_length()
    start = (1 << digits) - 1 - radius
    counters = [np.full(len(word), _ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    over = np.zeros(len(word), np.uint64)
    for at in range(0, len(order), PLANES_AT_ONCE):
        for i in range(at, min(at + PLANES_AT_ONCE, len(order)), 2):
            pair = order[i:min(i + 2, at + PLANES_AT_ONCE, len(order))]
            a, *more = (stored[p][word] ^ np.where(left >> np.uint64(p) & np.uint64(1), _ALL, np.uint64(0))[query] for p in pair)
            b = more[0] if more else np.uint64(0)
            # A carry-save adder takes both planes and the lowest counter at once.
            half = counters[0] ^ a
            carry = (counters[0] & a) | (half & b)
            counters[0] = half ^ b
            for d in range(1, digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            over |= carry
        alive = over != _ALL
        if 2 * np.count_nonzero(alive) < len(alive):
            word, query, over = word[alive], query[alive], over[alive]
            counters = [c[alive] for c in counters]
        if not len(word):
            break
    near = np.flatnonzero(over != _ALL)
    cell, bit = np.nonzero(np.unpackbits((~over[near]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i, j = query[near][cell], word[near][cell] * 64 + bit
    inside = j < len(right)
    return i[inside], j[inside]


class Forest:
    """Places joined into trees; only joins of different trees are links worth telling."""

    def __init__(self, size: int) -> None:
        self._root = np.arange(size)

    def join(self, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int]]:
        while True:
            apart = self._root[i] != self._root[j]
            i, j = i[apart], j[apart]
            if not len(i):
                return
            trees = np.unique(self._root[j], return_index=True)[1]
            for a, b in zip(i[trees].tolist(), j[trees].tolist(), strict=True):
                first, second = self._root[a], self._root[b]
                if first != second:
                    self._root[self._root == second] = first
                    yield a, b


def links(values: np.ndarray, n_left: int | None, radius: int) -> pa.RecordBatch:
    """Links that connect whatever lies within the radius among all values, or between the first ``n_left`` and the others."""
    forest, found = Forest(len(values)), []
    for start in range(0, len(values) if n_left is None else n_left, QUERIES_AT_ONCE):
        left = values[start:min(start + QUERIES_AT_ONCE, n_left or len(values))]
        for at in range(start if n_left is None else n_left, len(values), 2 * BLOCK):
            i, j = pairs_within(left, values[at:at + 2 * BLOCK], radius)
            found += forest.join(i + start, j + at)
    a, b = values.view(np.int64)[np.array(found, np.int64).reshape(-1, 2)].T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _linked_rows(batches: Iterable[pa.RecordBatch], radius: int, largest_group: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows with equal ``key``; ``key`` and NULL for a run that is too long.

    Short runs are compared together, for whatever lies within the radius is a link.
    """
    held: list[np.ndarray] = []  # whole runs
    run: list[np.ndarray] = []  # the last run, which may go on
    run_key, run_rows, held_rows = None, 0, 0
    for batch in batches:
        keys, bits = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        cuts = np.flatnonzero(np.diff(keys)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
            if start == end:
                continue
            if keys[start] != run_key:
                if 1 < run_rows <= largest_group:
                    held += run
                    held_rows += run_rows
                if held_rows >= BLOCK:
                    yield links(np.unique(np.concatenate(held)), None, radius)
                    held, held_rows = [], 0
                run, run_rows, run_key = [], 0, keys[start]
            if run_rows <= largest_group < run_rows + end - start:
                run = []
                yield pa.RecordBatch.from_arrays([pa.array([run_key], pa.int64()), pa.array([None], pa.int64())], ["a", "b"])
            run_rows += end - start
            if run_rows <= largest_group:
                run.append(bits[start:end])
    if 1 < run_rows <= largest_group:
        held += run
    if held:
        yield links(np.unique(np.concatenate(held)), None, radius)


def _linked_parts(group: pa.Table, radius: int) -> pa.Table:
    """Links between two parts of a large group, or within one."""
    bits, second = (group.column(c).to_numpy() for c in ("bits", "second"))
    values = np.concatenate([bits[~second], bits[second]]).view(np.uint64)
    return pa.Table.from_batches([links(values, int((~second).sum()) if second.any() else None, radius)])


def stretches(radius: int) -> list[int]:
    """The bits of each choice of two of ``radius + 2`` stretches, as masks."""
    ends = [BITS * i // (radius + 2) for i in range(radius + 3)]
    parts = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:], strict=False)]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _keys(bits: Column, masks: list[int]) -> Column:
    """For each choice of stretches a number that fingerprints equal in them share.

    Different groups may share one by chance, which costs a comparison and changes no result.
    """
    return F.array(*[F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)])


def close_pairs(prints: DataFrame, radius: int = RADIUS, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Links ``a`` and ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has each value of ``bits`` once. A link is left out only where others connect its ends.
    """
    masks = stretches(radius)
    keyed = prints.select("bits", F.explode(_keys(F.col("bits"), masks)).alias("key")).select("key", "bits")
    found = stage_table(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda b: _linked_rows(b, radius, largest_group), "a bigint, b bigint"), "close-pairs")
    near, large = found.where("b IS NOT NULL"), found.where("b IS NULL").select(F.col("a").alias("key"))
    if large.isEmpty():
        return near
    members = stage_table(keyed.join(large, "key", "left_semi"), "large-groups")
    sizes = stage_table(members.groupBy("key").agg(F.count("*").alias("size")), "large-groups")
    sizes = sizes.withColumn("parts", F.ceil(F.col("size") * 2 / largest_group))
    members = look_up(members, sizes, "key", "size").withColumn("part", F.pmod(F.xxhash64("bits"), F.col("parts")))
    work = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "key", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        (F.col("part") > F.col("other")).alias("second"))
    across = work.groupBy("key", "low", "high").applyInArrow(lambda g: _linked_parts(g, radius), "a bigint, b bigint")
    return near.unionAll(across)


def similar_documents(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint) and ``component_id`` for each row of documents.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id``
    is the smallest id that links lead to. Words are what ASCII white space separates, with A to Z in
    lower case. A text with fewer words than a shingle is one shingle; texts that are NULL or have
    no words get fingerprint 0, which is linked like any other. Rows with a NULL id link others and
    get the component of their fingerprint, NULL if no linked document has an id. Repeated rows and
    equal ids each get their row. Ids are integers. Other columns play no part.
    """
    python_tasks_ready(docs.sparkSession)
    rows = docs.select(column(docs, doc_id).cast("bigint").alias("doc_id"), column(docs, text).cast("binary").alias("text"))
    rows = stage_table(rows.mapInArrow(lambda b: _fingerprint_rows(b, shingle_words), "doc_id bigint, bits bigint"), "fingerprints")
    prints = stage_table(rows.groupBy("bits").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n_rows")), "fingerprints")
    found = connected_components(close_pairs(prints.select("bits"), radius)).withColumnRenamed("node", "bits")
    placed = stage_table(prints.join(found, "bits", "left").withColumn("component", F.coalesce("component", "bits")), "components")
    heads = stage_table(placed.groupBy("component").agg(F.min("smallest").alias("component_id"), F.count("*").alias("n_prints")),
                        "components")
    placed = stage_table(look_up(placed, heads, "component", "n_prints").select("bits", "component_id", "n_rows"), "components")
    return look_up(rows, placed, "bits", "n_rows").select("doc_id", "bits", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints lie close together, with the fingerprint in hex digits."""
    return similar_documents(table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

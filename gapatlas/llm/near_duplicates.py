"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has one coordinate for each of a fixed number of bins. In each round every shingle
is hashed to a bin and a value, and a bin keeps the least value of the first round that
reaches it; bins still empty after as many rounds as there are bins get a round of their own.
So every coordinate fills, and two sketches agree in a share of coordinates that is close to
the similarity of the two sets. Documents that share a band of coordinates are compared on
their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapatlas.llm.components import connected_components
from gapatlas.llm.text import column, table
from gapatlas.session import python_tasks_ready
from gapatlas.storage import stage_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A pair of similarity 0.8 shares no band with a probability of (1 - 0.8 ** 6) ** 42, or 3 in a million.
BANDS, BAND_ROWS = 42, 6
BINS = BANDS * BAND_ROWS
#: A document is first compared with so many of the smallest documents in its bands.
FIRST_PAIRS = 2
#: A set's items fall into so many bits; each bit tells whether an odd number of them did.
PARITY_BITS = 1024
REMEMBERED_WORDS = 400_000
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


_ROUNDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_BAND_SALTS = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


class WordHashes(dict):
    """64-bit hash of each word, computed once while there is room to remember it."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = value
        return value


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none.

    Words are what ASCII white space separates, with A to Z in lower case.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    if len(values) < size:
        values = np.concatenate([values, np.zeros(size - len(values), np.uint64)])
    runs = values[:len(values) - size + 1]
    for i in range(1, size):
        runs = mix(runs) + values[i:len(values) - size + 1 + i]
    return np.unique(mix(runs))


def sketch(items: np.ndarray) -> np.ndarray:
    """The coordinates of a non-empty set; equal sets have equal ones."""
    least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    at, many = 0, -(-6 * BINS // len(items))  # about as many rounds as fill all bins
    while at < BINS and (least == np.iinfo(np.uint64).max).any():
        rounds = np.arange(at, min(at + many, BINS), dtype=np.uint64)
        hashed = mix(items[None, :] ^ _ROUNDS[at:at + len(rounds), None])
        value = (rounds[:, None] << np.uint64(48)) | (hashed >> np.uint64(16))
        np.minimum.at(least, (mix(hashed) % np.uint64(BINS)).astype(np.intp).ravel(), value.ravel())
        at += len(rounds)
    for b in np.flatnonzero(least == np.iinfo(np.uint64).max):
        least[b] = (np.uint64(BINS + b) << np.uint64(48)) | (mix(items ^ _ROUNDS[BINS + b]).min() >> np.uint64(16))
    return least


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    """One number for each band; it differs between bands with equal coordinates."""
    value = _BAND_SALTS
    for part in coordinates.reshape(BANDS, BAND_ROWS).T:
        value = mix(value ^ part) + part
    return value


def parity(items: np.ndarray) -> np.ndarray:
    """The parity bits of a set, packed into bytes; two sets differ in as many items as their bits do, or more."""
    return np.packbits(np.bincount((items % np.uint64(PARITY_BITS)).astype(np.intp), minlength=PARITY_BITS) & 1)


SKETCHES = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, short array<bigint>, "
            "parity array<bigint>")


def _sketch_rows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()

    def lists(rows: np.ndarray) -> pa.Array:
        ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel().view(np.int64)))

    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            sizes, sets = np.zeros(part.num_rows, np.int64), np.zeros((part.num_rows, 2), np.uint64)
            bands, short = np.zeros((part.num_rows, BANDS), np.uint64), np.zeros((part.num_rows, 256), np.uint8)
            odd = np.zeros((part.num_rows, PARITY_BITS // 8), np.uint8)
            for i, text in enumerate(part.column(1).to_pylist()):
                items = shingles(text, size, hashes)
                if len(items):
                    coordinates = sketch(items)
                    sizes[i], sets[i] = len(items), (items.sum(), mix(items + np.uint64(1)).sum())
                    bands[i] = band_hashes(coordinates)
                    short[i, :BINS] = mix(coordinates) & np.uint64(255)
                    odd[i] = parity(items)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), *[pa.array(c) for c in sets.view(np.int64).T], lists(bands),
                 lists(short.view(np.uint64)), lists(odd.view(np.uint64))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "short", "parity"])


def _set_rows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = [shingles(t, size, hashes).view(np.int64) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "items"])


def _different(a: Column, b: Column) -> Column:
    """Number of bytes in which two short sketches differ; each byte is folded into its lowest bit."""

    def in_eight(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for by in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, by))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    return F.aggregate(F.zip_with(a, b, in_eight), F.lit(0), lambda total, n: total + n)


def _alike(pairs: DataFrame, short: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` that need a full comparison."""
    for side in "ab":
        pairs = pairs.join(short.select(F.col("rep").alias(side), *_side(side)), side)
    return pairs.where(_may_link(percent)).select("a", "b")


def _side(side: str) -> list[Column]:
    """What ``_may_link`` needs of one document of a pair."""
    return [F.col("n_shingles").alias(f"n_{side}"), F.col("short").alias(f"short_{side}"), F.col("parity").alias(f"parity_{side}")]


def _may_link(percent: int) -> Column:
    """Sets of too different size or parity bits cannot be linked, and sets with too different sketches are not.

    Linked sets differ in at most (100 - percent) / (100 + percent) of their summed sizes.
    The coordinates that differ are five standard deviations above what linked sets show on
    average, or fewer: at a similarity of 0.8, 82 of 252.
    """
    apart = 1 - percent / 100
    most = BINS * apart + 5 * (BINS * apart * (1 - apart)) ** 0.5
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    odd = [F.bit_count(F.get("parity_a", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY_BITS // 64)]
    near = (100 + percent) * sum(odd[1:], odd[0]) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return sizes & near & (_different(F.col("short_a"), F.col("short_b")) <= int(most))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("items").alias(f"items_{side}")), side)
    common = F.size(F.array_intersect("items_a", "items_b"))
    return pairs.where(100 * common >= percent * (F.size("items_a") + F.size("items_b") - common)).select("a", "b")


def _components_in_bands(shared: DataFrame, found: DataFrame) -> DataFrame:
    """``band``, ``rep`` and ``component`` of the bands that documents of several components share."""
    placed = shared.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "band", "rep", F.coalesce("component", "rep").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("smallest"), F.max("component").alias("last"))
    return placed.join(mixed.where("smallest < last").drop("last"), "band")


def _best_pairs(mixed: DataFrame) -> DataFrame:
    """For each component, the pairs of a member and the head of a smaller component that share most bands."""
    order = Window.partitionBy("component").orderBy(F.desc("count"), "a", "b")
    pairs = mixed.where("component != smallest").groupBy("component", F.col("rep").alias("a"), F.col("smallest").alias("b")).count()
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIRST_PAIRS).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if their shingle sets overlap by ``percent`` of their union or more;
    ``component_id`` is the smallest id that links lead to, and the document with that id is
    ``kept``. Documents without words are linked with none. Rows with equal ids count as one
    document in links; rows with a NULL id are linked with none and kept, with a NULL component.
    Other columns play no part.

    Equal sets are reduced to their smallest id first. Each document is compared with the smallest
    ones in its bands; then documents that share a band but are still in different components
    are compared with each other.
    """
    python_tasks_ready(docs.sparkSession)
    rows = docs.select(column(docs, doc_id).cast("bigint").alias("doc_id"), column(docs, text).alias("text"))
    sketches = stage_table(rows.mapInArrow(lambda b: _sketch_rows(b, shingle_words), SKETCHES), "sketches")
    worded = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = worded.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    members = stage_table(worded.join(classes, ["set_a", "set_b"]).select("doc_id", "set_a", "set_b", "rep"), "classes")
    own = members.where("doc_id = rep").select("doc_id", "set_a", "set_b").distinct()
    reps = worded.join(own, ["doc_id", "set_a", "set_b"], "left_semi").withColumnRenamed("doc_id", "rep")

    bands = reps.select("rep", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    shared = stage_table(bands.join(buckets.select("band"), "band", "left_semi"), "bands")
    involved = shared.select(F.col("rep").alias("doc_id")).distinct()
    short = stage_table(reps.select("rep", "n_shingles", "short", "parity").join(
        involved.withColumnRenamed("doc_id", "rep"), "rep", "left_semi").dropDuplicates(["rep"]), "short-sketches")
    sets = stage_table(rows.join(involved, "doc_id", "left_semi").mapInArrow(
        lambda b: _set_rows(b, shingle_words), "doc_id bigint, items array<bigint>"), "sets")

    nothing = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    first = _best_pairs(_components_in_bands(shared, nothing.toDF("node", "component")))
    tried = stage_table(_alike(first, short, percent), "pairs")
    links = stage_table(_linked(tried, sets, percent), "links")
    found = connected_components(links)

    open_rows = stage_table(_components_in_bands(shared, found).join(short, "rep"), "open-bands")
    a, b = (open_rows.select("band", F.col("rep").alias(s), F.col("component").alias(f"component_{s}"),
                             *_side(s)) for s in "ab")
    across = a.join(b, (a["band"] == b["band"]) & (F.col("component_a") > F.col("component_b"))
                    & _may_link(percent)).select("a", "b").distinct()
    new = stage_table(_linked(across.join(tried, ["a", "b"], "left_anti"), sets, percent), "links")
    if not new.isEmpty():
        found = connected_components(links.unionAll(new))

    components = members.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "doc_id", "set_a", "set_b", F.coalesce("component", "rep").alias("component_id")).distinct()
    return sketches.join(components, ["doc_id", "set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents by pairs of words, and the one of each to keep."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=2)

"""The tree of beginnings that conversations share, with totals over every subtree.

A node stands for one sequence of first turns. Its totals cover all nodes below it, which may be
many levels down. Levels are grouped in bands of fixed height: each node first adds its values to
its ancestors within its band. Then the topmost nodes of the lowest band are complete, and their
totals go to the ancestors in the band above, and so on up to the root. A node is copied at most
once for each level of a band, and there is one round for each band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapatlas.llm.joins import look_up
from gapatlas.llm.text import column, words
from gapatlas.storage import stage_table

BAND_HEIGHT = 32
#: Ids are joined to texts in stretches of so many possible ids (as a power of two).
ID_STRETCH_BITS = 16
SUMS = ("n_leaves", "saved_tokens")


def _steps(turns: DataFrame, conversations: DataFrame | None, band_height: int) -> DataFrame:
    """A row for the root and for each turn of each conversation: the node that it leads to.

    A node's key joins the hashes of all turns up to it, each taken with its position. ``above`` lists
    the keys of the ancestors that a node's values or totals go to.
    """
    ids = [df.select("conv_id") for df in (turns, conversations) if df is not None]
    roots = reduce(DataFrame.unionAll, ids).distinct().select("conv_id", F.lit(0).alias("depth"), *[F.lit("").alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select("conv_id", F.row_number().over(in_order).alias("depth"), "role", "text").unionAll(roots)
    hashed = placed.select("conv_id", "depth", F.size(words(F.col("text"))).cast("bigint").alias("tokens"), *[
        F.xxhash64(F.lit(salt), "depth", "role", "text").alias(salt) for salt in ("high", "low")])
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, 0)
    keyed = hashed.select("conv_id", "depth", "tokens", F.struct(*[F.bit_xor(c).over(so_far).alias(c) for c in ("high", "low")]).alias("node"))
    before = F.collect_list("node").over(by_depth.rowsBetween(-band_height, -1))
    return keyed.select("conv_id", "depth", "tokens", "node", F.lead("depth").over(by_depth).isNull().alias("is_end"),
                        F.slice(before, F.lit(-1) - F.pmod(F.col("depth") - 1, F.lit(band_height)),
                                F.lit(band_height)).alias("above"))


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows sorted by node and stretch, one stretch at a time."""
    node, digest = None, hashlib.sha256()

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema=pa.schema(
            [("node", pa.struct([("high", pa.int64()), ("low", pa.int64())])), ("ends_sha256", pa.string())]))

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield told()
                node, digest = row[0], hashlib.sha256()
            digest.update(row[1].encode())
    if node is not None:
        yield told()


def _end_digests(steps: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` for the nodes at which conversations end."""
    stretch = F.shiftright("conv_id", ID_STRETCH_BITS)
    ids = steps.where("is_end").groupBy("node", stretch.alias("stretch")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    dealt = ids.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
    return dealt.mapInArrow(_id_digests, "node struct<high:bigint,low:bigint>, ends_sha256 string")


def _to_ancestors(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode("above").alias("node"), *SUMS)


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*[F.sum(c).alias(c) for c in SUMS])


def _subtree_sums(nodes: DataFrame, band_height: int) -> DataFrame:
    """The sums of each node's subtree, itself included."""
    tops = F.col("depth") % band_height == 0
    within = stage_table(_summed(nodes.select("node", *SUMS).unionAll(_to_ancestors(nodes.where(~tops)))), "trie-sums")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    band_tops = stage_table(nodes.where(tops & (F.col("depth") > 0)).select("node", "depth", "above").join(within, "node"), "trie-tops")
    parts = [within]
    for depth in range(deepest // band_height * band_height, 0, -band_height):
        complete = band_tops.where(F.col("depth") == depth)
        if len(parts) > 1:
            below = parts[-1].select("node", *[F.col(c).alias(f"more_{c}") for c in SUMS])
            complete = complete.join(below, "node", "left").select(
                "above", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS])
        parts.append(stage_table(_summed(_to_ancestors(complete)), "trie-sums"))
    return _summed(reduce(DataFrame.unionAll, parts))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band_height: int = BAND_HEIGHT, conv_id: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each sequence of first turns that conversations share or have alone.

    ``conv_id``: smallest id of a conversation that begins so; with ``depth``, the number of turns,
    it names the node. ``parent_conv_id``: the same of the node one turn shorter, NULL for the
    root, which has no turns. ``n_convs``: conversations that begin so. ``n_children``: nodes one
    turn longer. ``n_leaves``: nodes below it, or the node itself, that nothing continues.
    ``saved_tokens``: words that need not be processed again if each node of the subtree is processed
    once for all its conversations. ``ends_sha256``: digest of the ids of the conversations that end
    here, in order and between commas.

    Turns are ordered by ``turn``, NULL first, equal ones by role and text, so a repeated row is a turn
    of its own. NULL roles and texts count as empty. Conversations without turns can be given by id in
    ``conversations``; they end at the root. Ids are integers; rows without one belong to no conversation
    and are left out. Other columns play no part. Without conversations there are no nodes.
    """
    empty = F.lit("")
    rows = turns.select(column(turns, conv_id).cast("bigint").alias("conv_id"), column(turns, turn).alias("turn"),
                        F.coalesce(column(turns, role), empty).alias("role"), F.coalesce(column(turns, text), empty).alias("text"))
    if conversations is not None:
        conversations = conversations.select(column(conversations, conv_id).cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL")
    steps = stage_table(_steps(rows.where("conv_id IS NOT NULL"), conversations, band_height), "trie-steps")

    parent = F.element_at("above", -1)
    nodes = stage_table(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "tokens", "above")]
    ).withColumn("parent", F.when(F.size("above") > 0, parent)), "trie-nodes")
    children = stage_table(nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "trie-children")
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    sums = _subtree_sums(stage_table(counted.select(
        "node", "depth", "above", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens")), "trie-values"), band_height)

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).join(
        children.withColumnRenamed("node", "parent").withColumnRenamed("n_children", "n_rows"), "parent")
    below_root = look_up(nodes.where("depth > 0").select("node", "parent"), stage_table(parents, "trie-parents"), "parent", "n_rows")
    return counted.join(sums, "node").join(below_root.select("node", "parent_conv_id"), "node", "left").join(
        _end_digests(steps), "node", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", *SUMS,
        F.coalesce("ends_sha256", _sha256(empty)).alias("ends_sha256"))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)

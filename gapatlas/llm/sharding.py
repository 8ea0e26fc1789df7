"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a table of
shards. With one more shard, a key either stays where it is or moves to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapatlas.llm.text import column, table
from gapatlas.storage import stage_table

#: A key jumps about ln(shards) times; one that has jumped this often stays, for any number of shards.
MAX_JUMPS = 64
#: Row numbers are counted in this many groups in all, so that no task numbers a whole shard.
NUMBERING_GROUPS = 65_536


def jump_hash(key: Column, shards: int) -> Column:
    """Struct of ``shard`` (0 to shards - 1) and ``grown_shard``, the shard if there were one more.

    From shard b, a key jumps to floor((b + 1) / u), where u is uniform over (0, 1] and
    depends on the key and b only; it stays at the last shard below ``shards``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _step: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1) / F.lit(float(1 << 31))
        further = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / uniform).alias("next"))
        return F.when(at["next"] < shards, further).otherwise(at)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda at: F.struct(
        at["shard"].cast("int").alias("shard"),
        F.when(at["next"] == shards, F.lit(shards)).otherwise(at["shard"]).cast("int").alias("grown_shard")))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, size, shard and place (``slot``) within the shard.

    ``size`` is the number of UTF-8 bytes of the text plus 1, ``text_crc32`` the unsigned
    CRC-32 of those bytes; a NULL text has none. Slots run from 0 without gaps in each shard.
    Equal keys, NULL ones too, share a shard. Other columns of ``docs`` play no part.

    The shards are written once, as narrow rows. Slots come from counts of small groups of
    each shard, so neither a large shard nor a frequent key is numbered by one task.
    """
    data = F.coalesce(column(docs, text), F.lit("")).cast("binary")
    rows = docs.select(column(docs, key).alias(key), (F.octet_length(data) + 1).cast("bigint").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    rows = rows.withColumn("place", jump_hash(F.col(key), shards))
    rows = stage_table(rows.select(key, "size", "text_crc32", "place.shard", "place.grown_shard"), "shards")

    per_shard = max(1, NUMBERING_GROUPS // shards)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(key, "text_crc32", "size"), F.lit(per_shard)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "part").orderBy(key, "text_crc32", "size")
    return (rows.withColumn("row", F.row_number().over(order))
            .join(F.broadcast(starts), ["shard", "part"])  # at most NUMBERING_GROUPS rows, or one a shard
            .select(key, "size", "text_crc32", "shard", (F.col("start") + F.col("row") - 1).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards by their id, ready for writers that take a shard each."""
    placed = assign_shards(table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

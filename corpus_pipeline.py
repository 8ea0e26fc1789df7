"""From raw documents to packed training sequences: one filter or transformation per stage.

Each stage takes the session, the documents that the one before it kept, and the folder with
the input tables. Its result is written before the next stage reads it. A NULL text counts as
empty and is rejected by the first stage. Repeated rows are near copies, so one of them stays;
documents without an id are treated like others. Without documents every stage gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas.llm.near_duplicates import near_duplicates
from gapatlas.llm.packing import pack_documents
from gapatlas.llm.quality_rules import labelled_counts, learn_rules, quality
from gapatlas.llm.text import table
from gapatlas.llm.token_ids import vocabulary_path
from gapatlas.llm.toxicity import score_toxicity
from gapatlas.storage import stage_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the learned quality rules keep."""
    rules = learn_rules(labelled_counts(docs, table(spark, data_dir, "labels")))
    return docs.where(quality(F.col("text"), rules)["kept"])


def drop_toxic_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are more likely harmless than toxic."""
    return score_toxicity(docs, table(spark, data_dir, "labels")).where("score < 0.5").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    If ids are missing or repeated, rows are numbered first, so that a text stays whatever becomes of
    another with its id.
    """
    ambiguous = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if ambiguous.isEmpty():
        return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    rows = docs.select(F.struct("*").alias("document"), "text").withColumn("row", F.monotonically_increasing_id())
    rows = stage_table(rows, "numbered-documents")
    copies = near_duplicates(rows, doc_id="row").where("NOT kept").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("document.*")


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near_duplicates", keep_one_of_near_copies),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

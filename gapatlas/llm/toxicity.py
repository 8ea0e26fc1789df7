"""Toxicity scores: boosted trees over dense text features, with isotonic calibration.

A lexicon of word beginnings that mark toxic documents, the trees and the calibration are all
learned from labelled documents. Beginnings stand for words whose endings vary.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas.llm.text import column, table, words
from gapatlas.session import python_tasks_ready
from gapatlas.storage import stage_table

#: At most this many labelled documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Lengths of the word beginnings that the lexicon may hold; shorter words stand whole.
BEGINNINGS = (4, 5, 6)
LEXICON_SIZE = 500
#: Least log-likelihood ratio of a lexicon entry, and how much more frequent it is in toxic documents.
LEAST_EVIDENCE = 15.0
LEAST_LIFT = 8.0
#: Words within this distance of a lexicon word count as near it.
NEAR = 5
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tus ti usted".split())
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_~/\\"
REMEMBERED_WORDS = 400_000

FEATURES = ("lexicon_density", "lexicon_words", "different_lexicon_words", "disguised_density", "near_second_person",
            "capital_share", "exclamation_share", "punctuation_share")


class WordKinds(dict):
    """Kind of each word as written, worked out once: "" for most, else its lexicon entry or what it is."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        super().__init__()
        self._lexicon = lexicon

    def _entry(self, word: str) -> str:
        return next((word[:n] for n in BEGINNINGS if word[:n] in self._lexicon), "")

    def __missing__(self, written: str) -> str:
        word = written.strip(EDGES)
        kind = self._entry(word) or ("2nd" if word in SECOND_PERSON else "")
        if not kind and not word.isalpha():
            plain = "".join(c for c in word.translate(DISGUISES) if c.isalpha())
            kind = self._entry(plain) and f"?{self._entry(plain)}"
        if len(self) < REMEMBERED_WORDS and len(written) < 64:
            self[written] = kind
        return kind


@lru_cache
def character_classes() -> np.ndarray:
    """For each code point: 1 for a letter or 2 for a capital, 4 for an exclamation mark, 8 for other punctuation."""
    capitals, marks = {"Lu", "Lt"}, {*EDGES, *"¡¿"} - {"!"}
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for i in range(len(classes)):
        kind = category(chr(i))
        if kind[0] == "L":
            classes[i] = 2 if kind in capitals else 1
        elif kind[0] == "P" or i < 256 and chr(i) in marks:
            classes[i] = 4 if chr(i) in "!！" else 8
    return classes


def text_features(text: str | None, kinds: WordKinds) -> list[float]:
    """The features of one text in the order of FEATURES, all 0 for an empty or NULL one."""
    if not text:
        return [0.0] * len(FEATURES)
    found = list(map(kinds.__getitem__, text.lower().split()))
    n = max(1, len(found))
    hits = [i for i, k in enumerate(found) if k and k != "2nd"]
    disguised = sum(found[i][0] == "?" for i in hits)
    near = sum("2nd" in found[max(0, i - NEAR):i + NEAR + 1] for i in hits)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.bincount(character_classes()[points], minlength=9)
    return [len(hits) / n, float(len(hits)), float(len({found[i].lstrip("?") for i in hits})), disguised / n,
            near / max(1, len(hits)), counts[2] / max(1, counts[1] + counts[2]), counts[4] / n, counts[8] / n]


def features(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = WordKinds(lexicon)
        for texts in batches:
            yield pd.Series([text_features(t, kinds) for t in texts])

    return of_texts(text)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Columns ``row``, a struct of the document's own columns, and ``score``, from 0 to 1."""
        python_tasks_ready(docs.sparkSession)
        scored = _raw_scores(self.trees, docs.select(
            F.struct("*").alias("row"), array_to_vector(features(column(docs, text), self.lexicon)).alias("features")))
        return self.calibration.transform(scored).select("row", F.col("calibrated").alias("score"))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def toxic_lexicon(examples: DataFrame) -> frozenset[str]:
    """Word beginnings that appear in far more toxic documents than chance would put there."""
    examples = examples.dropDuplicates(["text", "toxic"])
    plain = F.transform(words(F.lower("text")), lambda w: F.btrim(w, F.lit(EDGES)))
    parts = F.array_distinct(F.flatten(F.transform(
        F.array_distinct(plain), lambda w: F.array(*[F.left(w, F.lit(n)) for n in BEGINNINGS]))))
    total = examples.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    share = total["toxic"] / (total["toxic"] + total["clean"])
    a, b = F.col("a"), F.col("b")
    n = a + b
    evidence = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0))
    lift = (a / total["toxic"]) / ((b + 0.5) / total["clean"])
    chosen = (examples.select("toxic", F.explode(parts).alias("part")).where("part != ''")
              .groupBy("part").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
              .where((F.col("a") > 0) & (lift >= LEAST_LIFT) & (evidence >= LEAST_EVIDENCE))
              .orderBy(evidence.desc(), "part").limit(LEXICON_SIZE))
    return frozenset(r["part"] for r in chosen.collect())


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """A model from ``labels.toxic`` (1 or 0) and the texts; None unless both labels occur.

    Documents whose CRC-32 of the id is divisible by 5 are held out. At most ``most`` others are
    learned from: three quarters give lexicon and trees, the rest the calibration.
    """
    known = labels.where("toxic IN (0, 1) AND crc32(CAST(doc_id AS STRING)) % 5 != 0").select(
        F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(most)
    texts = docs.select(column(docs, "doc_id").alias("doc_id"), column(docs, "text").alias("text"))
    rows = stage_table(texts.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select(
        "text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0).alias("calibrate")),
        "toxicity-texts")
    growing = rows.where("NOT calibrate")
    if growing.select("toxic").distinct().count() < 2:
        return None
    python_tasks_ready(docs.sparkSession)
    lexicon = toxic_lexicon(growing)
    points = stage_table(rows.select("toxic", "calibrate", features(F.col("text"), lexicon).alias("values")),
                         "toxicity-features").coalesce(4)
    points = points.select(F.col("toxic").cast("double").alias("toxic"), "calibrate", array_to_vector("values").alias("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, minInstancesPerNode=3, seed=7).fit(
        points.where("NOT calibrate"))
    held = points.where("calibrate")
    if held.select("toxic").distinct().count() < 2:
        held = points
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(
        _raw_scores(trees, held))
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns ``row`` (the document's own columns) and ``score``, the probability of the toxic label.

    Every document gets a score, also with an empty or NULL text; it is 0 if ``labels`` does not
    hold both toxic and other documents.
    """
    model = learn_toxicity(docs, labels)
    if model is None:
        return docs.select(F.struct("*").alias("row"), F.lit(0.0).alias("score"))
    return model.score(docs)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of all documents; ``held_out`` marks those never learned from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, table(spark, data_dir, "labels"))
    return scored.select(
        "row.doc_id", (F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

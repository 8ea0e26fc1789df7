"""Encoding and decoding with a SentencePiece vocabulary, as joins with its piece table.

Words are first cut between characters that stand side by side in no piece, as no piece can lie
across. The most frequent stretches of all texts form a lexicon. Each is cut into all substrings up
to the longest piece; an equi-join keeps those that are pieces, the edges of its lattice. A fold over
the edges then picks the path. For vocabularies of merges that is the path that joining the best-scored
neighbours leads to, which a search for the highest total score would not find.

The lexicon is of bounded size and goes to all tasks, so texts are encoded where they are read. Words
with a stretch outside the lexicon are encoded there by the sentencepiece library, with equal ids.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from gapatlas.llm.text import column, let, table
from gapatlas.llm.token_ids import vocabulary_path
from gapatlas.session import python_tasks_ready
from gapatlas.storage import stage_table

SPACE = "▁"
#: Stretches up to this many characters are folded, with a bit for each boundary.
LONGEST_WORD = 60
#: So many of the most frequent stretches are encoded for all tasks.
LEXICON_SIZE = 100_000
REMEMBERED_WORDS = 400_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@lru_cache
def _library(model: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """``piece``, ``id`` and ``score`` of the ordinary pieces of a model file."""
    sp = _library(model)
    rows = [(sp.id_to_piece(i), i, sp.get_score(i)) for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    return spark.createDataFrame(rows, "piece string, id int, score float")


def words_of(text: str | None) -> list[str]:
    """The text's words, each with the spaces before it but one; every word has that one, a text's first too."""
    if not text:
        return []
    if SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [word.replace(SPACE, " ")[1:] for word in _WORD.findall(SPACE + text.replace(" ", SPACE))]


class Neighbours:
    """Which characters stand side by side in any piece."""

    def __init__(self, pieces: list[str]) -> None:
        pairs = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        places = {c: i for i, c in enumerate(sorted({c for pair in pairs for c in pair}), 1)}
        self._place = np.zeros(sys.maxunicode + 1, np.int16)  # 0 for characters without neighbours
        self._place[[ord(c) for c in places]] = list(places.values())
        self._joined = np.zeros((len(places) + 1, len(places) + 1), bool)
        self._joined[[places[p[0]] for p in pairs], [places[p[1]] for p in pairs]] = True

    def stretches(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """All words as pieces spell them, cut wherever no piece lies across, and the place of each word's first stretch.

        The last of these places is the number of stretches.
        """
        spelled = [SPACE + w.replace(" ", SPACE) for w in words]
        text, ends = "".join(spelled), np.cumsum([0, *map(len, spelled)])
        at = self._place[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        cut = np.ones(len(text) + 1, bool)
        cut[1:-1] = ~self._joined[at[:-1], at[1:]]
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        places = cuts.tolist()
        return [text[i:j] for i, j in zip(places, places[1:], strict=False)], np.searchsorted(cuts, ends)


def _counted_stretches(batches: Iterable[pa.RecordBatch], neighbours: Neighbours) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def told() -> Iterator[pa.RecordBatch]:
        parts, first = neighbours.stretches(list(counts))
        many = np.repeat(np.fromiter(counts.values(), np.int64, len(counts)), np.diff(first))
        table = pa.table({"word": pa.array(parts, pa.string()), "n": pa.array(many)})
        yield from table.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            if len(counts) > REMEMBERED_WORDS:
                yield from told()
                counts.clear()
    if counts:
        yield from told()


class WordIds:
    """The ids of words as bytes, put together from the lexicon or else from the library, and remembered."""

    def __init__(self, lexicon: dict[str, bytes], neighbours: Neighbours, model: str) -> None:
        self._lexicon, self._neighbours, self._model = lexicon, neighbours, model
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found = [words_of(text) for text in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        new = list(set().union(*found) - self._known.keys())
        parts, first = self._neighbours.stretches(new)
        ids, places = list(map(self._lexicon.get, parts)), first.tolist()
        missing = []
        for word, a, b in zip(new, places, places[1:], strict=False):
            own = ids[a:b]
            if None in own:
                missing.append(word)
            else:
                self._known[word] = b"".join(own)
        for word, own in zip(missing, _library(self._model).encode(missing), strict=True):
            self._known[word] = np.array(own, "<i4").tobytes()
        return [b"".join(map(self._known.__getitem__, words)) for words in found]


#: What one worker remembers from task to task, for the last lexicon only.
_REMEMBERED: dict[str, WordIds] = {}


def _encoded_rows(batches: Iterable[pa.RecordBatch], name: str, lexicon: Broadcast, neighbours: Neighbours, model: str
                  ) -> Iterator[pa.RecordBatch]:
    if name not in _REMEMBERED:
        _REMEMBERED.clear()
        _REMEMBERED[name] = WordIds(lexicon.value, neighbours, model)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            ids = _REMEMBERED[name].encode(part.column(1).to_pylist())
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))], ["doc_id", "ids"])


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), at)


def _inside(bounds: Column, e: Column) -> Column:
    """The boundaries strictly between the ends of an edge whose ends are boundaries; else -1."""
    ends = _bit(e["start"]).bitwiseOR(_bit(e["end"]))
    between = (_bit(e["end"]) - 1).bitwiseAND(F.bitwise_not(_bit(e["start"] + 1) - 1))
    return F.when(bounds.bitwiseAND(ends) == ends, bounds.bitwiseAND(between)).otherwise(F.lit(-1).cast("bigint"))


def encode_words(distinct: DataFrame, pieces: DataFrame, longest_piece: int) -> DataFrame:
    """``word`` and ``ids`` for distinct words or stretches of at most LONGEST_WORD characters."""
    n = F.length("word")
    spans = distinct.select("word", F.explode(F.sequence(F.lit(0), n - 1)).alias("start")).select(
        "word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(n, F.col("start") + longest_piece))).alias("end"))
    spans = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
    edges = spans.join(F.broadcast(pieces), "piece", "left").where("id IS NOT NULL OR end = start + 1")
    code = F.hex(F.encode("piece", "UTF-8"))
    as_bytes = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)),
                           lambda i: F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int") + 3)
    edge = F.struct((-F.col("score")).alias("order"), "start", "end",
                    F.when(F.col("id").isNull(), as_bytes).otherwise(F.array("id")).alias("ids"))
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    def merged(edges: Column) -> Column:
        longer = F.filter(edges, lambda e: e["end"] > e["start"] + 1)

        def join_best(bounds: Column, _step: Column) -> Column:
            inner = let(F.filter(F.transform(longer, lambda e: _inside(bounds, e)), lambda i: F.bit_count(i) == 1), lambda f: F.get(f, F.lit(0)))
            return bounds.bitwiseXOR(F.coalesce(inner, F.lit(0).cast("bigint")))

        return F.aggregate(F.sequence(F.lit(1), n), _bit(n + 1) - 1, join_best)

    path = let(merged(F.col("edges")), lambda bounds: F.filter("edges", lambda e: _inside(bounds, e) == 0))
    ordered = F.sort_array(F.transform(path, lambda e: F.struct(e["start"], e["ids"])))
    return lattice.select("word", F.flatten(F.transform(ordered, lambda e: e["ids"])).alias("ids"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, at most so many and all that are equal or none.

    The least ``n`` to keep comes from how often each value occurs, so no task sorts all rows.
    """
    values = counts.groupBy("n").count().withColumn("rows", F.sum("count").over(Window.orderBy(F.desc("n"))))
    least = values.where(F.col("rows") <= most).agg(F.min("n")).first()[0]
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)


def encode_documents(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text", lexicon_size: int = LEXICON_SIZE) -> DataFrame:
    """``doc_id`` and ``ids``, the model's piece ids of each whole text; none for an empty or NULL one.

    Holds for models of merges with byte fallback that only replace spaces. Every row gives one row,
    repeated ones too; other columns play no part. The size of the lexicon changes no result.
    """
    spark = docs.sparkSession
    python_tasks_ready(spark)
    pieces = piece_table(spark, model)
    known = [r.piece for r in pieces.select("piece").collect()]
    neighbours = Neighbours(known)
    rows = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    counts = rows.select("text").mapInArrow(lambda b: _counted_stretches(b, neighbours), "word string, n bigint")
    counts = counts.where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("n").alias("n"))
    frequent = most_frequent(stage_table(counts, "word-counts"), lexicon_size).select("word")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a number, as Spark would give so few bytes to one task
    encoded = encode_words(frequent.repartition(tasks), pieces, max(map(len, known))).toArrow()
    ids = (np.array(i, "<i4").tobytes() for i in encoded.column("ids").to_pylist())
    lexicon, name = spark.sparkContext.broadcast(dict(zip(encoded.column("word").to_pylist(), ids, strict=True))), uuid4().hex
    schema = rows.select("doc_id").schema.add("ids", ArrayType(IntegerType()))
    return rows.mapInArrow(lambda b: _encoded_rows(b, name, lexicon, neighbours, model), schema)


def decoded_text(ids: Column, model: str) -> Column:
    """The text of piece ids, empty where there are none; control and unknown ids give no text.

    Pieces and single bytes are put together as bytes, so characters spelled in bytes return whole.
    """
    sp = _library(model)
    codes = ["" if sp.is_control(i) or sp.is_unknown(i) else sp.id_to_piece(i)[3:5] if sp.is_byte(i) else sp.id_to_piece(i).encode().hex()
             for i in range(sp.get_piece_size())]
    by_id = F.split(F.lit(" ".join(codes)), " ")  # constant, so it is split once and not for each row
    whole = F.decode(F.unhex(F.array_join(F.transform(F.coalesce(ids, F.array()), lambda i: F.get(by_id, i)), "")), "UTF-8")
    return F.substring(F.replace(whole, F.lit(SPACE), F.lit(" ")), 2, 2**31 - 1)


def decode_documents(encoded: DataFrame, model: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id`` and ``text`` from piece ids, one row for each."""
    return encoded.select(column(encoded, doc_id).alias("doc_id"), decoded_text(column(encoded, ids), model).alias("text"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, for models with that vocabulary, and a checksum of the text that they decode to."""
    model = vocabulary_path("piece_bpe_32k.model")
    encoded = encode_documents(table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", "ids", F.crc32(decoded_text(F.col("ids"), model).cast("binary")).alias("text_crc32"))

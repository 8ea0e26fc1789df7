"""Token counts of whole texts under a byte-level BPE vocabulary.

A worker counts each distinct chunk of text once. New chunks are split into pre-tokens, and
all pre-tokens of a batch lie in one flat array of symbols: in every round each of them has
its lowest-ranked pair merged, all at the same time. What cannot merge further is counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas.llm.text import column, table
from gapatlas.llm.token_ids import LONGEST_REMEMBERED, vocabulary_path
from gapatlas.session import python_tasks_ready

TOKEN_LIMIT = 1024
#: Distinct chunks whose counts a worker remembers before it starts afresh.
REMEMBERED_CHUNKS = 1_000_000
#: How the byte-level vocabulary splits a text before it merges bytes.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space after which a text may not be split, as it stands inside a longer run of white space.
INNER_SPACE = regex.compile(r"\p{White_Space} (?:\p{White_Space}|$)")
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """A vocabulary's merges as sorted arrays: pair of symbols to rank and merged symbol."""

    def __init__(self, vocabulary: str) -> None:
        with open(vocabulary, encoding="utf-8") as f:
            content = json.load(f)
        ids = content["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], order.astype(np.int64)
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self._bytes = np.array([ids[c] for c in byte_symbols()], np.int64)
        self.special = [t["content"] for t in content.get("added_tokens", ()) if t["special"]]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._ranks[at], NO_RANK)

    def count(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols left in each of these non-empty pre-tokens after all merges."""
        counts = np.zeros(len(tokens), np.int64)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        symbols = self._bytes[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), sizes)
        ranks = np.full(len(symbols), NO_RANK)
        ranks[:-1] = self._rank(symbols[:-1], symbols[1:])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            ranks[starts[1:] - 1] = NO_RANK  # no pair across two pre-tokens
            ranks[-1] = NO_RANK
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = sizes[done]
            merge = (ranks == np.repeat(lowest, sizes)) & (ranks != NO_RANK)
            if (merge[1:] & merge[:-1]).any():  # a run of one symbol merges from the left, two by two
                places = np.flatnonzero(merge)
                first = np.r_[True, np.diff(places) != 1]
                run_start = np.maximum.accumulate(np.where(first, places, 0))
                merge[places[(places - run_start) % 2 == 1]] = False
            places = np.flatnonzero(merge)
            symbols[places] = self._merged[ranks[places]]
            keep = np.repeat(~done, sizes)
            keep[places + 1] = False
            symbols, owner, ranks, merge = symbols[keep], owner[keep], ranks[keep], merge[keep]
            new = np.flatnonzero(merge[:-1] | merge[1:])  # pairs that hold a merged symbol
            ranks[new] = self._rank(symbols[new], symbols[new + 1])
        return counts


class TokenCounter:
    def __init__(self, vocabulary: str) -> None:
        self._merges = MergeTable(vocabulary)
        self._special = regex.compile("|".join(map(regex.escape, self._merges.special)) or r"(?!)")
        self._known: dict[str, int] = {}

    def _chunks(self, text: str) -> list[str]:
        """Parts that are tokenized alone; those that follow a space begin with it."""
        if INNER_SPACE.search(text):
            return [text]
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; special tokens written out in a text count as one each."""
        chunks, special = [], []
        for t in texts:
            parts = self._special.split(t or "")
            special.append(len(parts) - 1)
            chunks.append([c for p in parts for c in self._chunks(p)])
        if len(self._known) > REMEMBERED_CHUNKS:
            self._known.clear()
        new = list(set().union(*chunks).difference(self._known)) if chunks else []
        split = [PRE_TOKEN.findall(c) for c in new]
        tokens = list(set().union(*split)) if split else []
        sizes = dict(zip(tokens, self._merges.count([t.encode() for t in tokens]).tolist(), strict=True))
        for chunk, parts in zip(new, split, strict=True):
            self._known[chunk] = sum(map(sizes.__getitem__, parts))
        counted = [sum(map(self._known.__getitem__, c)) + s for c, s in zip(chunks, special, strict=True)]
        for chunk in new:
            if len(chunk) > LONGEST_REMEMBERED:
                del self._known[chunk]
        return counted


@lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    """The counter that the tasks of one Python worker share, with the chunks it remembers."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each document.

    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library, whose counts these
    are, without added special tokens. A NULL text counts as empty. Rows with equal or NULL
    ids are counted alone; other columns play no part.
    """
    python_tasks_ready(docs.sparkSession)
    kind = docs.select(column(docs, doc_id)).schema[0].dataType.simpleString()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                n = pa.array(counter.count(part.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), n], ["doc_id", "n_bytes", "n_tokens"])

    data = F.coalesce(column(docs, text), F.lit(""))
    counted = docs.select(column(docs, doc_id), F.octet_length(data).cast("bigint"), column(docs, text)).toDF(
        "doc_id", "n_bytes", "text").mapInArrow(rows, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, to plan budgets and find those beyond a context window."""
    return count_tokens(table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))

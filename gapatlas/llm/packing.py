"""Packing of tokenized documents into training sequences of one length.

Each task packs the documents that it reads, so nothing is shuffled. It gathers pieces up to
a fixed number of tokens, packs them, hands full sequences on and carries at most half as many
tokens over, so its memory does not grow with its input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from gapatlas.llm.text import column, table
from gapatlas.llm.token_ids import chunk_encoder, vocabulary_path
from gapatlas.session import python_tasks_ready

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 2_000_000
#: Sequences of one task; task t numbers its own from t times this.
SEQUENCES_PER_TASK = 1 << 32


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + length`` of a document; ``ids`` holds 4 bytes for each."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:4 * tokens], self.doc_tokens),
                Piece(self.doc_id, self.start + tokens, self.ids[4 * tokens:], self.doc_tokens))


def fullest_choice(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity``.

    Bit s of ``reached`` says that some choice sums to s. Lengths are added from the longest
    on, in doubling multiples of their count, until the capacity itself is reached; the
    choice is then read backwards from the highest sum.
    """
    within = (1 << capacity + 1) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, many = min(counts[length], capacity // length), 1
        while left and not reached >> capacity:
            many = min(many, left)
            steps.append((length, many, reached))
            reached |= reached << length * many & within
            left, many = left - many, 2 * many
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            total -= length * many
            chosen[length] += many
    return dict(chosen)


def pack_pool(pieces: Iterable[Piece], capacity: int, most_left: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of pieces, and the pieces left for the next pool.

    The longest piece left opens each sequence. A sequence that cannot be filled waits for
    the next pool; if more than ``most_left`` tokens would wait, their pieces are cut to fill
    sequences, and what is left fits in one.
    """
    by_length: dict[int, list[Piece]] = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id or 0, p.start, p.ids), reverse=True):
        by_length[p.length].append(p)
    counts = {n: len(p) for n, p in by_length.items()}

    def take(length: int) -> Piece:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return by_length[length].pop()

    full, rest = [], []
    while counts:
        sequence = [take(max(counts))]
        chosen = fullest_choice(counts, capacity - sequence[0].length)
        sequence += [take(n) for n, many in chosen.items() for _ in range(many)]
        if sum(p.length for p in sequence) == capacity:
            full.append(sequence)
        else:
            rest += sequence
            if sum(n * many for n, many in counts.items()) < capacity:
                rest += [take(n) for n in list(counts) for _ in range(counts[n])]
    if sum(p.length for p in rest) <= most_left:
        return full, rest
    sequence, room = [], capacity
    for p in rest:
        while p.length > room:
            head, p = p.cut(room)
            full.append([*sequence, head] if room else sequence)
            sequence, room = [], capacity
        sequence.append(p)
        room -= p.length
    return full, sequence


PACKED = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def packed_rows(batches: Iterable[pa.RecordBatch], vocabulary: str, capacity: int, end_id: int,
                pool_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder, end = chunk_encoder(vocabulary), end_id.to_bytes(4, "little")
    context = TaskContext.get()
    next_id = (context.partitionId() if context else 0) * SEQUENCES_PER_TASK

    def rows(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
        nonlocal next_id
        for first in range(0, len(sequences), 256):
            out: list[tuple] = []
            for sequence in sequences[first:first + 256]:
                offset = 0
                for p in sequence:
                    out.append((p.doc_id, p.start, p.ids, p.doc_tokens, next_id, offset))
                    offset += p.length
                next_id += 1
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    pool: list[Piece] = []
    gathered = 0
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for at in range(0, len(ids), 500):
            for doc_id, tokens in zip(ids[at:at + 500], encoder.encode(texts[at:at + 500].to_pylist()), strict=True):
                piece = Piece(doc_id, 0, tokens + end, len(tokens) // 4 + 1)
                whole = []
                while piece.length >= capacity:
                    head, piece = piece.cut(capacity)
                    whole.append([head])
                yield from rows(whole)
                if piece.length:
                    pool.append(piece)
                    gathered += piece.length
            if gathered >= pool_tokens:
                full, pool = pack_pool(pool, capacity, pool_tokens // 2)
                gathered = sum(p.length for p in pool)
                yield from rows(full)
    full, left = pack_pool(pool, capacity, 0)
    yield from rows([*full, left] if left else full)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   pool_tokens: int = POOL_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' tokens dealt to sequences of at most ``capacity`` tokens, one row per piece.

    A document is the ids of its text (none for a NULL one) and ``end_id``. ``start`` is the
    piece's place in its document and ``offset`` that in its sequence; ``ids`` holds little-endian
    unsigned 32-bit ids. Documents longer than a sequence are cut into whole sequences and a
    remainder; of a task's sequences only the last may be short. Rows with equal or NULL ids
    are documents of their own. Other columns play no part.
    """
    python_tasks_ready(docs.sparkSession)
    rows = docs.select(column(docs, doc_id).cast("bigint").alias("doc_id"), column(docs, text).alias("text"))
    return rows.mapInArrow(lambda batches: packed_rows(batches, vocabulary, capacity, end_id, pool_tokens), PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed for training, with a checksum of each piece's ids instead of the ids."""
    packed = pack_documents(table(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

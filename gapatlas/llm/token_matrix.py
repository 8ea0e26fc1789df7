"""Packed token-id matrices by best-fit-decreasing packing.

Long documents are split without loss; pieces go, longest first, to the sequence with the
least room that still holds them. A segment tree over the amounts of room finds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.taskcontext import TaskContext

from gapatlas.llm.text import column, table
from gapatlas.llm.token_ids import chunk_encoder, vocabulary_path
from gapatlas.session import python_tasks_ready

SEQUENCE_TOKENS = 2048
END_ID = 2
PAD_ID = 0
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 2_000_000
#: A sequence with more room than this share waits for the next pool, unless over half a pool would wait.
OPEN_SHARE = 0.02
SEQUENCES_PER_TASK = 1 << 32


class RoomTree:
    """Counts open sequences by their room and finds the least room that is large enough."""

    def __init__(self, most: int) -> None:
        self._leaves = 1 << most.bit_length()
        self._count = [0] * (2 * self._leaves)

    def add(self, room: int, many: int) -> None:
        at = self._leaves + room
        while at:
            self._count[at] += many
            at //= 2

    def least_at_least(self, room: int) -> int | None:
        at = self._leaves + room
        if self._count[at]:
            return room
        while at > 1:  # climb until a right-hand neighbour holds something, then go down its left edge
            if at % 2 == 0 and self._count[at + 1]:
                at += 1
                while at < self._leaves:
                    at = 2 * at if self._count[2 * at] else 2 * at + 1
                return at - self._leaves
            at //= 2
        return None


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """The places of ``lengths`` grouped into sequences that each sum to ``capacity`` at most."""
    tree, by_room, sequences = RoomTree(capacity), {}, []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least_at_least(lengths[i])
        if room is None:
            sequences.append([i])
            at, room = len(sequences) - 1, capacity
        else:
            at = by_room[room].pop()
            tree.add(room, -1)
            sequences[at].append(i)
        left = room - lengths[i]
        by_room.setdefault(left, []).append(at)
        tree.add(left, 1)
    return sequences


MATRIX = """sequence_id bigint, doc_ids array<bigint>, doc_starts array<int>, input_ids array<int>,
segment_ends array<int>, position_ids array<int>"""


def matrix_rows(batches: Iterable[pa.RecordBatch], vocabulary: str, capacity: int, end_id: int, pad_id: int,
                pool_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder, end = chunk_encoder(vocabulary), end_id.to_bytes(4, "little")
    context = TaskContext.get()
    next_id = (context.partitionId() if context else 0) * SEQUENCES_PER_TASK

    def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts), kind))

    def rows(sequences: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        nonlocal next_id
        for first in range(0, len(sequences), 128):
            part = sequences[first:first + 128]
            ids, ends, positions = [], [], []
            for s in part:
                sizes = [len(p[2]) for p in s]
                padding = capacity - sum(sizes)
                ids.append(np.concatenate([*[p[2] for p in s], np.full(padding, pad_id, np.int32)]))
                positions.append(np.concatenate([np.arange(n, dtype=np.int32) for n in [*sizes, padding]]))
                ends.append(np.cumsum(sizes).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array(range(next_id, next_id + len(part)), pa.int64()),
                pa.array([[p[0] for p in s] for s in part], pa.list_(pa.int64())),
                pa.array([[p[1] for p in s] for s in part], pa.list_(pa.int32())),
                lists(ids, pa.int32()), lists(ends, pa.int32()), lists(positions, pa.int32())],
                ["sequence_id", "doc_ids", "doc_starts", "input_ids", "segment_ends", "position_ids"])
            next_id += len(part)

    def packed(pool: list[tuple]) -> list[list[tuple]]:
        pool.sort(key=lambda p: (p[0] is None, p[0] or 0, p[1]))
        return [[pool[i] for i in s] for s in best_fit_decreasing([len(p[2]) for p in pool], capacity)]

    pool: list[tuple] = []
    gathered = 0
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for at in range(0, len(ids), 500):
            for doc_id, tokens in zip(ids[at:at + 500], encoder.encode(texts[at:at + 500].to_pylist()), strict=True):
                whole = np.frombuffer(tokens + end, "<i4")
                pool += [(doc_id, s, whole[s:s + capacity]) for s in range(0, len(whole), capacity)]
                gathered += len(whole)
            if gathered >= pool_tokens:
                sequences = packed(pool)
                sizes = [sum(len(p[2]) for p in s) for s in sequences]
                full = [n >= (1 - OPEN_SHARE) * capacity for n in sizes]
                gathered = sum(n for n, f in zip(sizes, full, strict=True) if not f)
                for i in sorted((i for i, f in enumerate(full) if not f), key=lambda i: -sizes[i]):
                    if gathered <= pool_tokens // 2:
                        break
                    full[i] = True
                    gathered -= sizes[i]
                yield from rows([s for s, f in zip(sequences, full, strict=True) if f])
                pool = [p for s, f in zip(sequences, full, strict=True) if not f for p in s]
    yield from rows(packed(pool))


def pack_token_matrix(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                      pad_id: int = PAD_ID, pool_tokens: int = POOL_TOKENS, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Sequences of ``capacity`` token ids, one row each, padded at their end with ``pad_id``.

    A document is the ids of its text (none for a NULL one) and ``end_id``, cut every
    ``capacity`` tokens. ``doc_ids`` and ``doc_starts`` name the pieces of a sequence in order,
    ``segment_ends`` holds their cumulative lengths, and ``position_ids`` starts again from 0 at
    each piece and at the padding. Rows with equal or NULL ids are documents of their own.
    Each task packs what it reads, pool by pool; nothing is shuffled. Other columns play no part.
    """
    python_tasks_ready(docs.sparkSession)
    rows = docs.select(column(docs, doc_id).cast("bigint").alias("doc_id"), column(docs, text).alias("text"))
    return rows.mapInArrow(
        lambda batches: matrix_rows(batches, vocabulary, capacity, end_id, pad_id, pool_tokens), MATRIX)


def document_token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed id matrices with segment lengths and position resets."""
    return pack_token_matrix(table(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"))

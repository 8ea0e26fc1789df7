"""Token counts, packing and pieces against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gapatlas.llm import token_ids
from gapatlas.llm.packing import fullest_choice, pack_documents, packed_rows
from gapatlas.llm.pieces import decode_documents, document_pieces, encode_documents, most_frequent
from gapatlas.llm.text import table
from gapatlas.llm.token_counts import TokenCounter, count_tokens
from gapatlas.llm.token_ids import ChunkEncoder, vocabulary_path
from gapatlas.llm.token_matrix import best_fit_decreasing, matrix_rows, pack_token_matrix
from odd_rows import ODD_DOCUMENTS, ODD_SCHEMA

BYTES, LOWER_CASE, PIECES = map(vocabulary_path, ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))


def made_up_texts() -> list[str]:
    """Texts with irregular white space, scripts, marks, special tokens and long runs, made up for the test."""
    pick = random.Random(3)
    random_texts = ["".join(pick.choice(" \n\tab'sT1é! 日") for _ in range(pick.randint(0, 14))) for _ in range(800)]
    return ["", "it's <|endoftext|>x <|endoftext|>", "a   b    c \n d\n  e ", "é é ́x", "A\x1cC\x85D\xa0E \x1f x",
            "ΣΑΣ İstanbul", "aaaaaaaaaaa aaaaaaaaa", "x" * 3000 + " y", "日本語 テスト １２３ 😀😀", "\0 a\0", *random_texts]


def test_counts_equal_the_library():
    texts = made_up_texts()
    expected = [len(e.ids) for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(BYTES).count(texts) == expected


def test_chunk_ids_equal_the_library():
    texts = made_up_texts()
    expected = [e.ids for e in Tokenizer.from_file(LOWER_CASE).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in ChunkEncoder(LOWER_CASE).encode(texts)] == expected


def test_library_sees_a_word_once_whatever_its_case_and_closing_marks(monkeypatch):
    seen, encode_chunks = [], ChunkEncoder._encode_chunks
    monkeypatch.setattr(ChunkEncoder, "_encode_chunks", lambda self, chunks: seen.extend(chunks) or encode_chunks(self, chunks))
    texts = ["Street street. STREET, it's?! It'S 3. x-. ...", "<|ENDOFTEXT|> Street. <|endoftext|>. K. I\u0307."]  # made up for the test
    expected = [Tokenizer.from_file(LOWER_CASE).encode(t, add_special_tokens=False).ids for t in texts]
    encoder = ChunkEncoder(LOWER_CASE)
    assert [np.frombuffer(encoder.encode([t])[0], "<u4").tolist() for t in texts] == expected
    assert sorted(c for c in seen if c.startswith("street")) == ["street"]


def test_encoder_forgets_words_that_came_once(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_CHUNKS", 40)
    encoder, library = ChunkEncoder(LOWER_CASE), Tokenizer.from_file(LOWER_CASE)
    for n in range(30):
        text = " ".join(["station", *(f"stop{chr(97 + n % 26)}{chr(97 + i)}" for i in range(20))])
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert "station" in encoder._known and len(encoder._known) <= 40 + 21


def test_counts_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD_DOCUMENTS, ODD_SCHEMA)
    got = [tuple(r) for r in count_tokens(docs, BYTES, limit=1024).collect()]
    library = Tokenizer.from_file(BYTES)
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "").ids), n > 1024) for i, t, _ in ODD_DOCUMENTS]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert count_tokens(docs.limit(0), BYTES).count() == 0


def test_choice_comes_closest_to_the_capacity():
    pick = random.Random(5)
    for _ in range(60):
        lengths = [pick.randint(1, 40) for _ in range(pick.randint(0, 9))]
        capacity = pick.randint(0, 90)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= capacity}
        counts = {n: lengths.count(n) for n in lengths}
        chosen = fullest_choice(counts, capacity)
        assert all(0 < many <= counts[n] for n, many in chosen.items())
        assert sum(n * many for n, many in chosen.items()) == max(sums)


@pytest.mark.parametrize("pool_tokens", [300, 1_000_000])
def test_packing_loses_no_token(spark, pool_tokens):
    texts = [" ".join(["word"] * (i % 70)) for i in range(200)]
    rows = [*enumerate(texts, 100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    packed = pack_documents(docs, LOWER_CASE, capacity=64, pool_tokens=pool_tokens).collect()
    library = Tokenizer.from_file(LOWER_CASE)
    for doc_id, text in rows:
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*library.encode(text).ids, 2]
    fills = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fills.get(r.sequence_id, 0)
        fills[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(fills.values()) <= 64 and sum(f < 64 for f in fills.values()) <= 1


@pytest.mark.parametrize("matrix", [False, True])
def test_pools_stay_small_when_texts_do_not_fill_sequences(matrix):
    """Copies of a text of 40 tokens, of which no number fills 64, and one text that does."""
    texts = [" ".join(["word"] * n) for n in [63, *[39] * 50]]
    read = given = most = 0

    def batches():
        nonlocal read, most
        for _ in range(30):
            yield pa.RecordBatch.from_arrays([pa.array(range(51)), pa.array(texts)], ["doc_id", "text"])
            read += 64 + 50 * 40
            most = max(most, read - given)

    found = matrix_rows(batches(), LOWER_CASE, 64, 2, 0, 4000) if matrix else packed_rows(batches(), LOWER_CASE, 64, 2, 4000)
    for batch in found:
        given += sum(e[-1] for e in batch["segment_ends"].to_pylist()) if matrix else sum(len(i) // 4 for i in batch["ids"].to_pylist())
    assert given == read == 30 * 2064
    assert most <= 4000 + 2064


def test_packing_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD_DOCUMENTS, ODD_SCHEMA)
    packed = pack_documents(docs, LOWER_CASE).collect()
    library = Tokenizer.from_file(LOWER_CASE)
    assert sum(len(r.ids) // 4 for r in packed) == sum(len(library.encode(t or "").ids) + 1 for _, t, _ in ODD_DOCUMENTS)
    assert pack_documents(docs.limit(0), LOWER_CASE).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    assert best_fit_decreasing([6, 7, 3, 4], 10) == [[1, 2], [0, 3]]
    assert best_fit_decreasing([], 10) == []


def test_matrix_rows_spell_the_documents(spark):
    docs = spark.createDataFrame(ODD_DOCUMENTS, ODD_SCHEMA)
    library, found = Tokenizer.from_file(LOWER_CASE), {}
    for r in pack_token_matrix(docs, LOWER_CASE, capacity=512).collect():
        assert len(r.input_ids) == len(r.position_ids) == 512
        for i, (doc_id, start, end) in enumerate(zip(r.doc_ids, r.doc_starts, r.segment_ends, strict=True)):
            first = r.segment_ends[i - 1] if i else 0
            assert r.position_ids[first:end] == list(range(end - first))
            found.setdefault(doc_id, []).append((start, r.input_ids[first:end]))
    for doc_id, text, _ in ODD_DOCUMENTS:
        if doc_id != 1:  # its row is there twice
            spelled = [i for _, ids in sorted(found[doc_id]) for i in ids]
            assert spelled == [*library.encode(text or "").ids, 2]
    assert pack_token_matrix(docs.limit(0), LOWER_CASE).count() == 0


@pytest.mark.parametrize("lexicon_size", [100_000, 40, 0])
def test_pieces_equal_the_library_for_any_lexicon(spark, lexicon_size):
    texts = [r.text for r in table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").select("text").collect()]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    library = SentencePieceProcessor(model_file=PIECES)
    got = {r.doc_id: r.ids for r in encode_documents(docs, PIECES, lexicon_size=lexicon_size).collect()}
    assert got == {i: library.encode(t or "") for i, t in enumerate(texts)}


def test_most_frequent_words_within_a_limit(spark):
    counts = spark.createDataFrame([("a", 9), ("b", 5), ("c", 5), ("d", 1)], "word string, n bigint")
    assert ["".join(sorted(r.word for r in most_frequent(counts, most).collect())) for most in range(6)] == ["", "a", "a", "abc", "abcd", "abcd"]


def test_pieces_equal_the_library_and_decode_again(spark):
    texts = ["", "  a  b", "hello world\nfoo  bar\t日本 😀x", "x" * 100 + " y", " ", "▁ a", "don't stop", "123   456", "trail  "]
    docs = spark.createDataFrame([*enumerate(texts), (90, None)], "doc_id bigint, text string")
    encoded = encode_documents(docs, PIECES)
    library = SentencePieceProcessor(model_file=PIECES)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {**{i: library.encode(t) for i, t in enumerate(texts)}, 90: []}
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, PIECES).collect()}
    assert decoded == {**{i: library.decode(library.encode(t)) for i, t in enumerate(texts)}, 90: ""}
    assert encode_documents(docs.limit(0), PIECES).count() == 0


def test_pieces_keep_repeated_rows(spark):
    rows = [(1, "a b a"), (1, "a b a"), (1, "b"), (None, "same"), (None, "same"), (None, "same"), (2, ""), (2, ""), (3, None)]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), PIECES)
    library = SentencePieceProcessor(model_file=PIECES)
    assert sorted(map(str, map(tuple, encoded.collect()))) == sorted(str((i, library.encode(t or ""))) for i, t in rows)
    assert decode_documents(encoded, PIECES).count() == len(rows)


def test_pieces_of_all_documents_decode_to_their_texts(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = table(spark, data, "documents").selectExpr("doc_id", "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32")
    got = document_pieces(spark, data).select("doc_id", "text_crc32")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_vocabulary_folder():
    assert vocabulary_path("a", "b") == os.path.join("b", "a")


def test_best_fit_equals_a_plain_search():
    draw = np.random.default_rng(4)
    for _ in range(200):
        capacity = int(draw.integers(5, 60))
        lengths = draw.integers(1, capacity + 1, int(draw.integers(1, 40))).tolist()
        rooms: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - n)
        packed = best_fit_decreasing(lengths, capacity)
        assert sorted(i for s in packed for i in s) == list(range(len(lengths)))
        assert sorted(capacity - sum(lengths[i] for i in s) for s in packed) == sorted(rooms)

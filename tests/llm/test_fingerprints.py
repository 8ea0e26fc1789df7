"""Similarity fingerprints and their components against plain comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gapatlas.llm.components import connected_components
from gapatlas.llm.similar_fingerprints import close_pairs, fingerprint, pairs_within, similar_documents
from odd_rows import ODD_DOCUMENTS, ODD_SCHEMA


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    found = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + size]), 42) for i in range(max(1, len(found) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: np.ndarray, radius: int) -> list[int]:
    """Each value's smallest place that steps of at most so many bits lead to."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    now = np.arange(len(values))
    while True:
        then = np.where(near, now[None, :], len(values)).min(axis=1)
        if (then == now).all():
            return now.tolist()
        now = then


def clustered(n: int, seed: int = 3) -> np.ndarray:
    """Made-up fingerprints, most of them a few bits from one of some centres."""
    draw = np.random.default_rng(seed)
    values = draw.integers(0, 2 ** 64, 12, dtype=np.uint64)[draw.integers(0, 12, n)]
    for _ in range(5):
        values = values ^ np.where(draw.random(n) < 0.7, np.uint64(1) << draw.integers(0, 64, n, dtype=np.uint64), np.uint64(0))
    return np.unique(np.concatenate([values, draw.integers(0, 2 ** 64, n // 4, dtype=np.uint64), np.zeros(1, np.uint64)]))


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one TWO three", "É à la CARTE\x0bfive six seven", "a b c d " * 40])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_find_all_pairs(radius):
    values = clustered(300)
    i, j = pairs_within(values[:70], values, radius)
    want = np.argwhere(np.bitwise_count(values[:70, None] ^ values[None, :]) <= radius)
    assert sorted(zip(i.tolist(), j.tolist(), strict=True)) == list(map(tuple, want.tolist()))


@pytest.mark.parametrize("largest_group", [16_384, 60])
def test_links_connect_what_lies_close(spark, largest_group):
    values = clustered(1500)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits bigint")
    links = close_pairs(prints, largest_group=largest_group)
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 4).count() == 0
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = [found.get(int(v), int(v)) for v in values.view(np.int64)]
    want = plain_components(values, 4)
    assert len(set(zip(groups, want, strict=True))) == len(set(groups)) == len(set(want))


def test_documents_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD_DOCUMENTS, ODD_SCHEMA)
    got = similar_documents(docs).collect()
    assert len(got) == len(ODD_DOCUMENTS)
    texts = {r[0]: r[1] for r in ODD_DOCUMENTS}
    assert all(r.bits % 2 ** 64 == plain_fingerprint(texts[r.doc_id]) for r in got)
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, None: None}
    assert similar_documents(docs.limit(0)).count() == 0

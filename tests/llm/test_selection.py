"""Sharding, quality rules, toxicity, near copies, licenses and nearest vectors."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapatlas.llm.license_scan import STATEMENTS, find_licenses
from gapatlas.llm.near_duplicates import near_duplicates, parity, sketch
from gapatlas.llm.nearest_vectors import distances, nearest_vectors
from gapatlas.llm.quality_rules import document_quality, labelled_counts, learn_rules, quality, text_counts
from gapatlas.llm.sharding import assign_shards
from gapatlas.llm.text import table
from gapatlas.llm.toxicity import FEATURES, WordKinds, document_toxicity, score_toxicity, text_features
from odd_rows import ODD_DOCUMENTS, ODD_SCHEMA

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_DOCUMENTS, ODD_SCHEMA)


def test_shards_grow_into_the_new_one_only(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    small, large = (assign_shards(docs, n).toPandas().set_index("doc_id").sort_index() for n in (7, 8))
    assert (small["size"] == 3).all()
    assert (small.grown_shard == large.shard).all()
    moved = small.shard != large.shard
    assert set(large.shard[moved]) == {7} and 350 < moved.sum() < 650
    for _, slots in small.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots))) and 450 < len(slots) < 700


def test_shards_of_odd_rows(odd):
    got = assign_shards(odd, 3).toPandas()
    assert len(got) == len(ODD_DOCUMENTS) and got.groupby("doc_id").shard.nunique().max() == 1
    assert got[got.doc_id == 3][["size", "text_crc32"]].values.tolist() == [[1, 0]]
    assert assign_shards(odd.limit(0), 3).count() == 0


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)})


def test_text_counts_by_hand(spark, odd):
    docs = odd.unionByName(table(spark, DATA, "documents").limit(150).selectExpr("doc_id", "text", "source AS score"))
    for r in docs.select("text", text_counts(F.col("text")).alias("c")).collect():
        text = r.text or ""
        found, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        assert (r.c.n_words, r.c.word_chars, r.c.n_symbols, r.c.n_dup_lines, r.c.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            repeated_words(found))


def test_quality_rules_keep_good_held_out_documents(spark):
    labels = table(spark, DATA, "labels").where("crc32(CAST(doc_id AS STRING)) % 5 = 0")
    got = document_quality(spark, DATA).where("NOT base_failed").join(labels, "doc_id").toPandas()
    assert got.kept[got.quality == 1].mean() > 0.95
    assert got.kept[got.quality == 0].mean() < 0.5


def test_without_bad_examples_only_the_base_rule_rejects(spark, odd):
    labels = spark.createDataFrame([(1, 1), (5, None)], "doc_id bigint, quality int")
    rules = learn_rules(labelled_counts(odd, labels))
    assert rules.rules == ()
    got = odd.select("doc_id", quality(F.col("text"), rules).alias("q")).select("doc_id", "q.*").toPandas()
    assert not got.kept.any() and got.base_failed.all()


def test_toxicity_finds_held_out_documents(spark):
    got = document_toxicity(spark, DATA).join(table(spark, DATA, "labels"), "doc_id").toPandas()
    held = got[got.held_out]
    assert got.score.between(0, 1).all()
    assert (held.predicted == held.toxic).mean() > 0.95
    assert held.predicted[held.toxic == 0].mean() < 0.03


def test_toxicity_of_odd_rows(spark, odd):
    labels = table(spark, DATA, "labels")
    learned = table(spark, DATA, "documents").selectExpr("doc_id + 1000 AS doc_id", "text", "source AS score")
    docs = odd.unionByName(learned)
    scored = score_toxicity(docs, labels.selectExpr("doc_id + 1000 AS doc_id", "toxic"))
    assert scored.count() == docs.count() and scored.where("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    assert scored.select("row.*").columns == odd.columns
    assert {r.score for r in score_toxicity(odd, labels.limit(0)).collect()} == {0.0}


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    """By comparing all pairs; every set's smallest reachable id."""
    lead = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(lead[a], lead[b])
            changed |= (lead[a], lead[b]) != (low, low)
            lead[a] = lead[b] = low
    return lead


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_equal_brute_force(spark, size):
    """Chains of edited copies, made up so that the ends of a chain are no longer alike."""
    pick = np.random.default_rng(4)
    rows, words = [], []
    for i in range(400):
        if i % 12 == 0:
            words = [f"w{n}" for n in pick.integers(0, 3000, pick.integers(1, 90))]
        elif i % 12 > 1:
            words = words.copy()
            words[pick.integers(len(words))] = f"new{i}"
        rows.append((int((i * 37) % 400), " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=size).collect()
    sets = {}
    for i, text in rows:
        w = text.split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))}
    lead = components(sets, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), lead[i], lead[i] == i) for i, s in sets.items()}


def test_near_copies_of_odd_rows(odd):
    got = near_duplicates(odd, shingle_words=2)
    rows = sorted({(r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got.collect()})
    assert got.count() == len(ODD_DOCUMENTS)
    assert rows == [(0, 4, None, True), (1, 3, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True),
                    (5, 1, 5, True), (6, 1, 6, True)]
    assert near_duplicates(odd.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets_overlap():
    pick = np.random.default_rng(2)
    for n in (1, 5, 40, 900):
        items = pick.integers(0, 2**63, n).astype(np.uint64)
        assert (sketch(items) == sketch(items[::-1])).all()
    shares = []
    for _ in range(60):
        items = pick.integers(0, 2**63, 500).astype(np.uint64)
        shares.append((sketch(items[:450]) == sketch(items[50:])).mean())
    assert abs(np.mean(shares) - 0.8) < 0.02


def test_parity_bits_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size in (1, 50, 5000):
        items = np.unique(rng.integers(0, 2**63, 2 * size, dtype=np.uint64))
        a, b = items[:size], items[size // 2:]
        apart = len(np.setxor1d(a, b))
        assert np.bitwise_count(parity(a) ^ parity(b)).sum() <= apart
        assert not (parity(a) ^ parity(a)).any()


def test_licenses_are_found_anywhere_in_a_text(spark, odd):
    filler = "some other words that say nothing of rights " * 20
    rows = [(i, f"{filler[:40 * i]} {s.upper()}. {filler}") for i, s in enumerate(STATEMENTS.values())]
    docs = spark.createDataFrame([*rows, (90, filler), (91, "the license of the version")], "doc_id bigint, text string")
    got = {(r.doc_id, r.license) for r in find_licenses(docs).collect() if r.containment == 1}
    assert got == set(enumerate(STATEMENTS))
    assert find_licenses(odd).count() == 0 and find_licenses(odd, {"none": ""}).count() == 0


def test_license_texts_and_headers_are_found(spark):
    """Beginnings of license texts and file headers; the names in them are made up for the test."""
    gnu = """This {0} is free software{1} you can redistribute it and/or modify
        # it under the terms of the GNU {2} as published by
        # the Free Software Foundation{1} either version {3} of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 2. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
    texts = [
        ("All-Rights-Reserved", "Some text.\n(c) 2020 Jo Example. All rights reserved.\nMore text."),
        ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including the rights to use"""),
        ("MIT", "The code is licensed under the MIT license."),
        ("GPL-3.0", gnu.format("program", ":", "General Public License", "3")),
        ("GPL-2.0", gnu.format("program", ";", "General Public License", "2")),
        ("LGPL-2.1", gnu.format("library", ";", "Lesser General Public License", "2.1")),
        ("AGPL-3.0", gnu.format("program", ":", "Affero General Public License", "3")),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation"),
        ("Apache-2.0", "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/"),
        ("BSD BSD-2-Clause", bsd + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
        ("BSD BSD-3-Clause", bsd + """3. Neither the name of the copyright holder nor the names of its contributors may be used to
            endorse or promote products derived from this software without specific prior written permission."""),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-NC-ND-3.0", "see https://creativecommons.org/licenses/by-nc-nd/3.0/"),
        ("", "You have rights, reserved for all."),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string")
    got = {(r.doc_id, r.license) for r in find_licenses(docs).collect()}
    assert got == {(i, name) for i, (names, _) in enumerate(texts) for name in names.split()}


def test_similar_licenses_are_told_apart(spark):
    """Statements made up for the test that differ in one word or number."""
    start = "This work is licensed under the GNU"
    texts = {
        "GPL-2.0": [f"{start} General Public License, version 2."],
        "GPL-3.0": [f"{start} General Public License, version 3."],
        "LGPL-3.0": [f"{start} Lesser General Public License, version 3."],
        "AGPL-3.0": [f"{start} Affero General Public License, version 3."],
        "": [f"{start} General Public License, version 1."],
        "GPL-2.0 LGPL-3.0": [f"{start} General Public License, version 2. {start} Lesser General Public License, version 3."],
    }
    docs = spark.createDataFrame([(k, t) for k, v in texts.items() for t in v], "doc_id string, text string")
    got = {(r.doc_id, r.license) for r in find_licenses(docs).collect()}
    assert got == {(k, name) for k in texts for name in k.split()}


def test_nearest_vectors_recall_and_odd_vectors(spark):
    pick = np.random.default_rng(6)
    points = pick.normal(size=(3000, 24)).astype(np.float32)
    points[5] = points[4]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0] * 3), (9004, [None] * 24), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + odd + [(0, points[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = nearest_vectors(vectors, F.col("vec_id") % 50 == 4).toPandas()
    hits = 0
    for q, found in got.groupby("query_id"):
        far = distances(points, points[q])
        far[q] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        found = found.sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 11))
        assert np.allclose(found.score, far[found.vec_id], atol=0)
        hits += len(set(best) & set(found.vec_id))
    assert len(got) == 600 and hits >= 0.9 * 600
    assert got[(got.query_id == 4) & (got["rank"] == 1)][["vec_id", "score"]].values.tolist() == [[5, 0]]
    few = nearest_vectors(vectors.where("vec_id < 4"), F.col("vec_id") == 1)
    assert few.count() == 3 and nearest_vectors(vectors.where("vec_id >= 9000"), F.lit(True)).count() == 0


def test_shards_equal_plain_jump_hashing(spark):
    """A key visits shards in rising order; from each it jumps to floor((b + 1) / u) of that shard's draw."""
    keys = spark.range(300).selectExpr("id AS doc_id", "'x' AS text", "transform(sequence(0, 12), b -> xxhash64(id, CAST(b AS BIGINT))) AS draws")
    got = {n: {r.doc_id: (r.shard, r.grown_shard) for r in assign_shards(keys, n).collect()} for n in (1, 5, 12)}
    for key, _, draws in keys.collect():
        for n in got:
            homes = []
            for shards in (n, n + 1):
                at = following = 0
                while following < shards:
                    at = following
                    following = int((at + 1) / (((draws[at] % 2 ** 64 >> 33) + 1) / 2 ** 31))
                homes.append(at)
            assert got[n][key] == tuple(homes)


def test_toxicity_features_by_hand():
    kinds = WordKinds(frozenset({"grob", "mean"}))
    got = dict(zip(FEATURES, text_features("YOU are Mean! So m3an, grobian.", kinds), strict=True))
    assert got == pytest.approx({"lexicon_density": 3 / 6, "lexicon_words": 3, "different_lexicon_words": 2, "disguised_density": 1 / 6,
                                 "near_second_person": 1, "capital_share": 5 / 22, "exclamation_share": 1 / 6, "punctuation_share": 2 / 6})
    assert text_features("Это просто тихий текст без знаков", kinds)[5:] == [1 / 28, 0, 0]
    assert text_features("\ud800", kinds)[5:] == text_features(None, kinds)[5:] == [0, 0, 0]


def test_licenses_equal_a_plain_search(spark):
    """A statement is stated where a run of words twice as long holds 80 % of its runs of three."""
    known = {"A": "free to use and to share with all who ask for it", "B": "no rights are given to anyone by this text at all"}
    said = [known["A"].split(), known["B"].split(), "some other words that are put between the statements here".split()]
    texts = []
    for seed in range(60):
        draw = np.random.default_rng(seed)
        found = [w if draw.random() > 0.04 else "changed" for part in draw.integers(0, 3, 5) for w in said[part]]
        texts.append(" ".join(found))
    got = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"), known).collect()}
    want = set()
    for i, text in enumerate(texts):
        runs = [tuple(text.split()[k:k + 3]) for k in range(len(text.split()) - 2)]
        for name, statement in known.items():
            wanted = [tuple(statement.split()[k:k + 3]) for k in range(len(statement.split()) - 2)]
            windows = (runs[k:k + 2 * len(wanted)] for k in range(0, len(runs), len(wanted)))
            want |= {(i, name) for w in windows if 10 * len(set(w) & set(wanted)) >= 8 * len(set(wanted))}
    assert got == want and 20 < len(want) < 120

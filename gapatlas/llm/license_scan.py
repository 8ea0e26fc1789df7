"""License statements in documents, found by MinHash bands and confirmed by exact containment.

Overlapping windows of words, sized to each length of statement, are sketched like the
statements themselves; those that share a band are compared on all their shingles.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas.llm.text import column, let, table

#: Statements by which works announce their license, under the SPDX identifier of the license if it has one.
#: Words in brackets tell it from similar licenses and must follow each other in the document exactly.
STATEMENTS = {
    "AGPL-3.0": "This work is licensed under the [GNU Affero General Public License, version 3]",
    "All-Rights-Reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0]",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under [CC BY 4.0]",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4.0]",
    "CC-BY-SA-4.0": "Licensed under [CC BY-SA 4.0]",
    "GPL-2.0": "This work is licensed under the [GNU General Public License, version 2]",
    "GPL-3.0": "This work is licensed under the [GNU General Public License, version 3]",
    "LGPL-2.1": "This work is licensed under the [GNU Lesser General Public License, version 2.1]",
    "LGPL-3.0": "This work is licensed under the [GNU Lesser General Public License, version 3]",
    "MIT": "Released under [the MIT License]",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
}
_GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "AGPL", "3", "19 November 2007"),
    "GPL-2.0": ("GNU General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "GPL", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "LGPL", "3", "29 June 2007"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Wording of license texts and of usual file headers, in addition to STATEMENTS. License texts also name
#: other licenses, so the GNU titles carry their dates.
WORDINGS = {
    **{key: (
        f"[{name} Version {version}, {date}]",
        f"under the terms of the [{name} as published by the Free Software Foundation, either version {version}] of the License",
        f"under the terms of the [{name} as published by the Free Software Foundation, version {version}] of the License",
        f"under the terms of the [{name} version {version} as published] by the Free Software Foundation",
        f"[under the {name} version {version}]", f"[under the {name} v{version}]", f"[under the terms of the {name} version {version}]",
        f"[under the GNU {short} version {version}]", f"[under the GNU {short}v{version}]", f"[under the {short}v{version}]",
        f"[licensed under {short}v{version}]", f"[SPDX-License-Identifier: {key}]",
    ) for key, (name, short, version, date) in _GNU.items()},
    **{f"CC-{short}-{version}": (
        f"[Creative Commons {name} {version}]", f"[{name} {version} International]", f"[under CC {short} {version}]",
        f"[under a CC {short} {version}]", f"[under the CC {short} {version}]", f"[creativecommons.org/licenses/{short}/{version}]",
        f"[SPDX-License-Identifier: CC-{short}-{version}]",
    ) for short, name in _CREATIVE_COMMONS.items() for version in ("2.0", "2.5", "3.0", "4.0")},
    "Apache-2.0": (
        "[Apache License Version 2.0, January 2004]", "[under the Apache License, Version 2.0]", "[under the Apache License 2.0]",
        "[under the Apache 2.0 License]", "[SPDX-License-Identifier: Apache-2.0]",
    ),
    "BSD-2-Clause": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided [with the distribution. This software is provided by]",
        "[under the BSD 2-Clause License]", "[SPDX-License-Identifier: BSD-2-Clause]",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
        "[under the BSD 3-Clause License]", "[SPDX-License-Identifier: BSD-3-Clause]",
    ),
    "CC0-1.0": ("[CC0 1.0 Universal]", "[creativecommons.org/publicdomain/zero/1.0]", "[SPDX-License-Identifier: CC0-1.0]"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee is hereby granted, "
        "provided that the above copyright notice] and this permission notice appear in all copies",
        "[under the ISC License]", "[SPDX-License-Identifier: ISC]",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy [of this software and associated documentation "
        'files (the "Software"), to deal in the Software] without restriction',
        "[under the MIT License]", "[licensed under MIT]", "[SPDX-License-Identifier: MIT]",
    ),
    "MPL-2.0": (
        "[Mozilla Public License Version 2.0 1. Definitions]", "[under the Mozilla Public License 2.0]",
        "[under the Mozilla Public License, version 2.0]", "[SPDX-License-Identifier: MPL-2.0]",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain", "[SPDX-License-Identifier: Unlicense]"),
}
SHINGLE_WORDS = 3
CONTAINED_PERCENT = 80
#: Each band is one minimum. A window is twice as long as its statement, so their similarity is
#: 0.3 or more where the window holds 80 % of it, and all bands miss with a probability under 0.7 ** 32, or 1 in 90,000.
BANDS = 32


def _shingles(text: Column) -> Column:
    """Hashes of all runs of three words in order; words are letters and digits in lower case."""
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return let(found, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(w, i + n) for n in range(1, SHINGLE_WORDS)])))


def _bands(items: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(items, lambda x: F.xxhash64(x, band))).alias("least")))


def find_licenses(docs: DataFrame, statements: dict[str, str | tuple[str, ...]] | None = None, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``first_word`` for each license that a document states.

    ``statements`` holds one or more for each license, in place of STATEMENTS and WORDINGS.
    A statement is found where a window holds ``CONTAINED_PERCENT`` of its shingles or more, and
    its words in brackets, if three or more, in a row; ``first_word`` is the earliest such window. Documents without one, empty and NULL ones among
    them, give no row. A text can state several: those of the BSD licenses state BSD too, and often
    reserve all rights before they grant some. Rows with equal ids count as one document. Statements need three words.
    Other columns play no part.

    Documents without any shingle of a statement's brackets, or of a statement without them, cannot
    hold one and are not sketched.
    """
    spark = docs.sparkSession
    given = [statements] if statements else [STATEMENTS, WORDINGS]
    pairs = {(name, s) for part in given for name, known in part.items() for s in ([known] if isinstance(known, str) else known)}
    known = spark.createDataFrame(sorted(pairs), "license string, statement string")
    items, name = _shingles(F.col("statement")), _shingles(F.regexp_extract("statement", r"\[(.*?)\]", 1))
    known = known.select("license", F.size(items).alias("size"), F.array_distinct(items).alias("wanted"), name.alias("name")).where("size > 0")
    templates = known.collect()  # the statements given by the caller
    if not templates:
        return docs.select(column(docs, doc_id).alias("doc_id"), F.lit("").alias("license"), F.lit(0.0).alias("containment"),
                           F.lit(0).alias("first_word")).where(F.lit(False))
    keys: dict[int, set[int]] = defaultdict(set)
    for t in templates:
        keys[t["size"]].update(t["name"] or t["wanted"])
    every = F.array(*[F.lit(k) for k in sorted(set().union(*keys.values()))])
    sizes = F.array(*[F.struct(F.lit(n).alias("size"), F.array(*[F.lit(k) for k in sorted(keys[n])]).alias("keys")) for n in sorted(keys)])

    rows = docs.select(column(docs, doc_id).alias("doc_id"), _shingles(column(docs, text)).alias("items"))
    rows = rows.where(F.arrays_overlap("items", every))
    sized = rows.select("doc_id", "items", F.inline(sizes)).where(F.arrays_overlap("items", "keys"))
    windows = sized.select("doc_id", "size", "items", "keys", F.explode(F.sequence(F.lit(0), F.size("items") - 1, F.col("size"))).alias("first_word"))
    windows = windows.withColumn("window", F.slice("items", F.col("first_word") + 1, 2 * F.col("size")))
    windows = windows.where(F.arrays_overlap("window", "keys")).select("doc_id", "size", "first_word", "window")
    marked = known.select("license", "wanted", "name", "size", F.explode(_bands(F.col("wanted"))).alias("key"))
    found = windows.withColumn("key", F.explode(_bands(F.col("window")))).join(F.broadcast(marked), ["size", "key"])
    found = found.where(F.exists(F.sequence(F.lit(1), F.size("window")), lambda i: F.slice("window", i, F.size("name")) == F.col("name")))
    share = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    return (found.withColumn("containment", share).where(100 * F.col("containment") >= CONTAINED_PERCENT)
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that the documents state, for deciding what may be trained on."""
    return find_licenses(table(spark, data_dir, "documents"))

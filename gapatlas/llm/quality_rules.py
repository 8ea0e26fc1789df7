"""Quality rules learned from labelled documents, as an ordered list of threshold rules.

Sequential covering finds one rule after another. A rule is a conjunction of thresholds on
text statistics: it grows on two thirds of the labelled documents by the threshold with the
best information gain, is pruned on the other third, and the documents that it covers
leave before the next rule is sought. The list becomes one conditional Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas.llm.text import column, let, table, words
from gapatlas.storage import stage_table

#: Documents below this many words, or with more than this percentage of repeated words, fail whatever the rules say.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Up to this many different repeated windows are looked up one by one; beyond it, windows are sorted with their places.
FEW_REPEATS = 16
#: Rules are learned from at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
WINDOW = 3

def _share(part: str, of: str) -> Callable[[Column], Column]:
    return lambda c: c[part] / F.greatest(c[of], F.lit(1))


#: What the rules may test, computed from a struct of text_counts.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "symbol_share": _share("n_symbols", "word_chars"),
    "mean_word_length": _share("word_chars", "n_words"),
    "shout_share": _share("n_exclamations", "n_words"),
    "repeat_share": _share("n_repeat_words", "n_words"),
    "duplicate_line_share": _share("n_dup_lines", "n_lines"),
}


def _covered(starts: Column) -> Column:
    """Number of words that lie in at least one of the windows with these ascending starts."""
    lengths = F.transform(starts, lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def repeated_window_words(tokens: Column) -> Column:
    """Number of words in windows of three words that occur twice or more in the text."""

    def starts_by_lookup(keys: Column, repeated: Column) -> Column:
        places = F.transform(keys, lambda k, i: F.when(F.array_contains(repeated, k), i))
        return F.array_compact(places)

    def starts_by_sorting(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("start"))))
        return let(placed, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda r, i: (F.get(rows, i - 1)["key"].eqNullSafe(r["key"]))
                     | (F.get(rows, i + 1)["key"].eqNullSafe(r["key"]))), lambda r: r["start"])))

    def of_keys(keys: Column) -> Column:
        repeated = let(F.sort_array(keys), lambda s: F.array_distinct(
            F.filter(s, lambda k, i: F.get(s, i - 1).eqNullSafe(k))))
        return let(repeated, lambda r: F.when(F.size(r) == 0, F.lit(0)).otherwise(let(
            F.when(F.size(r) <= FEW_REPEATS, starts_by_lookup(keys, r)).otherwise(starts_by_sorting(keys)), _covered)))

    keys = F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return let(keys, of_keys)


def text_counts(text: Column) -> Column:
    """Struct of the counts that rules and statistics use, all 0 for a NULL text."""
    whole = F.coalesce(text, F.lit(""))

    def of_words(tokens: Column) -> Column:
        worded = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(worded, lambda lines: F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated_window_words(tokens).cast("bigint").alias("n_repeat_words"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.regexp_count(whole, F.lit("!")).cast("bigint").alias("n_exclamations")))

    return let(words(text), of_words)


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    cut: float

    def holds(self, counts: Column) -> Column:
        value = STATISTICS[self.statistic](counts)
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document that meets all thresholds of one of them is rejected."""

    rules: tuple[tuple[Threshold, ...], ...]

    def keeps(self, counts: Column) -> Column:
        """One conditional expression: false from the first rule that holds, true if none does."""
        cases = F
        for rule in self.rules:
            cases = cases.when(reduce(and_, [t.holds(counts) for t in rule]), F.lit(False))
        return cases.otherwise(F.lit(True)) if self.rules else F.lit(True)

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules) or "keep all"


def learn_rules(examples: DataFrame, cuts: int = 16, max_rules: int = 6, max_thresholds: int = 3,
                min_precision: float = 0.9, min_covered: int = 3) -> DecisionList:
    """A decision list from rows of ``counts`` and ``bad``, true for documents to reject.

    Rows with a NULL in ``bad`` are left out. Statistics are cut halfway between
    ``cuts`` quantiles of either label, and documents are counted by
    their intervals first: each search step is a small aggregation of those counts. Without
    bad examples the list is empty.
    """
    names = list(STATISTICS)
    rows = examples.where("bad IS NOT NULL").select(
        "bad", (F.pmod(F.xxhash64("counts"), F.lit(3)) < 2).alias("grow"),
        *[value(F.col("counts")).alias(n) for n, value in STATISTICS.items()])
    rows = stage_table(rows, "quality-examples")
    shares = [i / cuts for i in range(cuts + 1)]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(n, shares, 10_000).alias(n) for n in names]).collect()
    seen = {n: sorted({c for r in found for c in r[n] or ()}) for n in names}
    points = {n: [(a + b) / 2 for a, b in pairwise(values)] for n, values in seen.items()}

    def interval(name: str) -> Column:
        edges = F.array(*[F.lit(c) for c in points[name]]).cast("array<double>")
        return F.size(F.filter(edges, lambda c: c < F.col(name))).alias(name)

    cells = stage_table(rows.groupBy("bad", "grow", *[interval(n) for n in names]).count().coalesce(1), "quality-cells")

    def test(t: Threshold) -> Column:
        rank = points[t.statistic].index(t.cut)
        return F.col(t.statistic) > rank if t.above else F.col(t.statistic) <= rank

    def sums(part: DataFrame) -> tuple[int, int]:
        got = part.agg(F.sum(F.when(F.col("bad"), F.col("count"))), F.sum(F.when(~F.col("bad"), F.col("count")))).first()
        return got[0] or 0, got[1] or 0

    def best_threshold(part: DataFrame, bad: int, good: int) -> tuple[float, Threshold | None]:
        """By gain: covered bad documents times the rise in the log of the precision."""
        each = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("at")) for n in names]))
        counts: dict[str, dict[int, list[int]]] = {n: {} for n in names}
        for r in part.select("bad", "count", each.alias("s")).groupBy("s.name", "s.at", "bad").sum("count").collect():
            counts[r[0]].setdefault(r[1], [0, 0])[0 if r[2] else 1] = r[3]
        best: tuple[float, Threshold | None] = (0.0, None)
        for name, by in counts.items():
            low = [0, 0]
            for rank, cut in enumerate(points[name]):
                low = [a + b for a, b in zip(low, by.get(rank, (0, 0)), strict=True)]
                for above, (p, q) in ((False, low), (True, (bad - low[0], good - low[1]))):
                    if p >= min_covered and (p, q) != (bad, good):
                        gain = p * (math.log2((p + 1) / (p + q + 2)) - math.log2((bad + 1) / (bad + good + 2)))
                        best = max(best, (gain, Threshold(name, above, cut)), key=lambda b: b[0])
        return best

    rules: list[tuple[Threshold, ...]] = []
    left = cells
    while len(rules) < max_rules:
        part, rule = left.where("grow"), []
        bad, good = sums(part)
        while bad >= min_covered and good and len(rule) < max_thresholds:
            _, t = best_threshold(part, bad, good)
            if t is None:
                break
            rule.append(t)
            part = part.where(test(t))
            bad, good = sums(part)
        if not rule:
            break
        held, worth = left.where("NOT grow"), []
        for t in rule:  # prune: keep the shortest beginning that is best on the other third
            held = held.where(test(t))
            p, q = sums(held)
            worth.append(((p - q) / (p + q) if p + q else -1.0, p / max(1, p + q), p + q))
        size = max(range(len(rule)), key=lambda i: (round(worth[i][0], 3), -i)) + 1
        _, precision, covered = worth[size - 1]
        if precision < min_precision or not covered:
            break
        rules.append(tuple(rule[:size]))
        left = left.where(~reduce(and_, [test(t) for t in rule[:size]]))
    return DecisionList(tuple(rules))


def _base_failed(c: Column) -> Column:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])


def labelled_counts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``counts`` and ``bad`` of up to ``most`` labelled documents, those that the base rule passes.

    A fifth of the documents, by the CRC-32 of their id, is held out.
    """
    known = labels.where("quality IS NOT NULL AND crc32(CAST(doc_id AS STRING)) % 5 != 0").select(
        F.col("doc_id").alias("labelled"), (F.col("quality") == 0).alias("bad"))
    known = known.orderBy(F.xxhash64("labelled"), "labelled", "bad").limit(most)
    texts = docs.select(column(docs, "doc_id").alias("doc_id"), column(docs, "text").alias("text"))
    counted = texts.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select(text_counts(F.col("text")).alias("counts"), "bad")
    # Written first, as Spark would otherwise move the condition below the join and count all texts.
    return stage_table(counted, "quality-counts").where(~_base_failed(F.col("counts")))


def quality(text: Column, rules: DecisionList) -> Column:
    """Struct of ``counts``, ``base_failed`` and ``kept`` for a text.

    ``base_failed`` marks texts with too few words or mostly repeated ones, empty and NULL
    texts among them; the others are kept unless a rule rejects them.
    """

    def judged(c: Column) -> Column:
        failed = _base_failed(c)
        return F.struct(c.alias("counts"), failed.alias("base_failed"), (~failed & rules.keeps(c)).alias("kept"))

    return let(text_counts(text), judged)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of all documents and whether the learned rules keep each of them."""
    docs = table(spark, data_dir, "documents")
    rules = learn_rules(labelled_counts(docs, table(spark, data_dir, "labels")))
    return docs.select("doc_id", quality(F.col("text"), rules).alias("q")).select(
        "doc_id", "q.counts.n_words", "q.counts.word_chars", "q.counts.n_symbols", "q.counts.n_dup_lines",
        "q.counts.n_repeat_words", "q.base_failed", "q.kept")

"""Quality rules whose cutoffs are proven on labelled documents.

A rule rejects documents whose statistic is above a cutoff.  Half of a stratum's
labelled documents choose the cutoffs and put the rules in order of what they gain.
The other half is held out: an exact binomial test on its good documents must show
that the rules, taken together, reject few of them.  Rules are added one by one until
a test fails, so no further correction is needed within a stratum; the level is
corrected for the number of strata.  So with the chosen confidence, no stratum loses
more than the allowed share of its good documents, whatever the number of rules.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.llm.texts import byte_texts, pieces, saved

#: Statistic of each rule, a share of two others, and its possible cutoffs.
RULES = {
    "n_symbols / n_words": (0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "n_repeat_words / n_words": (0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5),
    "n_dup_lines / n_lines": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7),
    "word_chars / n_words": (6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0),
}
#: Most of a stratum's good documents that the rules may reject together, and the chance
#: that they reject more in any stratum.
FALSE_REJECTION, ERROR = 0.05, 0.05
CHOSEN = "stratum string, cutoffs array<double>, turns array<int>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.sort((hashed[:-2] * np.uint64(3) + hashed[1:-1]) * np.uint64(5) + hashed[2:])
    if not (mixed[1:] == mixed[:-1]).any():
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(windows) + shift] |= again
    return int(covered.sum())


def describe(text: bytes) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text."""
    words = text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip())
    return (len(words), len(b"".join(words).decode()),
            len(text) - len(text.translate(None, b"#*$%&|<>")),
            lines.total() - len(lines), repeated_words(words), lines.total())


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the statistics of each document's whole text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text"):
            found = np.array([describe(t) for t in byte_texts(batch.column("_text"))], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep],
                 *[pa.array(column) for column in found.reshape(-1, len(STATISTICS)).T]],
                [*keep, *STATISTICS])

    schema = docs.select(*keep).schema
    for name in STATISTICS:
        schema = schema.add(name, "long")
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(read, schema)


def binomial_tail(n: int, k: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), added up from k down until nothing more
    counts, which takes few steps however large n is."""
    if k >= n or k > n * p + 8 * math.sqrt(n * p * (1 - p)) + 8:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    for i in range(k, -1, -1):
        total += term
        if i < n * p and term < total * 1e-17:
            break
        term *= i / (n - i + 1) * (1 - p) / p
    return min(1.0, total)


def choose_cutoff(cutoffs: tuple[float, ...], good: int, good_above: list[int], bad: int,
                  bad_above: list[int]) -> tuple[float, float]:
    """The gain and the value of the cutoff that best tells bad documents from good ones,
    among those that reject no more than ``FALSE_REJECTION`` of the good, however rare
    the junk is that it finds; the most lenient of equals.  (0, infinity) without one."""
    best = (0.0, math.inf)
    for cutoff, k, b in zip(cutoffs, good_above, bad_above):
        if good and bad and k <= FALSE_REJECTION * good:
            gain = b / bad - k / good
            if gain > 0 and gain >= best[0]:
                best = (gain, cutoff)
    return best


def proven_rules(good: int, rejected: list[int], level: float) -> int:
    """How many rules hold: ``rejected`` are the good documents, of ``good``, that the
    first rule, the first two and so on reject."""
    for number, k in enumerate(rejected):
        if not good or binomial_tail(good, k, FALSE_REJECTION) > level:
            return number
    return len(rejected)


def over(rule: str, cutoff: Column) -> Column:
    """Whether a document's statistic is above the cutoff; never without a cutoff."""
    return F.coalesce(F.try_divide(*rule.split(" / ")) > cutoff, F.lit(False))


def choose_rules(labelled: DataFrame) -> DataFrame:
    """Cutoffs of all rules for each stratum (infinite where a rule is of no use), and
    each rule's turn, by falling gain."""
    above = [F.sum(over(rule, F.lit(c)).cast("long")).alias(f"above_{r}_{i}")
             for r, (rule, cutoffs) in enumerate(RULES.items()) for i, c in enumerate(cutoffs)]
    counts = labelled.groupBy("stratum", "good").agg(F.count(F.lit(1)).alias("n"), *above)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        sides = {bool(r.good): r for r in group.itertuples()}
        found = []
        for r, cutoffs in enumerate(RULES.values()):
            args = [(row.n, [getattr(row, f"above_{r}_{i}") for i in range(len(cutoffs))]) if row
                    else (0, [0] * len(cutoffs)) for row in map(sides.get, (True, False))]
            found.append(choose_cutoff(cutoffs, *args[0], *args[1]))
        order = sorted(range(len(found)), key=lambda r: -found[r][0])
        return pd.DataFrame({"stratum": [group["stratum"].iloc[0]],
                             "cutoffs": [[cutoff for _, cutoff in found]],
                             "turns": [[order.index(r) + 1 for r in range(len(found))]]})

    return counts.groupBy("stratum").applyInPandas(
        choose, CHOSEN)


def first_turn() -> Column:
    """The turn of the first rule that rejects a document; null if none does."""
    return F.least(*[F.when(over(rule, F.col("cutoffs")[r]), F.col("turns")[r])
                     for r, rule in enumerate(RULES)])


def counts_by_turn(labelled: DataFrame, chosen: DataFrame) -> DataFrame:
    """Of each stratum's good and bad documents, how many each turn is the first to reject."""
    turn = F.coalesce(first_turn(), F.lit(0))
    return labelled.join(chosen, "stratum").groupBy("stratum", "good").agg(
        F.count(F.lit(1)).alias("n"), F.first("cutoffs").alias("cutoffs"),
        F.first("turns").alias("turns"),
        F.array(*[F.sum((turn == n).cast("long")) for n in range(1, len(RULES) + 1)]).alias("first"))


def drop_idle_rules(chosen: DataFrame, labelled: DataFrame) -> DataFrame:
    """Leave out rules that find little junk beyond what the rules before them find, and
    as many good documents."""

    def drop(group: pd.DataFrame) -> pd.DataFrame:
        sides = {bool(good): first / n for good, first, n in
                 zip(group["good"], group["first"], group["n"])}
        gain = sides.get(False, np.zeros(len(RULES))) - sides.get(True, np.zeros(len(RULES)))
        row = group.iloc[0]
        cutoffs = [c if gain[t - 1] > 0 else math.inf for c, t in zip(row["cutoffs"], row["turns"])]
        return pd.DataFrame({"stratum": [row["stratum"]], "cutoffs": [cutoffs],
                             "turns": [row["turns"]]})

    return counts_by_turn(labelled, chosen).groupBy("stratum").applyInPandas(drop, CHOSEN)


def prove_rules(chosen: DataFrame, held_out: DataFrame, level: float) -> DataFrame:
    """The chosen rules of each stratum that hold on its held-out good documents: stratum,
    cutoffs, infinite for rules that don't.  Strata in which none holds are left out."""
    def prove(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        held = proven_rules(row["n"], np.cumsum(row["first"]).tolist(), level)
        cutoffs = [c if t <= held else math.inf for c, t in zip(row["cutoffs"], row["turns"])]
        return pd.DataFrame({"stratum": [row["stratum"]], "cutoffs": [cutoffs]})[
            [min(cutoffs) < math.inf]]

    return counts_by_turn(held_out.where("good"), chosen).groupBy("stratum").applyInPandas(
        prove, "stratum string, cutoffs array<double>")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Keep or reject documents.

    Returns doc_id, the statistics, base_failed (under 50 words, or over half of
    them in repeated windows) and kept.  The base rules come first; then those of
    ``RULES`` that are proven on the labelled documents which are left.  A null text
    counts as empty, a null stratum is one of its own, and documents are kept
    where their stratum has too few labels to show that a cutoff is safe.  Repeated
    rows are judged alike; a doc_id with several labels is good if all of them are.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    keyed = docs.select("doc_id", "text", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"))
    rows = saved(text_statistics(keyed, ["doc_id", "stratum"]).withColumn("base_failed", base))
    known = labels.where("quality is not null").groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(42)), F.lit(2)) == 0
    labelled = saved(rows.where(~F.col("base_failed")).join(known, "doc_id")
                     .withColumn("held_out", held_out).drop("doc_id", "base_failed"))
    strata = max(1, labelled.select("stratum").distinct().count())
    # a stratum with a cutoff has dozens of labelled documents, so there are few of them
    choosing = labelled.where("not held_out")
    chosen = drop_idle_rules(choose_rules(choosing), choosing)
    found = F.broadcast(saved(prove_rules(chosen, labelled.where("held_out"), ERROR / strata)))
    rejected = reduce(or_, [over(rule, F.col("cutoffs")[r]) for r, rule in enumerate(RULES)])
    return rows.join(found, "stratum", "left").select(
        "doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))

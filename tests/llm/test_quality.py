import math
import random

import pytest

from callstream.llm import quality

WHITE = " \t\n\v\f\r"


def describe_by_hand(text):
    text = text or ""
    words = "".join(" " if c in WHITE else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            repeated, len(inside), len(lines))


def test_statistics(odd_docs):
    texts = [r["text"] for r in odd_docs.collect() if len(r["text"] or "") < 1000]
    texts += ["a b c a b c", "a b c d a b c d x", "a a a a", "x\ny\nx\n x\nx ", "b a b a b"]
    assert [quality.describe((t or "").encode()) for t in texts] == list(map(describe_by_hand, texts))


def test_binomial_tail_is_exact():
    for n, k, p in [(10, 0, 0.05), (50, 3, 0.05), (20, 19, 0.9), (5, 5, 0.5), (400, 30, 0.05),
                    (400, 90, 0.05), (300, 0, 0.05)]:
        want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.binomial_tail(n, k, p) == pytest.approx(want)
    assert quality.binomial_tail(10**9, 5 * 10**7, 0.05) == pytest.approx(0.5, abs=1e-3)


def test_cutoff_spares_good_documents():
    choose = lambda good, bad: quality.choose_cutoff((1, 2, 3), 500, good, 100, bad)[1]
    assert choose([0, 0, 0], [100, 90, 90]) == 1
    assert choose([0, 0, 0], [90, 90, 10]) == 2  # the more lenient of equals
    assert choose([80, 4, 0], [100, 95, 50]) == 2  # 1 rejects too many good ones
    assert choose([0, 0, 0], [2, 1, 0]) == 1  # rare junk counts too
    assert choose([0, 0, 0], [0, 0, 0]) == math.inf  # finds no bad ones
    assert choose([5, 5, 5], [1, 1, 1]) == math.inf  # as many good ones as bad


def test_rules_are_proven_together():
    assert quality.proven_rules(1000, [0, 10, 20, 20], 0.01) == 4
    assert quality.proven_rules(1000, [0, 10, 60, 60], 0.01) == 2  # the third one goes too far
    assert quality.proven_rules(1000, [60, 60, 60, 60], 0.01) == 0
    assert quality.proven_rules(80, [0, 0, 0, 0], 0.01) == 0  # too few labels
    assert quality.proven_rules(0, [0, 0, 0, 0], 0.01) == 0


def make_docs(spark, count):
    """Prose of distinct words; a tenth of the texts have a symbol on every word."""
    rows = []
    for i in range(count):
        bad = i % 10 == 0
        text = " ".join(f"w{i}x{k}" + "#$%" * bad for k in range(60))
        rows.append((i, text, "en" if i % 3 else None, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_rules_reject_the_bad_and_keep_the_good(spark):
    docs = make_docs(spark, 1500)
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "quality")
    got = {r["doc_id"]: r for r in quality.judge(docs.drop("quality"), labels).collect()}
    assert len(got) == 1500
    assert all(r["kept"] == (doc % 10 != 0) for doc, r in got.items())


def test_a_language_with_few_labels_keeps_its_documents(spark):
    # texts made up for the test: in "en" long words are junk, in "xx" all words are long
    rows = []
    for i in range(1000):
        lang, good = ("xx", 1) if i % 100 == 0 else ("en", int(i % 5 != 0))
        word = "word" if lang == "en" and good else "averylongwordindeed"
        rows.append((i, " ".join(f"{word}{k}" for k in range(60)), lang, good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = quality.judge(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    assert {r["doc_id"] for r in got if r["kept"]} == {r[0] for r in rows if r[3]}


def test_everything_is_kept_without_labels(spark, odd_docs, no_docs):
    docs = make_docs(spark, 50).drop("quality")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r["kept"] for r in quality.judge(docs, labels).collect())
    odd = quality.judge(odd_docs, labels).collect()
    assert len(odd) == odd_docs.count() and not any(r["kept"] for r in odd)
    assert quality.judge(no_docs, labels).count() == 0


def judge_by_hand(rows):
    """The same verdicts with plain loops.  ``rows``: (doc_id, text, lang, quality, held_out)."""
    names = dict(zip(quality.STATISTICS, range(6)))
    stats = {r[0]: describe_by_hand(r[1]) for r in rows}

    def above(doc_id, rule, cutoff):
        a, b = (stats[doc_id][names[n]] for n in rule.split(" / "))
        return b > 0 and a / b > cutoff

    base = {d: s[0] < 50 or 2 * s[4] > s[0] for d, s in stats.items()}
    known = [r for r in rows if r[3] is not None and not base[r[0]]]
    strata, cutoffs = {r[2] for r in known}, {}
    for stratum in strata:
        mine = [r for r in known if r[2] == stratum]
        good, bad = ([r[0] for r in mine if r[3] == q and not r[4]] for q in (1, 0))
        rules = []
        for rule, values in quality.RULES.items():
            best = (0, math.inf)
            for c in values if good and bad else ():
                k, b = (sum(above(d, rule, c) for d in side) for side in (good, bad))
                gain = b / len(bad) - k / len(good)
                if k <= 0.05 * len(good) and gain > 0 and gain >= best[0]:
                    best = (gain, c)
            rules.append((rule, *best))
        held, taken = [r[0] for r in mine if r[3] == 1 and r[4]], []
        rules.sort(key=lambda r: -r[1])
        first = {d: next((r for r, _, c in rules if above(d, r, c)), None) for d in [*good, *bad]}
        for rule, _, cutoff in rules:
            shares = [sum(first[d] == rule for d in side) / max(1, len(side)) for side in (good, bad)]
            if shares[1] <= shares[0]:
                continue  # finds nothing that the rules before it don't
            gone = sum(any(above(d, r, c) for r, c in [*taken, (rule, cutoff)]) for d in held)
            chance = sum(math.comb(len(held), i) * 0.05**i * 0.95 ** (len(held) - i)
                         for i in range(gone + 1))
            if not held or chance > 0.05 / len(strata):
                break
            taken.append((rule, cutoff))
        cutoffs[stratum] = taken
    return {r[0]: not base[r[0]] and not any(above(r[0], rule, c) for rule, c in cutoffs.get(r[2], ()))
            for r in rows}


def test_verdicts_are_those_of_plain_loops(spark):
    # texts made up for the test: junk of two kinds, and good texts that look a little like it
    pick = random.Random(4)
    rows = []
    for i in range(2400):
        lang, good = pick.choice(["en", "en", "de", "fr", None]), int(pick.random() < 0.8)
        marks = 0 if good and pick.random() < 0.97 else pick.choice([2, 8, 30])
        length = pick.choice([4, 5, 6]) if good or marks else 14
        words = ["x" * length + str(k + i) for k in range(pick.choice([20, 55, 60, 70]))]
        rows.append((i, " ".join(words) + " #" * marks, lang,
                     good if pick.random() < (0.15 if lang == "fr" else 0.9) else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    held = {r[0] for r in docs.where("pmod(xxhash64(doc_id, 42), 2) = 0").select("doc_id").collect()}
    want = judge_by_hand([(*r, r[0] in held) for r in rows])
    got = quality.judge(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == want
    left = {r[0] for r in rows if len(r[1].split()) >= 50}
    assert 0.02 < sum(not want[d] for d in left) / len(left) < 0.4

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from callstream.llm import resampling

#: Texts made up for the test.
TARGET = ["Measure the length of a river", "How long is the River Rhine? 1230 km", None, ""]


def by_hand(docs, target, percent, least_words, run, seed=2024):
    """The same draw with plain loops over all texts."""
    def words(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def buckets(found):
        return [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10_000
                for n in range(1, run + 1) for i in range(len(found) - n + 1)]

    corpus = Counter(b for _, t in docs for b in buckets(words(t)))
    wanted = Counter(b for t in target for b in buckets(words(t)))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    rows, able = [], []
    for doc_id, text in docs:
        found = buckets(words(text))
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
                     for b in found)
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(found), weight, score))
        able.append(len(words(text)) >= least_words)
    line = sorted((r for r, a in zip(rows, able) if a),
                  key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = line[:sum(able) * percent // 100]
    ranks = {}
    for rank, row in enumerate(drawn, 1):
        ranks.setdefault(row, []).append(rank)
    return [(*r, ranks[r].pop(0) if a and ranks.get(r) else None) for r, a in zip(rows, able)]


@pytest.mark.parametrize("run", [1, 3])
@pytest.mark.parametrize("percent, least_words", [(10, 20), (50, 1), (100, 0)])
def test_the_draw_is_that_of_plain_loops(spark, odd_docs, run, percent, least_words):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    docs += [(100 + i, f"river {i} " * i + TARGET[i % 2]) for i in range(60)]
    docs += [(None, "a river " * 20), (120, docs[-40][1]), (120, docs[-40][1])]  # repeated rows
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resampling.resample(table, target, percent, least_words, run)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        by_hand(docs, TARGET, percent, least_words, run), key=str)


def test_empty_tables(spark, no_docs):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(no_docs, target).collect() == []
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r) for r in resampling.resample(one, target).select("doc_id", "rank").collect()] \
        == [(1, None)]

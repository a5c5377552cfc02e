import math
import random
from collections import Counter

import numpy as np
import pytest

from callstream.llm import search


def best_by_hand(docs, queries, k):
    """BM25 of every document for every query."""
    found = [(i, Counter(search.TERM.findall((t or "").encode().lower()))) for i, t in docs]
    mean = sum(c.total() for _, c in found) / len(found)
    having = Counter(t for _, c in found for t in c)
    out = []
    for query, text in queries:
        scores = []
        for doc, counts in found:
            size = 1.2 * (0.25 + 0.75 * counts.total() / mean)
            score = sum(math.log1p((len(found) - having[t] + 0.5) / (having[t] + 0.5))
                        * counts[t] * 2.2 / (counts[t] + size)
                        for t in set(search.TERM.findall((text or "").encode().lower())) if t in counts)
            if score > 0 and doc != query:
                scores.append((-round(score, 6), doc))
        out += [(query, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, query_bytes", [(1 << 20, 1 << 20), (3000, 500)])
def test_best_matches_are_exact(spark, odd_docs, monkeypatch, shard_bytes, query_bytes):
    monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    rng = random.Random(1)
    words = ["the", "of", "and", *[f"w{i}" for i in range(300)]]
    weights = [90, 70, 50, *[1 + 30 / (i + 1) for i in range(300)]]
    rows = [(100 + i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))) for i in range(400)]
    rows += [(600 + i, rows[i % 5][1]) for i in range(40)]  # copies, and so ties
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    queries = docs.where("doc_id % 10 = 0").withColumnRenamed("doc_id", "query_id")
    got = sorted(map(tuple, search.top_matches(docs, queries, k=7).collect()))
    want = best_by_hand([tuple(r) for r in docs.collect()], [tuple(r) for r in queries.collect()], 7)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=2e-6)


def test_only_common_terms_take_a_row_for_all_documents():
    # forty made-up documents: "the" is in all of them, "fox" in one of twenty
    docs = np.array([*range(40), 3, 30], "<u4")
    row = [np.arange(40, dtype="<i8").tobytes(), np.full(40, 5, "<u4").tobytes(), b"the\nfox",
           np.array([40, 2], "<u4").tobytes(), docs.tobytes(), np.ones(42, "<u4").tobytes()]
    asked = search.Queries(np.array([50]), [np.array([0, 1])], b"the\nfox", np.array([0.1, 3.0]), 5.0)
    shard = search.Shard(row, asked, {b"the": 0, b"fox": 1})
    assert len(shard.common) == 1
    _, found, _ = next(shard.best(asked.ids, asked.terms, np.zeros(1), 2))
    assert sorted(found.tolist()) == [3, 30]


def test_nothing_to_search(no_docs, odd_docs):
    queries = odd_docs.withColumnRenamed("doc_id", "query_id")
    assert search.top_matches(no_docs, queries).count() == 0
    assert search.top_matches(odd_docs, queries.where("false")).count() == 0


def test_repeated_ids_leave_no_place_empty(spark):
    rows = [(1, "red fox"), (1, "red fox"), (1, "red fox runs"), (1, "blue"), (None, "red fox")]
    rows += [(10 + i, "red fox" + " jumps" * i) for i in range(12)]
    docs = spark.createDataFrame(rows + [(40, "blue sky")], "doc_id long, text string")
    queries = docs.where("doc_id = 1 or doc_id is null").withColumnRenamed("doc_id", "query_id")
    got = sorted(search.top_matches(docs, queries, k=10).collect())
    assert [r["rank"] for r in got] == list(range(1, 11))
    # the rows of query 1 are one query, so its term "blue" finds document 40 too
    assert {r["doc_id"] for r in got} == {40, *range(10, 19)}

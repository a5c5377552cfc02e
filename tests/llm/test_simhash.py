import numpy as np
import pytest
from pyspark.sql import functions as F

from callstream.llm import simhash
from callstream.llm.components import components


def bits_apart(a, b):
    return (a ^ b).bit_count()


@pytest.mark.parametrize("limit", [0, 1, 3, 4, 8])
def test_close_pairs_are_those_within_the_limit(limit):
    rng = np.random.default_rng(limit)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = np.concatenate([centres[rng.integers(0, 12, 250)], centres])
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    ends = np.where(np.arange(len(prints)) < 100, 100, len(prints))
    got = [(i, j) for a, b in simhash.close_pairs(prints, ends, limit)
           for i, j in zip(a.tolist(), b.tolist())]
    values = prints.tolist()
    want = [(i, j) for i in range(len(values)) for j in range(i + 1, ends[i])
            if bits_apart(values[i], values[j]) <= limit]
    assert sorted(got) == want


def test_fingerprint_agrees_with_the_hash_function_of_spark(spark):
    text = "Some words THAT make a few shingles and Some words THAT make"
    words = text.lower().split()
    shingles = [(" ".join(words[i:i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame(shingles, "s string").select(
        F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b" \n") == 0
    one = spark.createDataFrame([("two words",)], "s string").select(F.xxhash64("s")).first()[0]
    assert simhash.fingerprint(b"Two  Words") == one % 2**64


def closure(links, nodes):
    root = {n: n for n in nodes}
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_repeats(spark):
    links = ([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
             + [(7, 7), (1, 0), (200, 201), (201, 200)])
    got = {r["node"]: r["root"] for r in
           components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = closure(links, {n for link in links for n in link})
    assert got == {n: r for n, r in want.items() if n != r}


def test_groups_of_near_duplicates(spark, odd_docs, no_docs):
    base = "the quick brown fox jumps over the lazy dog while rain falls on the old town".split()
    near = [(100 + i, " ".join([*base * 9, *["end"] * (i // 10), str(i)])) for i in range(60)]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame(near, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in simhash.near_groups(docs).collect()}
    prints = {d: int(r["fingerprint"], 16) for d, r in got.items()}
    links = [(a, b) for a in prints for b in prints if bits_apart(prints[a], prints[b]) <= 3]
    assert {d: r["component_id"] for d, r in got.items()} == closure(links, prints)
    assert {got[d]["component_id"] for d in (0, 1, 2)} == {0}
    assert simhash.near_groups(no_docs).count() == 0


def test_long_texts_are_hashed_in_steps(monkeypatch):
    texts = [b" ".join(b"w%d" % (i * i % 97) for i in range(n)) for n in (1, 2, 3, 9, 10, 11, 400)]
    want = [simhash.fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "HASHED", 4)
    assert [simhash.fingerprint(t) for t in texts] == want

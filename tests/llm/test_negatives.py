import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from callstream.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def by_hand(rows, anchors, k=5, percent=80):
    """The same search with plain loops over all pairs."""
    usable = []
    for vec_id, label, vector, _ in rows:
        if None not in (vec_id, label, vector) and all(
                x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = []
    for a, label, q in [r for r in usable if r[0] % anchors == 0]:
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, other)
                        for i, other, v in usable if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:k]:
            window = [s for s in scored if s[2] != label
                      and percent * -positive <= 100 * -s[0] <= 100 * -positive]
            found += [(a, p, rank, n, -positive, -negative)
                      for rank, (negative, n, _) in enumerate(window[:k], 1)]
    return sorted(found)


def made_up(count, labels, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.1, (labels, width))
    label = rng.integers(0, labels, count)
    vectors = centres[label] + rng.normal(0, 0.12, (count, width))
    return [(i, int(a), v.tolist(), "kept") for i, (a, v) in enumerate(zip(label, vectors))]


@pytest.mark.parametrize("tree_rows, leaf_rows", [(1 << 13, 64), (100, 4)])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, tree_rows, leaf_rows):
    monkeypatch.setattr(negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 7)
    rows = made_up(900, 4, 8, 1)
    # ties, and rows that take no part
    rows += [(1000 + i, i % 3, rows[i % 5][2], "copy") for i in range(40)]
    rows += [(None, 1, rows[0][2], ""), (2000, None, rows[0][2], ""), (2010, 1, None, ""),
             (2020, 1, [1.0, None], ""), (2030, 1, [float("nan")] * 8, ""),
             (2040, 1, [float("inf")] * 8, ""), (2050, 1, [], ""), (2060, 2, [0.5, 0.5], "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.mine(table, F.col("vec_id") % 10 == 0)
    got = sorted(map(tuple, found.collect()))
    assert len(got) > 500 and got == by_hand(rows, 10)


def test_few_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.mine(empty, F.lit(True)).collect() == []
    same = spark.createDataFrame([(i, i % 2, [1.0, 0.0], "") for i in range(4)], SCHEMA)
    got = sorted(map(tuple, negatives.mine(same, F.col("vec_id") == 0).collect()))
    assert got == [(0, 2, 1, 1, 65536, 65536), (0, 2, 2, 3, 65536, 65536)]


def test_a_tree_covers_its_rows():
    rows = made_up(700, 5, 12, 3)
    vectors = np.floor(256 * np.array([r[2] for r in rows]))
    tree = negatives.build_tree(np.arange(700), np.zeros(700, np.int64), vectors, 16)
    lengths = np.square(vectors).sum(axis=1)
    lifted = np.column_stack([vectors, np.sqrt(lengths.max() - lengths)])
    index = {tuple(v): i for i, v in enumerate(vectors.tolist())}
    centres = lifted[[index[tuple(c)] for c in tree["centres"].tolist()]]
    for node, end in enumerate(tree["ends"]):
        below = lifted[tree["ids"][tree["ends"][node - 1] if node else 0:end]]
        at, bound = node, "spread"
        while True:
            assert negatives.distances(below, centres[at]).max() <= tree[bound][at] + 1e-6
            if not tree["level"][at]:
                break
            assert tree["level"][tree["parent"][at]] < tree["level"][at]
            at, bound = tree["parent"][at], "reach"

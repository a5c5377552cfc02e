"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products.  Each vector gets one more component that lifts it to the
greatest length in its tree, which leaves inner products with a query alone and turns
them into distances, so that a cover tree can hold the vectors.  A node's covering
radius bounds the scores of all rows below it from both sides.  The search goes down
level by level, visits the leaves with the greatest upper bounds first, and skips
every node outside the window of scores that is asked for; rows in the leaves that
are left are scored exactly.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstream.llm.storage import read_block, write_blocks
from callstream.llm.texts import free_memory, saved
from callstream.session import run_folder

#: Rows of a tree, rows that a leaf holds on average, and queries in a block.
TREE_ROWS, LEAF_ROWS, BLOCK_ROWS = 1 << 13, 64, 1 << 12
FOUND = "query long, id long, score long"
QUERY = ("query", "own", "label", "low", "high", "vector")


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros to the longest."""
    ends = np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    sizes = np.diff(ends, prepend=0)
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).sum(axis=-1))


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
               leaf_rows: int) -> dict[str, np.ndarray]:
    """A cover tree over some rows, with the rows of each leaf side by side.

    Centres are taken farthest first, so each has the distance to the centres before it
    that a cover tree asks for, and that distance tells its level.  ``reach`` is the
    distance from a centre to the farthest row below it, ``spread`` to the farthest
    row of its own leaf.
    """
    lengths = np.square(vectors).sum(axis=1)
    lifted = np.column_stack([vectors, np.sqrt(lengths.max() - lengths)])
    away, owner = distances(lifted, lifted[0]), np.zeros(len(ids), np.int64)
    centres, gaps = [0], [max(2 * away.max(), 1.0)]
    while len(centres) * leaf_rows < len(ids) and away.max() > 0:
        far = int(away.argmax())
        gaps.append(away[far])
        near = distances(lifted, lifted[far])
        owner[near < away] = len(centres)
        away = np.minimum(away, near)
        centres.append(far)
    level = np.floor(np.log2(gaps[0] / np.array(gaps))).astype(np.int64)
    parent = np.zeros(len(centres), np.int64)
    for k in range(1, len(centres)):
        above = np.flatnonzero(level < level[k])
        parent[k] = above[distances(lifted[centres][above], lifted[centres[k]]).argmin()]
    spread, reach = np.zeros(len(centres)), np.zeros(len(centres))
    np.maximum.at(spread, owner, away)
    at = owner
    for _ in range(int(level.max()) + 1):
        np.maximum.at(reach, at, distances(lifted, lifted[centres][at]))
        at = parent[at]
    order = np.argsort(owner, kind="stable")
    small = vectors.astype(np.int16)
    return {"ids": ids[order], "labels": labels[order],
            "vectors": (small if (small == vectors).all() else vectors)[order],
            "ends": np.cumsum(np.bincount(owner, minlength=len(centres))),
            "centres": vectors[centres], "level": level, "parent": parent,
            "spread": spread, "reach": reach, "longest": np.sqrt(lengths.max())}


def build_trees(rows: DataFrame) -> DataFrame:
    """One packed tree in each row, over the rows (id, label, vector) of a partition."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                packed = io.BytesIO()
                np.savez(packed, **build_tree(
                    part.column("id").to_numpy(), part.column("label").to_numpy(),
                    matrix(part.column("vector")), LEAF_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array([packed.getvalue()])], ["tree"])

    return saved(rows.select("id", "label", "vector").mapInArrow(build, "tree binary"))


class Best:
    """The best rows found so far for each of some queries."""

    def __init__(self, low: np.ndarray, k: int):
        self.k, self.least = k, low.copy()
        self.query, self.ids, self.scores = np.zeros((3, 0), np.int64)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the k greatest scores of each query, the smaller ids of equals, and
        raise the least score that still counts."""
        query, ids, scores = (np.concatenate(c) for c in (
            (self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.ids, self.scores = (c[rank < self.k] for c in (query, ids, scores))
        last = rank == self.k - 1
        self.least[query[last]] = scores[last]


def search_tree(tree: dict[str, np.ndarray], asked: dict[str, np.ndarray], same: bool,
                best: Best) -> None:
    """Add a tree's rows to the best of each query: those of the query's label if
    ``same``, else the others, with scores from ``low`` to ``high``."""
    vectors = asked["vector"]
    width = tree["vectors"].shape[1]
    vectors = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]
    length = np.sqrt(np.square(vectors).sum(axis=1))
    # room for rounding in the distances; scores themselves are exact
    slack = (0.5 + 1e-7 * length * tree["longest"])[:, None]
    high = asked["high"][:, None] + slack
    centre = np.zeros((len(vectors), len(tree["level"])))
    inside = np.zeros(centre.shape, bool)
    for level in np.unique(tree["level"]):
        nodes = np.flatnonzero(tree["level"] == level)
        open_ = inside[:, tree["parent"][nodes]] if level else np.ones((len(vectors), 1), bool)
        rows = np.flatnonzero(open_.any(axis=1))
        centre[np.ix_(rows, nodes)] = vectors[rows] @ tree["centres"][nodes].T
        around = length[:, None] * tree["reach"][nodes]
        inside[:, nodes] = (open_ & (centre[:, nodes] - around <= high)
                            & (centre[:, nodes] + around >= best.least[:, None] - slack))
    around = length[:, None] * tree["spread"]
    top = np.where(inside & (centre - around <= high), centre + around, -np.inf)
    leaves, start, wave = np.argsort(-top, axis=1), 0, 1
    while start < leaves.shape[1]:
        # the next leaves of each query, as many again as it has seen
        next_ = leaves[:, start:start + wave]
        bound = np.take_along_axis(top, next_, axis=1)
        query, at = np.nonzero((bound >= best.least[:, None] - slack) & (bound > -np.inf))
        if not len(query):
            break
        leaf = next_[query, at]
        order = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[order])) + 1
        found = []
        for some in np.split(order, cuts):
            node, q = leaf[some[0]], query[some]
            rows = slice(tree["ends"][node - 1] if node else 0, tree["ends"][node])
            score = vectors[q] @ tree["vectors"][rows].T.astype(float)
            fits = ((tree["labels"][rows] == asked["label"][q, None]) == same) & (
                tree["ids"][rows] != asked["own"][q, None])
            fits &= (score >= best.least[q, None]) & (score <= asked["high"][q, None])
            a, b = np.nonzero(fits)
            found.append((q[a], tree["ids"][rows][b], score[a, b].astype(np.int64)))
        best.add(*map(np.concatenate, zip(*found)))
        start, wave = start + wave, start + wave


def best_rows(trees: DataFrame, queries: DataFrame, k: int, same: bool) -> DataFrame:
    """The k best rows for each query (``QUERY``): query, id, score and rank from 1.

    Every task holds the trees of its partition and takes the queries block after
    block from the shared folder, so neither grows with the number of queries.
    """
    folder = run_folder(trees.sparkSession, "queries")
    names = write_blocks(queries.select(*QUERY), folder, BLOCK_ROWS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = [dict(np.load(io.BytesIO(t))) for batch in batches
                  for t in batch.column("tree").to_pylist()]
        for name in names if forest else []:
            block = read_block(folder, name).combine_chunks()
            asked = {c: block.column(c).to_numpy() for c in QUERY[:-1]}
            asked["vector"] = matrix(block.column("vector").combine_chunks())
            best = Best(asked["low"], k)
            for tree in forest:
                search_tree(tree, asked, same, best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked["query"][best.query]), pa.array(best.ids), pa.array(best.scores)],
                ["query", "id", "score"])
        free_memory()

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return trees.mapInArrow(search, FOUND).withColumn("rank", place).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
         percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for the rows that ``anchor`` accepts, from all rows.

    ``vectors`` has vec_id, label (whole numbers) and embedding, whose components x
    count as floor(scale * x), so that scores are exact.  An anchor's positives are its
    best rows of the same label.  For each of them come the best rows of other labels
    that score from ``percent`` of the positive's score up to all of it: anchor_id,
    positive_id, rank from 1, negative_id, positive_score, negative_score.

    Equal scores go by vec_id.  Rows without an id, a label or a vector, or with a
    component that is null or not finite, take no part.  A row is no match for an
    anchor of its own id; otherwise repeated rows count one by one.  Vectors of
    different lengths are filled up with zeros.  Scores must stay below 2**53.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        .alias("vector"), anchor.alias("asks"))
    trees = build_trees(rows)
    # numbered once and written down, so that both searches mean the same anchors
    asks = saved(rows.where("asks").select(
        F.monotonically_increasing_id().alias("anchor"), F.col("id").alias("own"), "label", "vector"))
    every = asks.select("*", F.col("anchor").alias("query"), F.lit(-2**53).alias("low"),
                        F.lit(2**53).alias("high"))
    near = best_rows(trees, every, positives, same=True).select(
        F.col("query").alias("anchor"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    windows = saved(asks.join(near.where("positive_score >= 0"), "anchor").select(
        "*", F.monotonically_increasing_id().alias("query"),
        F.expr(f"(positive_score * {percent} + 99) div 100").alias("low"),
        F.col("positive_score").alias("high")))
    found = best_rows(trees, windows, negatives, same=False)
    return found.join(windows.select("query", "own", "positive_id", "positive_score"), "query").select(
        F.col("own").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

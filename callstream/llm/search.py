"""Exact top-k search by BM25 over an inverted index.

The index is built shard by shard, with statistics of the whole corpus.  Queries
come in blocks of bounded size, and each block is put to every shard.  A shard adds
up the rare terms of a query first; a block of its documents is then looked at only
if that sum and the greatest values that common terms reach in the block can still
beat the query's threshold (block-max WAND).  The threshold is the k-th best score
so far, so what is left out can't be among the best k, and the shards' best merge
into the exact answer.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.llm.storage import new_file, read_block
from callstream.llm.texts import byte_texts, pieces, saved
from callstream.session import run_folder

#: A term: letters and digits, ASCII in lower case, anything beyond ASCII as it is.
TERM = re.compile(rb"[a-z0-9\x80-\xff]+")
K1, B = 1.2, 0.75
#: Bytes of text in a shard, of queries in a block, and queries scored together.
SHARD_BYTES, QUERY_BYTES, TOGETHER = 16 << 20, 32 << 20, 256
#: Documents that share a greatest value, and the share of a shard's documents
#: from which on a term counts as common.
BLOCK, COMMON = 64, 1 / 16
#: Scores closer than this count as equal, so that the order of additions can't matter.
DIGITS = 6

SHARD = "ids binary, sizes binary, terms binary, counts binary, docs binary, times binary"
MATCHES = "query_id long, rank int, doc_id long, score double"
COLUMNS = ["ids", "sizes", "terms", "counts", "docs", "times"]


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard: its doc_ids and lengths, terms, and for each term the
    documents that have it and how often."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SHARD_BYTES):
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            codes = []
            for text in byte_texts(batch.column("text")):
                terms = TERM.findall(text.lower())
                codes.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
            sizes = np.array([len(c) for c in codes])
            pairs = np.concatenate(codes) * len(codes) + np.repeat(np.arange(len(codes)), sizes)
            pairs, times = np.unique(pairs, return_counts=True)
            counts = np.bincount(pairs // len(codes), minlength=len(numbers))
            row = [batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8"),
                   sizes.astype("<u4"), None, counts.astype("<u4"),
                   (pairs % len(codes)).astype("<u4"), times.astype("<u4")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b"\n".join(numbers) if r is None else r.tobytes()], pa.binary())
                 for r in row], COLUMNS)

    return saved(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
                 .mapInArrow(index, SHARD))


@dataclass
class Queries:
    """A block of queries: their ids, and the numbers of their distinct terms."""

    ids: np.ndarray
    terms: list[np.ndarray]
    vocabulary: bytes
    weights: np.ndarray
    mean_size: float


class Shard:
    """What a shard knows about the terms of a block of queries."""

    def __init__(self, row: list[bytes], queries: Queries, known: dict[bytes, int]):
        kinds = ["<i8", "<u4", None, "<u4", "<u4", "<u4"]
        self.ids, sizes, _, counts, docs, times = [
            None if k is None else np.frombuffer(r, k) for r, k in zip(row, kinds)]
        terms = row[2].split(b"\n") if row[2] else []
        number = np.fromiter((known.get(t, -1) for t in terms), np.int64, len(terms))
        wanted = np.repeat(number >= 0, counts)
        number, counts = number[number >= 0], counts[number >= 0].astype(np.int64)
        docs, times = docs[wanted].astype(np.int64), times[wanted]
        size = K1 * (1 - B + B * sizes / queries.mean_size)
        self.values = (np.repeat(queries.weights[number], counts)
                       * times * (K1 + 1) / (times + size[docs]))
        self.docs, self.counts = docs, counts
        self.starts = np.cumsum(counts) - counts
        self.place = np.full(len(queries.weights), -1)
        self.place[number] = np.arange(len(number))
        self.width = -(-len(self.ids) // BLOCK) * BLOCK

        common = np.flatnonzero(counts >= max(2, COMMON * len(self.ids)))
        self.column = np.full(len(number), -1)
        self.column[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.width))
        for row_number, at in enumerate(common):
            span = slice(self.starts[at], self.starts[at] + counts[at])
            self.common[row_number, docs[span]] = self.values[span]
        self.greatest = self.common.reshape(len(common), self.width // BLOCK, BLOCK).max(axis=2)

    def best(self, ids: np.ndarray, terms: list[np.ndarray], least: np.ndarray,
             k: int) -> Iterator[tuple]:
        """(query, documents, scores) of the best k for each of a few queries, leaving
        out those below ``least``, which rises to the k-th best score, and those with
        the query's own id."""
        asked, blocks = len(terms), self.width // BLOCK
        query = np.repeat(np.arange(asked), [len(t) for t in terms])
        place = self.place[np.concatenate(terms)]
        query, place = query[place >= 0], place[place >= 0]
        column = self.column[place]
        has = np.zeros((asked, len(self.common)))
        has[query[column >= 0], column[column >= 0]] = 1
        query, place = query[column < 0], place[column < 0]
        counts = self.counts[place]
        postings = np.arange(counts.sum()) + np.repeat(
            self.starts[place] - (np.cumsum(counts) - counts), counts)
        scores = np.bincount(np.repeat(query, counts) * self.width + self.docs[postings],
                             self.values[postings], asked * self.width)
        scores = scores.astype(float).reshape(asked, self.width)
        scores[np.nonzero(ids[:, None] == self.ids)] = -np.inf
        bound = scores.reshape(asked, blocks, BLOCK).max(axis=2) + has @ self.greatest

        done = np.zeros((asked, blocks), bool)

        def score(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                rows = np.flatnonzero(wanted[:, block])
                span = slice(block * BLOCK, (block + 1) * BLOCK)
                scores[rows, span] += has[rows] @ self.common[:, span]
            done[wanted] = True

        first = np.zeros_like(done)
        first[np.arange(asked), bound.argmax(axis=1)] = True
        score(first & (bound >= least[:, None]))
        if self.width >= k:
            reached = np.where(np.repeat(done, BLOCK, axis=1), scores, 0)
            np.maximum(least, -np.partition(-reached, k - 1, axis=1)[:, k - 1], out=least)
        slack = 10.0 ** -DIGITS
        score(~done & (bound >= least[:, None] - slack))
        scores[~np.repeat(done, BLOCK, axis=1)] = 0
        for q in range(asked):
            found = np.flatnonzero(scores[q] > max(0.0, least[q] - slack))
            if len(found) > k:
                kth = -np.partition(-scores[q, found], k - 1)[k - 1]
                least[q] = max(least[q], kth)
                found = found[scores[q, found] >= kth - slack]
            yield q, self.ids[found], scores[q, found]


def term_weights(index: DataFrame, total: int) -> DataFrame:
    """term and weight (inverse document frequency) of each term of the corpus."""

    def having(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(*[batch.column(c).to_pylist() for c in ("terms", "counts")]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.split(b"\n") if counts else [], pa.binary()),
                     pa.array(np.frombuffer(counts, "<u4").astype(np.int64))], ["term", "n"])

    n = F.sum("n")
    return (index.select("terms", "counts").mapInArrow(having, "term binary, n long")
            .groupBy("term").agg(F.log1p((total - n + 0.5) / (n + 0.5)).alias("weight")))


def query_terms(queries: DataFrame) -> DataFrame:
    """query_id and each distinct term of its texts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = [list(set(TERM.findall(t.lower()))) for t in byte_texts(batch.column("text"))]
            ids = batch.column("query_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(f) for f in found]), pa.int64()),
                 pa.array([t for f in found for t in f], pa.binary())], ["query_id", "term"])

    return (queries.select(F.col("query_id").cast("long"), "text")
            .mapInArrow(split, "query_id long, term binary").distinct())


def write_queries(terms: DataFrame, folder: str, blocks: int) -> list[str]:
    """Write queries (query_id, term, weight) to a shared folder in blocks, so that tasks
    read them from there; returns the names of the files."""

    def write(key: tuple, rows: pa.Table) -> pa.Table:
        term = rows.column("term").combine_chunks().dictionary_encode()
        number, query = term.indices.to_numpy(), rows.column("query_id").to_numpy()
        weights = np.zeros(len(term.dictionary))
        weights[number] = rows.column("weight").to_numpy()
        order = np.lexsort((number, query))
        ids, sizes = np.unique(query, return_counts=True)
        row = [ids.tobytes(), sizes.tobytes(), number[order].astype(np.int64).tobytes(),
               b"\n".join(term.dictionary.to_pylist()), weights.tobytes()]
        table = pa.table([pa.array([r], pa.large_binary()) for r in row],
                         ["ids", "sizes", "terms", "vocabulary", "weights"])
        name = f"queries-{key[0].as_py():06d}.arrow"
        with new_file(folder, name) as out, pa.ipc.new_file(out, table.schema) as file:
            file.write_table(table)
        return pa.table({"name": [name]})

    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    return sorted(r["name"] for r in terms.select(block, "query_id", "term", "weight")
                  .groupBy("block").applyInArrow(write, "name string").collect())


def read_queries(folder: str, name: str, mean_size: float) -> Queries:
    ids, sizes, terms, vocabulary, weights = [
        c[0].as_py() for c in read_block(folder, name).columns]
    cuts = np.cumsum(np.frombuffer(sizes, np.int64))[:-1]
    return Queries(np.frombuffer(ids, np.int64), np.split(np.frombuffer(terms, np.int64), cuts),
                   vocabulary, np.frombuffer(weights), mean_size)


def search_block(index: DataFrame, folder: str, name: str, mean_size: float,
                 k: int) -> DataFrame:
    """The best k documents for each of a block of queries.  Every task keeps the best
    of its shards, and the tasks' results are merged for some queries at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = read_queries(folder, name, mean_size)
        known = {t: i for i, t in enumerate(asked.vocabulary.split(b"\n"))}
        least = np.zeros(len(asked.ids))
        groups = range(0, len(asked.ids), TOGETHER)
        held = {start: nothing() for start in groups}
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in COLUMNS]):
                shard = Shard(list(row), asked, known)
                for start in groups:
                    span = slice(start, start + TOGETHER)
                    found = list(shard.best(asked.ids[span], asked.terms[span], least[span], k))
                    query = np.repeat(asked.ids[span], [len(f[1]) for f in found])
                    doc = np.concatenate([f[1] for f in found])
                    new = query, doc, np.concatenate([f[2] for f in found]).round(DIGITS)
                    held[start] = keep_best([held[start], new], k)[:3]
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups, pa.int64()),
             *[pa.array([held[g][i].tobytes() for g in groups], pa.binary()) for i in range(3)]],
            ["part", "query", "doc", "score"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [*nothing(), np.zeros(0, np.int32)]
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("query", "doc", "score")]):
                new = [np.frombuffer(data, old.dtype) for data, old in zip(row, best)]
                best = keep_best([best[:3], new], k)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (best[0], best[3], *best[1:3]))),
                                         ["query_id", "rank", "doc_id", "score"])

    return (index.mapInArrow(search, "part long, query binary, doc binary, score binary")
            .groupBy("part").applyInArrow(merge, MATCHES))


def nothing() -> list[np.ndarray]:
    return [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]


def keep_best(parts: list[list[np.ndarray]], k: int) -> list[np.ndarray]:
    """The k best of each query among some (query, doc, score) columns, in order,
    with their ranks."""
    query, doc, score = map(np.concatenate, zip(*parts))
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
    best = rank <= k
    return [query[best], doc[best], score[best], rank[best].astype(np.int32)]


def top_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that match each query best: query_id, rank, doc_id, score.

    ``queries`` has query_id and text, of which each distinct term counts once; rows that
    share a query_id are one query with the terms of all of them.  A document isn't an
    answer to a query of its own id.  Equal scores go by doc_id.  Queries without a known
    term, and null or blank documents, have no matches; rows without an id are left out;
    documents that share an id are separate ones.
    """
    index = build_index(docs)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s, "<u4") for s in batch.column("sizes").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(f) for f in found], pa.int64()),
                 pa.array([int(f.sum()) for f in found], pa.int64())], ["n", "terms"])

    total, terms = (index.select("sizes").mapInArrow(sizes, "n long, terms long")
                    .agg(F.sum("n"), F.sum("terms")).first())
    queries = queries.where("query_id is not null")
    length = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    weighted = query_terms(queries).join(term_weights(index, total or 0), "term")
    folder = run_folder(docs.sparkSession, "queries")
    mean_size = (terms or 0) / max(total or 0, 1) or 1.0
    found = [search_block(index, folder, name, mean_size, k)
             for name in write_queries(weighted, folder, 1 + length // QUERY_BYTES)]
    return reduce(DataFrame.union, found or [docs.sparkSession.createDataFrame([], MATCHES)])

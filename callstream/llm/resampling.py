"""Draw documents so that they resemble a target text collection.

Features of a text are its words and runs of neighbouring words, counted in hash
buckets.  A bucket's gain says how much more frequent its features are in the target
than in the corpus, and a document's weight is the sum of the gains of its features.
Gumbel noise on top of the weights makes the greatest scores a random draw without
replacement, with chances in proportion to the importance of each document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import PreTokenizer, Split

from callstream.llm.texts import byte_texts, partitions, pieces, saved

#: Letters, digits and everything beyond ASCII, once A-Z are in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Buckets that features are hashed into: the size of the tables that tasks share.
BUCKETS = 10_000
#: Distinct features whose buckets a task remembers.
REMEMBERED = 1 << 17


def word_splitter() -> PreTokenizer:
    """A splitter that returns the words of a text with their offsets."""
    return Split(Regex(WORD), behavior="removed", invert=True)


class Buckets(dict):
    """The bucket of each feature, worked out at its first use."""

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature.encode()) % BUCKETS
        return bucket


def features(text: bytes, splitter: PreTokenizer, run: int) -> tuple[int, Iterator[str]]:
    """Number of words, and all runs of 1 to ``run`` neighbouring words, joined by one
    space and cut out by their offsets."""
    found = splitter.pre_tokenize_str(text.lower().decode())  # bytes.lower() leaves non-ASCII alone
    if run == 1:
        return len(found), (word for word, _ in found)
    line = " ".join(word for word, _ in found)
    ends = np.cumsum([end - start + 1 for _, (start, end) in found], dtype=np.int64) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    windows = ((a, b) for n in range(min(run, len(ends)))
               for a, b in zip(starts.tolist(), ends[n:].tolist()))
    return len(found), (line[a:b] for a, b in windows)


def count_features(docs: DataFrame, run: int) -> DataFrame:
    """Each document's words and the buckets of its features, as packed 16-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, bucket_of = word_splitter(), Buckets()
        for batch in pieces(batches, "text"):
            sizes, packed = [], []
            for text in byte_texts(batch.column("text")):
                size, found = features(text, splitter, run)
                sizes.append(size)
                packed.append(np.fromiter(map(bucket_of.__getitem__, found), "<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_words long, buckets binary")


def histogram(counted: DataFrame) -> np.ndarray:
    """How many features fall into each bucket, in all documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column("buckets").to_pylist():
                total += np.bincount(np.frombuffer(packed, "<u2"), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)],
                                         ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in (counted.select("buckets").mapInArrow(add, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus,
    with one more feature in every bucket of both."""
    in_corpus, in_target = (float(counts.sum() + BUCKETS) for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """1000 times Gumbel noise that follows from the seed and the id alone."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    drawn = int(sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score(counted: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(p, "<u2") for p in batch.column("buckets").to_pylist()]
            weight = np.array([int(gain[f].sum()) for f in found], np.int64)
            luck = np.array([noise(d, seed) for d in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"),
                 pa.array([len(f) for f in found], pa.int64()), pa.array(weight),
                 pa.array(weight + luck)], ["doc_id", "n_words", "n_features", "weight", "score"])

    return counted.mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long, score long")


def place_rows(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``: each row's number from 1 in the given order over the whole table.

    The rows are sorted in ranges and written down, so that a row's place is the number
    of rows in earlier ranges, one number for each range, and its place in its own.
    """
    ranges = saved(rows.repartitionByRange(partitions(rows.sparkSession), *order)
                   .sortWithinPartitions(*order))
    bits = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row's
    placed = ranges.withColumn("_part", F.shiftright(bits, 33)).withColumn(
        "_at", bits.bitwiseAND(F.lit((1 << 33) - 1)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(sizes), "_part").withColumn(
        "place", F.col("_before") + F.col("_at") + 1).drop("_part", "_at", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             run: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, so that the draw's
    features resemble those of the target's texts.

    Returns doc_id, n_features, weight, score, and rank among the drawn (null for the
    others) for every document.  Equal scores go by doc_id, a null one last.  A null
    text has no features; a null doc_id counts as an id of its own; repeated rows
    count one by one and share their score.
    """
    counted = saved(count_features(docs, run))
    wanted = histogram(count_features(target.select(F.lit(0).alias("doc_id"), "text"), run))
    scored = saved(score(counted, gains(histogram(counted), wanted), seed))
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    placed = place_rows(scored, able.desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))

"""A reproducible shuffle of a table into shards of equal row counts.

Rows get gapless numbers, a keyed Feistel permutation scatters the numbers, and
a row's shard and slot follow from its new number alone: anyone who knows the
seed, the number of rows and a row's number can compute where the row went, and
no shard list is stored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered bucket by bucket; this bounds the table of bucket counts.
BUCKETS = 4096
ROUNDS = 6


def number_rows(df: DataFrame, key: str, ties: list[str] = [],
                buckets: int = BUCKETS) -> DataFrame:
    """Add ``row_no`` (0 to rows - 1, gapless) and ``n_rows``.

    The numbers depend only on the rows, not on files or partitions.  Rows are
    dealt into hash buckets of ``key`` and numbered within each bucket by
    ``key`` and ``ties``; a table of at most ``buckets`` counts gives each
    bucket its first number.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    counts = df.select(bucket.alias("_bucket")).groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"),
        F.sum("count").over(Window.partitionBy()).alias("n_rows"))
    within = Window.partitionBy("_bucket").orderBy(key, *ties)
    return (df.withColumn("_bucket", bucket)
            .withColumn("_rank", F.row_number().over(within))
            .join(F.broadcast(offsets), "_bucket")
            .withColumn("row_no", F.col("_first") + F.col("_rank") - 1)
            .drop("_bucket", "_first", "_rank"))


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A permutation of 0..n-1 applied to ``numbers``.

    A balanced Feistel network permutes the smallest even-bit domain that holds
    n; a number that lands outside 0..n-1 walks on along its cycle until it is
    inside, which keeps the map one to one.
    """
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for i in range(ROUNDS):
            key = np.uint64((seed * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03 + 1) % 2**64)
            h = (right + key) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((h ^ (h >> np.uint64(32))) & mask)
        return (left << shift) | right

    out = network(numbers.astype(np.uint64))
    outside = np.flatnonzero(out >= n)
    while len(outside):
        out[outside] = network(out[outside])
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def shuffled(row_no: Column, n_rows: Column, seed: int) -> Column:
    """The permuted row number."""

    @F.pandas_udf("long")
    def moved(numbers: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), int(total.iloc[0]), seed)
                         if len(numbers) else numbers)

    return moved(row_no, n_rows)


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 42) -> DataFrame:
    """Deal documents into ``shards`` shuffled shards whose row counts differ by
    one at most.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law ('rows'), shard,
    slot (gapless from 0 within the shard) and grown_shard (null: with another
    shard count every row may move).  A null text counts as empty; repeated rows
    each get a place of their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = number_rows(rows, "doc_id", ["size", "text_crc32"]).withColumn(
        "_at", shuffled(F.col("row_no"), F.col("n_rows"), seed))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.pmod(F.col("_at"), F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"_at div {int(shards)}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))

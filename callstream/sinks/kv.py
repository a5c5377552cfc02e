"""Keyed stores: one named hash of text fields, last write wins.

A job upserts absolute values (a word's count, a caller's total), never
increments, so writing a batch twice leaves the store as writing it once.

``RedisHash`` sets fields with ``HSET`` from the executors, one pipelined client
per partition (the ``redis`` package must be installed on the executors).
``FolderHash`` keeps the same hash as per-batch Parquet folders on shared
storage, for deployments without a key-value server; reading it folds the
batches, last write wins, and ``compact`` keeps that short.

A value may be null (a total over nothing): Redis holds it as an empty text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstream.sinks.folders import latest_per_key, read_batches, whole_attempts, write_batch

ENTRY_SCHEMA = T.StructType([T.StructField("hash", T.StringType()),
                             T.StructField("field", T.StringType()),
                             T.StructField("value", T.StringType())])


#: Where a folder hash keeps its compactions.
FOLDED = "_folded"


@dataclass(frozen=True)
class RedisHash:
    """A hash in a Redis database, written with ``HSET``."""

    host: str
    port: int = 6379
    db: int = 0
    password: str | None = None
    pipeline_size: int = 1000

    def upsert(self, entries: DataFrame, batch_id: int) -> None:
        host, port, db, password, size = (self.host, self.port, self.db, self.password,
                                          self.pipeline_size)

        def write(rows: Iterator) -> None:
            import redis

            client = redis.Redis(host=host, port=port, db=db, password=password)
            pipe = client.pipeline(transaction=False)
            n = 0
            for r in rows:
                pipe.hset(r["hash"], r["field"], "" if r["value"] is None else r["value"])
                n += 1
                if n % size == 0:
                    pipe.execute()
            pipe.execute()
            client.close()

        entries.select("hash", "field", "value").foreachPartition(write)

    def entries(self, spark: SparkSession, hash_name: str) -> DataFrame:
        """The hash's fields, read with ``HSCAN`` by one executor task and
        streamed back in Arrow batches - never gathered on the driver."""
        host, port, db, password, size = (self.host, self.port, self.db, self.password,
                                          self.pipeline_size)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import redis

            for _ in batches:
                client = redis.Redis(host=host, port=port, db=db, password=password)
                chunk = []
                for field, value in client.hscan_iter(hash_name, count=size):
                    chunk.append((hash_name, field.decode(), value.decode() or None))
                    if len(chunk) >= size:
                        yield pd.DataFrame(chunk, columns=["hash", "field", "value"])
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=["hash", "field", "value"])
                client.close()

        # a scan may return a field more than once
        return (spark.range(1, numPartitions=1).mapInPandas(scan, ENTRY_SCHEMA)
                .dropDuplicates(["hash", "field"]))


@dataclass(frozen=True)
class FolderHash:
    """A hash kept as one Parquet folder per written batch under ``path``."""

    path: str

    def upsert(self, entries: DataFrame, batch_id: int) -> None:
        write_batch(entries.select("hash", "field", "value"), self.path, batch_id)

    def _folded(self, spark: SparkSession) -> tuple[int, DataFrame]:
        """The last compaction: the batch it goes up to, and its entries."""
        folds = whole_attempts(spark, f"{self.path}/{FOLDED}")
        if not folds:
            return -1, spark.createDataFrame([], ENTRY_SCHEMA)
        last = max(folds)
        return last, spark.read.schema(ENTRY_SCHEMA).parquet(folds[last])

    def entries(self, spark: SparkSession, hash_name: str | None = None) -> DataFrame:
        upto, folded = self._folded(spark)
        batches = read_batches(spark, self.path, ENTRY_SCHEMA, after=upto)
        out = latest_per_key(folded.withColumn("batch_id", F.lit(upto)).unionByName(batches),
                             ["hash", "field"])
        if hash_name is not None:
            out = out.where(F.col("hash") == F.lit(hash_name))
        return out.select("hash", "field", "value")

    def compact(self, spark: SparkSession) -> None:
        """Write the current entries as one table; later reads start from it and
        skip the batches before.  Those may then be deleted."""
        upto, _ = self._folded(spark)
        newer = whole_attempts(spark, self.path, after=upto)
        if newer:
            self.entries(spark).write.mode("errorifexists").parquet(
                f"{self.path}/{FOLDED}/batch_id={max(newer)}/attempt={uuid.uuid4().hex}")


def hash_upserter(store, hash_name: str, field: str, value: str):
    """A ``foreachBatch`` callback upserting ``field`` -> ``value`` (as text)
    into the hash ``hash_name``; rows with a null field have no key and are
    skipped."""
    def write(df: DataFrame, batch_id: int) -> None:
        entries = (df.where(F.col(field).isNotNull())
                   .select(F.lit(hash_name).alias("hash"), F.col(field).cast("string").alias("field"),
                           F.col(value).cast("string").alias("value")))
        store.upsert(entries, batch_id)
    return write

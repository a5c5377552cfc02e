"""Folder sinks whose writes can be repeated safely.

A streaming ``foreachBatch`` callback may run again for the same batch after a
failure, even one that had written its rows.  Every attempt therefore writes all
of the batch to a folder of its own, ``batch_id=N/attempt=...``, which Spark marks
with ``_SUCCESS`` when it is whole.  ``read_batches`` takes one whole attempt of
each batch, so neither a repeated nor a half-finished write shows.  Nothing is
deleted or overwritten.

A folder belongs to the stream that first wrote to it.  Batch numbers start at 0
with every new checkpoint, so a second stream would mix up its batches with the
first one's; it gets an error instead.

An update-mode stream written this way is a changelog of changed rows per batch;
``latest_per_key`` folds it to the current value of every key (last write wins).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OWNER = "_owner"


def hadoop_path(spark: SparkSession, path: str):
    """A path on the file system it names, as (file system, path)."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def stream_id(spark: SparkSession) -> str:
    """The id of the stream whose batch is being written, which its checkpoint
    keeps across restarts; '-' outside of a stream."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "-"


def claim(spark: SparkSession, path: str, owner: str) -> None:
    """Make ``path`` the folder of one stream, or fail if it is another's."""
    fs, marker = hadoop_path(spark, f"{path.rstrip('/')}/{OWNER}")
    if fs.exists(marker):
        stream = fs.open(marker)
        try:
            found = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if found != owner:
            raise RuntimeError(f"{path} holds the batches of another stream; go on from that "
                               "stream's checkpoint, or write to a new folder")
        return
    out = fs.create(marker, False)
    try:
        out.write(bytearray(owner.encode()))
    finally:
        out.close()


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one attempt of a micro-batch under ``path``."""
    path = path.rstrip("/")
    claim(df.sparkSession, path, stream_id(df.sparkSession))
    df.write.mode("errorifexists").format(fmt).save(
        f"{path}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}")


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` callback that writes each batch with :func:`write_batch`."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, fmt)
    return write


def whole_attempts(spark: SparkSession, path: str, after: int = -1,
                   only: int | None = None) -> dict[int, str]:
    """Batch number -> folder of one whole attempt, for batches after ``after``, or
    for the ``only`` one asked for."""
    batch = "*" if only is None else only
    fs, pattern = hadoop_path(spark, f"{path.rstrip('/')}/batch_id={batch}/attempt=*/_SUCCESS")
    found: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent()
        batch = int(folder.getParent().getName().removeprefix("batch_id="))
        if batch > after:
            found[batch] = min(found.get(batch, folder.toString()), folder.toString())
    return found


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None,
                 after: int = -1) -> DataFrame:
    """All batches written under ``path``, with their ``batch_id``.  Without any,
    ``schema`` says what the empty result looks like."""
    folders = whole_attempts(spark, path, after)
    if not folders and schema is not None:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*folders.values()).drop("attempt")


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key; ``batch_id`` is dropped.

    Keys compare null-safely, so a null key is one key.
    """
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = (batches.groupBy(*keys)
              .agg(F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_l")))
    return latest.select(*keys, *[F.col("_l")[c].alias(c) for c in values])


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text column as plain text files, one value per record (a value
    holding newlines spans several lines)."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)

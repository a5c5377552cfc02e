"""Readers for the stored feeds and record tables.

Each feed is one Parquet dataset per name inside a data folder.  Batch jobs read
it with ``read_table``; streaming jobs read the same files as a stream with
``read_table_stream``, which keeps the declared schema instead of inferring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream import schema

#: Declared schemas of the feeds the jobs read.
FEED_SCHEMAS = {
    "station_logs": schema.STATION_LOG,
    "station_lines": schema.TEXT_FEED,
    "short_lines": schema.TEXT_FEED,
    "station_first_lines": schema.TEXT_FEED,
    "word_lines": schema.TEXT_FEED,
    "topic_messages": schema.TOPIC_MESSAGE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored feed as a stream of files, with its declared schema.

    A feed of many part files is a folder, and new files in it are new input.  A
    feed of one file is found by its name in the data folder.
    ``max_files_per_trigger`` bounds a micro-batch.
    """
    path = table_path(data_dir, name)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(where).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def epoch_ms(ts_col: str) -> F.Column:
    """A timestamp as epoch milliseconds, microseconds cut off."""
    return F.unix_millis(F.col(ts_col))

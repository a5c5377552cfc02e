"""Raw text sources: files of lines, a line socket, and call files read with a
declared layout.

A text file has no arrival numbers, so jobs that depend on arrival order
(running totals, lateness, ties) should be fed from a source that carries one
(``seq`` of a recorded feed, or a topic's partition and offset); the readers here
keep the file name and, for batch reads, the line's position in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.sources import lines


def read_text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` as ``value``, with ``file``.

    As a stream, new files are picked up as they appear.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.text(path)
    return df.select("value", F.col("_metadata.file_path").alias("file"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as a stream with a ``value`` column (Spark's
    ``socket`` source; for trials only - it keeps no offsets, so a restart loses
    what was in flight)."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())


def read_call_file(spark: SparkSession, path: str, layout: str = "sql", mode: str = "strict",
                   view: str | None = None, stream: bool = False) -> DataFrame:
    """A headerless call file read with a declared layout (names and types in
    order).  Strict mode fails on the first malformed line; lenient mode skips
    malformed lines.  With ``view`` the table is registered under that name."""
    text = read_text_lines(spark, path, stream=stream)
    if mode == "strict":
        table = lines.parse_lines(text, layout, mode="strict", keep=("file",)).drop("ok", "file")
    else:
        table = lines.good_lines(text, layout, keep=())
    if view:
        table.createOrReplaceTempView(view)
    return table


def schema_report(df: DataFrame) -> str:
    """The table schema as a tree of names, types and nullability."""
    return df.schema.treeString()

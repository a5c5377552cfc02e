"""Message-topic sources: subscribe to a broker topic, decode and parse messages.

``subscribe`` reads a topic by name from a Kafka-compatible broker (the
``spark-sql-kafka`` package must be on the classpath).  Everything after it works
on any DataFrame of the broker's shape - ``key``, ``value`` (binary), ``topic``,
``partition``, ``offset``, ``timestamp`` - whether read live, from a stored copy
of the topic, or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.sources import lines

#: The topic the call records are published to.
CALL_TOPIC = "cell-call-records"


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str = CALL_TOPIC,
              starting_offsets: str | None = None, stream: bool = True,
              options: dict[str, str] | None = None) -> DataFrame:
    """Read ``topic`` by name.  A stream starts at ``starting_offsets`` on its
    first run (``latest`` by default) and afterwards resumes from its
    checkpoint; a batch read covers ``starting_offsets`` (``earliest`` by
    default) to the latest offsets."""
    reader = spark.readStream if stream else spark.read
    start = starting_offsets or ("latest" if stream else "earliest")
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", start))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def utf8_text(col: str | Column) -> Column:
    """Bytes decoded as UTF-8; bytes that cannot be part of a valid sequence
    become U+FFFD, and null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, key, value`` with text key and value."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def parse_calls(messages: DataFrame, layout: str = "station_first") -> DataFrame:
    """Parse message values as call lines; tombstones (null values) are dropped.
    Returns the message coordinates, ``ok`` and the typed fields."""
    text = messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", utf8_text("value").alias("value"))
    return lines.parse_lines(text, layout, keep=("topic", "partition", "offset", "value"))


def good_calls(messages: DataFrame, layout: str = "station_first") -> DataFrame:
    """The messages that parse, as typed call records keyed by coordinates."""
    text = messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", utf8_text("value").alias("value"))
    return lines.good_lines(text, layout, keep=("topic", "partition", "offset"))


def bad_messages(messages: DataFrame, layout: str = "station_first") -> DataFrame:
    """Messages with a value that does not parse, for quarantine."""
    text = messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", utf8_text("value").alias("value"))
    return lines.bad_lines(text, layout, keep=("topic", "partition", "offset"))

"""One clean table of the distinct calls of all raw feeds and the message topic.

The same call often arrives more than once: a producer sends it again, or two feeds
carry it.  Lines and messages with the same seven fields are copies of one call.  They
are counted with a partial aggregate on the map side, so a call that was sent very
often costs each task one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.sources import lines, topic
from callstream.sources.tables import read_table

#: The layout of each feed's lines.
LINE_FEEDS = {"station_lines": "full", "short_lines": "short",
              "station_first_lines": "station_first"}
MESSAGE_FEED, MESSAGE_LAYOUT = "topic_messages", "station_first"

#: What tells two calls apart.
CALL = ["station_id", "call_index", "call_out", "call_in", "call_time", "call_type", "duration"]
#: Where a line or message lies: its feed, its topic and partition (null for a line),
#: and its arrival number or offset there.
PLACE = ["feed", "topic", "partition", "position"]


def read_feeds(spark: SparkSession, data_dir: str) -> list[tuple[DataFrame, str]]:
    """Every feed with its layout: place, arrived (when it came in) and value (text).
    Messages without a value are left out."""
    feeds = [(read_table(spark, data_dir, name).select(
        F.lit(name).alias("feed"), F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"), F.col("seq").alias("position"),
        F.col("arrival_ts").alias("arrived"), "value"), layout)
        for name, layout in LINE_FEEDS.items()]
    messages = read_table(spark, data_dir, MESSAGE_FEED).where("value is not null").select(
        F.lit(MESSAGE_FEED).alias("feed"), "topic", "partition",
        F.col("offset").alias("position"), F.col("timestamp").alias("arrived"),
        topic.utf8_text("value").alias("value"))
    return [*feeds, (messages, MESSAGE_LAYOUT)]


def merge_copies(calls: DataFrame) -> DataFrame:
    """One row for each distinct call, with copies (rows that carried it) and first_seen
    (the earliest ``arrived`` among them).  Null fields are equal to each other."""
    return calls.groupBy(*CALL).agg(F.count(F.lit(1)).alias("copies"),
                                    F.min("arrived").alias("first_seen"))


def merge_call_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct calls of all feeds, with the number of copies and the first arrival.

    Calls of the short layout have no station and no duration, so they are never copies
    of a call from another layout.
    """
    good = [lines.good_lines(feed, layout, keep=("arrived",))
            for feed, layout in read_feeds(spark, data_dir)]
    return merge_copies(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), good))


def rejected_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines and messages of all feeds that don't parse: place, value and reason."""
    return reduce(DataFrame.unionByName, [lines.bad_lines(feed, layout, keep=tuple(PLACE))
                                          for feed, layout in read_feeds(spark, data_dir)])


def write_merged(spark: SparkSession, data_dir: str, table_dir: str, quarantine_dir: str) -> None:
    """Write the merged calls as one table, and what doesn't parse to quarantine.  Neither
    folder may exist yet.  The feeds are read twice, which costs less than keeping them."""
    merge_call_feeds(spark, data_dir).write.mode("errorifexists").parquet(table_dir)
    rejected_input(spark, data_dir).write.mode("errorifexists").parquet(quarantine_dir)

"""Jobs over the call-record message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callstream.operators import windows
from callstream.sources import topic
from callstream.sources.tables import read_table

CALL_COLUMNS = ["topic", "partition", "offset", "station_id", "call_index", "call_out",
                "call_in", "call_time", "call_type", "duration"]


def topic_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the stored topic from the earliest offset, key and value
    as text."""
    return topic.decode_messages(read_table(spark, data_dir, "topic_messages"))


def calls_table_from_stream(spark: SparkSession, data_dir: str,
                            view: str = "topic_calls") -> DataFrame:
    """Messages parsed in the station-first layout as typed calls, one row per
    good message, registered as temp view ``view``."""
    calls = topic.good_calls(read_table(spark, data_dir, "topic_messages")).select(*CALL_COLUMNS)
    calls.createOrReplaceTempView(view)
    return calls


def longest_call_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest successful call per station and 10 s / 5 s window from the topic.

    Partitions share no order, so ties on duration are broken by the message
    coordinates: a deterministic but otherwise arbitrary pick.
    """
    calls = topic.good_calls(read_table(spark, data_dir, "topic_messages"))
    ok = windows.only_success(calls).select(
        "station_id", "call_out", "call_in", "call_time", "duration", "partition", "offset")
    best = windows.longest_call(ok, ["station_id"], order=("duration", "partition", "offset"))
    return best.select("station_id", "window_start", "window_end", "call_out", "call_in",
                       "duration", "call_time")


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with a value that does not parse in the station-first layout,
    with their coordinates, the decoded text and a reason (``fields`` when too
    few fields remain, else ``number``), for review and replay."""
    return topic.bad_messages(read_table(spark, data_dir, "topic_messages"))


def ingest_calls_station_first(spark: SparkSession, data_dir: str, mode: str = "lenient"
                               ) -> DataFrame:
    """Every message with a value, parsed in the station-first layout, with
    ``ok`` and the typed fields (null on a bad message), keyed by topic,
    partition and offset; strict mode fails on the first bad message."""
    parsed = topic.parse_calls(read_table(spark, data_dir, "topic_messages"))
    if mode == "strict":
        from callstream.sources import lines

        return lines.parse_lines(parsed.select("topic", "partition", "offset", "value"),
                                 "station_first", mode="strict",
                                 keep=("topic", "partition", "offset"))
    return parsed.drop("value")

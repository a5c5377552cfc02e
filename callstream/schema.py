"""Schemas of the call record and of the raw feeds."""

from pyspark.sql import types as T

#: The typed call record, with ``seq`` (arrival order) and ``arrival_ts``.
STATION_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("call_index", T.IntegerType()),
    T.StructField("call_out", T.StringType()),
    T.StructField("call_in", T.StringType()),
    T.StructField("call_time", T.LongType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

#: A raw text feed: one line per row, numbered in arrival order.
TEXT_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

#: A message topic as a broker delivers it.
TOPIC_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: The outcome the jobs treat as a completed call, compared exactly.
SUCCESS = "success"

"""Talk time of successful calls per calling number.

``talk_time_by_caller`` is the SQL job: the call file is read with the declared
seven-column schema (``no, sid, call_in, times, call_out, flag, duration`` -
``sid`` holds the calling number), registered as a named table and queried with
``SELECT sid, SUM(duration) ... WHERE flag = 'success' GROUP BY sid``.
``talk_time_changelog`` is that query's result as it changes record by record,
as a retract changelog, and ``talk_time_adds`` keeps its additions.
``success_duration_by_caller`` is the same total over the typed call records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.operators.changelog import retract_changelog
from callstream.plans import sqlparts
from callstream.sources import lines
from callstream.sources.tables import read_table

#: Arrival numbers per range of the running totals.  A caller has few calls in a
#: range, so the ranges are wide: the summary of a range then holds each caller once.
TOTALS_WIDTH = 1 << 26

#: The SQL the talk-time job runs over the registered call table.
TALK_TIME_QUERY = ("SELECT sid, SUM(duration) AS total_duration FROM {table} "
                   "WHERE flag = 'success' GROUP BY sid")


def call_csv_table(spark: SparkSession, data_dir: str, mode: str = "lenient",
                   name: str = "call_csv") -> DataFrame:
    """The call file in the ``sql`` layout, registered as temp view ``name``.

    Lenient mode skips lines that do not parse; strict mode fails on the first.
    """
    feed = read_table(spark, data_dir, "station_lines")
    if mode == "strict":
        table = lines.parse_lines(feed, "sql", mode="strict").drop("ok")
    else:
        table = lines.good_lines(feed, "sql")
    table.createOrReplaceTempView(name)
    return table


def talk_time_by_caller(spark: SparkSession, data_dir: str, mode: str = "lenient") -> DataFrame:
    """Total talk time of successful calls per ``sid``, by SQL."""
    call_csv_table(spark, data_dir, mode=mode, name="call_csv")
    return spark.sql(TALK_TIME_QUERY.format(table="call_csv"))


def talk_time_changelog(spark: SparkSession, data_dir: str,
                        bucket_width: int = TOTALS_WIDTH) -> DataFrame:
    """The talk-time result as a retract changelog, in ``seq`` order per ``sid``."""
    ok = (lines.good_lines(read_table(spark, data_dir, "station_lines"), "sql")
          .where(F.col("flag") == F.lit("success")))
    log = retract_changelog(ok, "sid", "duration", total="total_duration",
                            bucket_width=bucket_width)
    return log.select("seq", "is_add", "sid", "total_duration")


def talk_time_adds(spark: SparkSession, data_dir: str,
                   bucket_width: int = TOTALS_WIDTH) -> DataFrame:
    """Every intermediate total per ``sid``: the additions of the changelog."""
    log = talk_time_changelog(spark, data_dir, bucket_width)
    return log.where(F.col("is_add")).select("seq", "sid", "total_duration")


def success_duration_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of durations of successful calls per ``call_out`` over the typed
    records, redelivered copies included; a null caller is one group."""
    logs = read_table(spark, data_dir, "station_logs")
    return (logs.where(F.col("call_type") == F.lit("success"))
            .groupBy("call_out").agg(F.sum("duration").alias("total_duration")))


_GOOD_SQL = sqlparts.good_lines("station_lines", "sql")

TALK_TIME_BY_CALLER_SQL = f"""
SELECT sid, CAST(sum(duration) AS BIGINT) AS total_duration
FROM ({_GOOD_SQL}) WHERE flag = 'success' GROUP BY sid
"""

_RUNNING = f"""
WITH ok AS (SELECT * FROM ({_GOOD_SQL}) WHERE flag = 'success'),
run AS (
  SELECT seq, sid, duration,
         CAST(sum(duration) OVER (PARTITION BY sid ORDER BY seq) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY sid ORDER BY seq) AS n
  FROM ok)
"""

TALK_TIME_CHANGELOG_SQL = _RUNNING + """
SELECT seq, true AS is_add, sid, total AS total_duration FROM run WHERE n = 1 OR duration <> 0
UNION ALL
SELECT seq, false AS is_add, sid, total - duration AS total_duration
FROM run WHERE n > 1 AND duration <> 0
"""

TALK_TIME_ADDS_SQL = _RUNNING + """
SELECT seq, sid, total AS total_duration FROM run WHERE n = 1 OR duration <> 0
"""

SUCCESS_DURATION_BY_CALLER_SQL = """
SELECT call_out, CAST(sum(duration) AS BIGINT) AS total_duration
FROM station_logs WHERE call_type = 'success' GROUP BY call_out
"""

STORED_TALK_TIME_SQL = """
SELECT call_out, CAST(sum(duration) AS BIGINT) AS total_duration
FROM station_logs WHERE call_type = 'success' AND call_out IS NOT NULL GROUP BY call_out
"""

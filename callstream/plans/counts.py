"""Calls per outcome in tumbling and sliding windows.

The arrival-time jobs window by when a line reached the stream (``arrival_ts``
as epoch ms, microseconds cut off) and ignore the call's own time; a line sent
again is a new arrival and counts again.  The event-time job windows by
``call_time`` and leaves a line out of each window that the 3 s watermark had
already closed when it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.functions.user import (Accumulator, accumulate, merge_accumulators, order_span,
                                       process_windows)
from callstream.operators import lateness, windows
from callstream.operators.running import BUCKET_WIDTH
from callstream.plans import sqlparts
from callstream.sources import lines
from callstream.sources.tables import epoch_ms, read_table


def good_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short-layout lines that parse, with ``seq`` and ``arrival_ts``."""
    return lines.good_lines(read_table(spark, data_dir, "short_lines"), "short",
                            keep=("seq", "arrival_ts"))


def count_by_arrival(spark: SparkSession, data_dir: str, size_ms: int,
                     slide_ms: int | None = None) -> DataFrame:
    """Good short-layout lines per outcome and arrival-time window."""
    calls = good_short_lines(spark, data_dir)
    return windows.count_per_window(calls, ["call_type"], epoch_ms("arrival_ts"), size_ms, slide_ms)


def outcome_count_tumbling_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per outcome in 5 s tumbling windows of arrival time."""
    return count_by_arrival(spark, data_dir, 5_000)


def outcome_count_tumbling_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per outcome in 10 s tumbling windows of arrival time."""
    return count_by_arrival(spark, data_dir, 10_000)


def outcome_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per outcome over the last 10 s of arrival time, every 5 s."""
    return count_by_arrival(spark, data_dir, 10_000, 5_000)


def outcome_count_sliding_event_time(spark: SparkSession, data_dir: str,
                                     bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Calls per outcome in 10 s / 5 s event-time windows, late lines left out
    of the windows already closed at their arrival."""
    calls = good_short_lines(spark, data_dir).select("seq", "call_time", "call_type")
    marked = lateness.with_watermark_before(calls, bucket_width=bucket_width)
    pairs = lateness.window_pairs(marked, windows.SIZE_MS, windows.SLIDE_MS).where(F.col("on_time"))
    return (pairs.groupBy("call_type", "window_start").agg(F.count(F.lit(1)).alias("calls"))
            .select("call_type", "window_start",
                    (F.col("window_start") + F.lit(windows.SIZE_MS)).alias("window_end"), "calls"))


def typed_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records with an outcome, and their arrival time in epoch ms."""
    logs = read_table(spark, data_dir, "station_logs")
    return (logs.where(F.col("call_type").isNotNull())
            .select("seq", "call_type", "duration", epoch_ms("arrival_ts").alias("arrival_ms")))


def udaf_window_aggregate(spark: SparkSession, data_dir: str,
                          accumulator: Accumulator | None = None) -> DataFrame:
    """A user accumulator per outcome over 10 s / 5 s arrival-time windows; the
    default counts rows into ``calls``.

    Rows are accumulated per 5 s pane and each window then merges its two pane
    accumulators, so every row is added once, not once per window; this is
    sound because an accumulator's result does not depend on the split."""
    acc = accumulator or Accumulator.count("calls")
    rows = typed_by_arrival(spark, data_dir).withColumn(
        "pane", windows.pane_of(F.col("arrival_ms"), windows.SLIDE_MS))
    panes = accumulate(rows, ["call_type", "pane"], acc, order="seq", finish=False,
                       fields=None if accumulator else [],
                       span=order_span(read_table(spark, data_dir, "station_logs"), "seq"))
    per_window = merge_accumulators(
        windows.panes_to_windows(panes, windows.SIZE_MS, windows.SLIDE_MS),
        ["call_type", "window_start"], acc)
    return per_window.select("call_type", "window_start",
                             (F.col("window_start") + F.lit(windows.SIZE_MS)).alias("window_end"),
                             *[c for c in per_window.columns if c not in ("call_type", "window_start")])


def udtf_window_process(spark: SparkSession, data_dir: str, fn=None, schema=None) -> DataFrame:
    """A user function over each outcome's 10 s tumbling arrival-time window,
    given the key, the bounds and all the rows; the default emits the count."""
    rows = windows.assign_windows(typed_by_arrival(spark, data_dir), "arrival_ms",
                                  windows.SIZE_MS, None)
    rows = rows.withColumn("window_end", F.col("window_start") + F.lit(windows.SIZE_MS))
    return process_windows(rows, ["call_type", "window_start", "window_end"], fn, schema)


_SHORT = sqlparts.parsed_lines("short_lines", "short", keep="seq, arrival_ts")


def _arrival_counts(size: int, slide: int) -> str:
    return f"""
SELECT call_type, window_start, window_start + {size} AS window_end, count(*) AS calls
FROM (SELECT call_type, (t - t % {slide}) - k * {slide} AS window_start
      FROM (SELECT call_type, epoch_us(arrival_ts) // 1000 AS t FROM ({_SHORT}) WHERE ok),
           range({size // slide}) r(k))
GROUP BY call_type, window_start
"""


OUTCOME_COUNT_TUMBLING_5S_SQL = _arrival_counts(5000, 5000)
OUTCOME_COUNT_TUMBLING_10S_SQL = _arrival_counts(10000, 10000)
OUTCOME_COUNT_SLIDING_SQL = _arrival_counts(10000, 5000)

OUTCOME_COUNT_SLIDING_EVENT_TIME_SQL = f"""
WITH good AS (SELECT * FROM ({_SHORT}) WHERE ok),
marked AS (
  SELECT *, coalesce(max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                 AND 1 PRECEDING), 0) - 3000 AS watermark
  FROM good),
pairs AS (
  SELECT m.*, (call_time - (call_time % 5000 + 5000) % 5000) - k * 5000 AS window_start
  FROM marked m, (VALUES (0), (1)) o(k))
SELECT call_type, window_start, window_start + 10000 AS window_end, count(*) AS calls
FROM pairs WHERE window_start + 9999 > watermark
GROUP BY call_type, window_start
"""


def _typed_counts(size: int, slide: int) -> str:
    return f"""
SELECT call_type, window_start, window_start + {size} AS window_end, count(*) AS calls
FROM (SELECT call_type, (t - t % {slide}) - k * {slide} AS window_start
      FROM (SELECT call_type, epoch_us(arrival_ts) // 1000 AS t FROM station_logs
            WHERE call_type IS NOT NULL),
           range({size // slide}) r(k))
GROUP BY call_type, window_start
"""


UDAF_WINDOW_AGGREGATE_SQL = _typed_counts(10000, 5000)
UDTF_WINDOW_PROCESS_SQL = _typed_counts(10000, 10000)

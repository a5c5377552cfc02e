"""Jobs that run as Structured Streaming queries over a recorded feed.

Each function streams a stored feed to completion (``availableNow``) and returns
what the sink holds afterwards.  Its checkpoint and its output lie together in the
folder ``run``: a second call with the same folder goes on where the first one
stopped and reads only new files.  Without ``run`` a new folder under the session's
checkpoint root is used.  ``max_files_per_trigger`` bounds a micro-batch, for feeds
with a long backlog.  Run against a live source, the same
stream definitions in :mod:`callstream.streaming.jobs` run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.schema import TEXT_FEED
from callstream.session import run_folder
from callstream.sinks.folders import batch_writer, latest_per_key, read_batches
from callstream.sinks.kv import FolderHash, hash_upserter
from callstream.sources import lines
from callstream.sources.tables import read_table_stream, table_path
from callstream.streaming import jobs
from callstream.streaming.ontime import OnTimeWindows
from callstream.streaming.replay import replay_feed
from callstream.streaming.totals import RunningTotals

#: Windows of the streams that leave out late calls record by record.
LONGEST_CALLS = OnTimeWindows(
    parse=lambda feed: lines.good_lines(feed, "full"), keys=("station_id",),
    counts="call_type = 'success'", value="max(struct(duration, seq, call_out, call_in, call_time))",
    merge="max")
OUTCOME_COUNTS = OnTimeWindows(
    parse=lambda feed: lines.good_lines(feed, "short"), keys=("call_type",),
    counts="true", value="count(1)", merge="sum")
#: Hash names of the keyed stores.
WORD_HASH = "word_count"
TALK_TIME_HASH = "talk_time"


def longest_call_per_station_stream(spark: SparkSession, data_dir: str, batches: int = 4
                                    ) -> DataFrame:
    """The flagship as a micro-batch stream: the line feed is replayed in
    ``batches`` arrival-ordered batches, windows are appended to a Parquet folder
    as the 3 s watermark closes them, and the folder is returned.  Windows the
    final watermark leaves open are not emitted, as on a live stream.  Each batch
    is written by its share of the shuffle's tasks."""
    run = run_folder(spark, "longest_call_stream")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = max(1, partitions // batches)
    feed = replay_feed(spark, table_path(data_dir, "station_lines"), f"{run}/feed", batches * width)
    lines = (spark.readStream.schema(TEXT_FEED).option("maxFilesPerTrigger", str(width))
             .parquet(feed))
    jobs.start_to_folder(jobs.longest_call_stream(lines), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def longest_call_on_time_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The longest call per station and window as a stream that judges every call by the
    watermark at its own arrival: the same rows as the on-time batch job, whatever
    the batches and after any stops.  The end of the feed closes the open windows."""
    return on_time(spark, read_table_stream(spark, data_dir, "station_lines", max_files_per_trigger),
                   LONGEST_CALLS, run).select(
        "station_id", "window_start", "window_end", "value.call_out", "value.call_in",
        "value.duration", "value.call_time")


def outcome_count_on_time_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Calls per outcome and event-time window as a stream, each line left out of the
    windows that had closed when it arrived."""
    return on_time(spark, read_table_stream(spark, data_dir, "short_lines", max_files_per_trigger),
                   OUTCOME_COUNTS, run).withColumnRenamed("value", "calls").select(
        "call_type", "window_start", "window_end", "calls")


def on_time(spark: SparkSession, feed: DataFrame, windows: OnTimeWindows, run: str | None
            ) -> DataFrame:
    """Take what is new in a feed into the windows kept in ``run``; returns them all."""
    run = run or run_folder(spark, "on_time_windows")
    jobs.start_foreach_batch(feed, windows.writer(run), f"{run}/checkpoint", mode="append")
    return windows.results(spark, run)


def talk_time_changelog_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The retract changelog of talk time per caller as a stream: the rows of the batch job,
    whatever the batches and after any stops."""
    feed = read_table_stream(spark, data_dir, "station_lines", max_files_per_trigger)
    return running_totals(spark, feed, jobs.talk_time_changes(), run)


def running_word_count_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The count of each word so far at every occurrence, as a stream."""
    feed = read_table_stream(spark, data_dir, "word_lines", max_files_per_trigger)
    return running_totals(spark, feed, jobs.running_word_counts(), run)


def running_totals(spark: SparkSession, feed: DataFrame, totals: RunningTotals,
                   run: str | None) -> DataFrame:
    """Take what is new in a feed into the totals kept in ``run``; returns all rows so far."""
    run = run or run_folder(spark, "running_totals")
    jobs.start_foreach_batch(feed, totals.writer(run), f"{run}/checkpoint", mode="append")
    return read_batches(spark, f"{run}/rows").drop("batch_id")


def continuous_sql_talk_time(spark: SparkSession, data_dir: str, run: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The talk-time SQL kept running over the record stream, registered as a
    table; the changed totals of each batch are written per batch and folded to
    the current totals."""
    run = run or run_folder(spark, "continuous_sql_talk_time")
    records = read_table_stream(spark, data_dir, "station_logs", max_files_per_trigger)
    totals = jobs.talk_time_sql_stream(spark, records)
    jobs.start_foreach_batch(totals, batch_writer(f"{run}/changes"), f"{run}/checkpoint")
    return latest_per_key(read_batches(spark, f"{run}/changes", totals.schema), ["call_out"])


def talk_time_upsert_store(spark: SparkSession, data_dir: str, store=None, run: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Successful talk time per caller, upserted into a keyed store as the
    record stream flows; returns the store's entries.  Callers that are null
    have no key and are left out."""
    run = run or run_folder(spark, "talk_time_store")
    store = store or FolderHash(f"{run}/store")
    records = read_table_stream(spark, data_dir, "station_logs", max_files_per_trigger)
    totals = (records.where(F.col("call_type") == F.lit("success"))
              .groupBy("call_out").agg(F.sum("duration").alias("total_duration")))
    jobs.start_foreach_batch(totals, hash_upserter(store, TALK_TIME_HASH, "call_out",
                                                   "total_duration"), f"{run}/checkpoint")
    entries = store.entries(spark, TALK_TIME_HASH)
    return entries.select(F.col("field").alias("call_out"),
                          F.col("value").cast("bigint").alias("total_duration"))


def word_count_to_hash(spark: SparkSession, data_dir: str, store=None,
                       hash_name: str = WORD_HASH, run: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts kept in one hash of a keyed store (field: the word,
    value: the count as text), upserted per batch; returns the hash's entries."""
    run = run or run_folder(spark, "word_count_hash")
    store = store or FolderHash(f"{run}/store")
    text = read_table_stream(spark, data_dir, "word_lines", max_files_per_trigger)
    counts = jobs.word_count_stream(text)
    jobs.start_foreach_batch(counts, hash_upserter(store, hash_name, "word", "count"),
                             f"{run}/checkpoint")
    return store.entries(spark, hash_name)


# --- stream runners over stored feeds, not registered as jobs ---------------------

def run_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str, feed: str = "station_lines",
                      layout: str = "full", mode: str = "lenient",
                      max_files_per_trigger: int | None = None) -> None:
    """Stream a raw line feed into a typed call table (``out_dir/calls``) and a
    quarantine of bad lines (``out_dir/quarantine``), one folder per batch, with
    the checkpoint in ``out_dir/checkpoint``."""
    text = read_table_stream(spark, data_dir, feed, max_files_per_trigger)
    jobs.start_foreach_batch(
        text, jobs.ingest_batch_writer(f"{out_dir}/calls", f"{out_dir}/quarantine", layout, mode),
        f"{out_dir}/checkpoint", mode="append")


def run_outcome_count_stream(spark: SparkSession, data_dir: str, out_dir: str, size: str,
                             slide: str | None = None, event_time: bool = False) -> None:
    """Stream the short-layout feed into per-outcome window counts in
    ``out_dir/counts``, appended as windows close: by arrival time, or by event
    time with the 3 s watermark when ``event_time`` is set."""
    text = read_table_stream(spark, data_dir, "short_lines")
    calls = lines.good_lines(text, "short", keep=("seq", "arrival_ts"))
    if event_time:
        calls, time_col, delay = calls.withColumn("event_ts", jobs.event_timestamp("call_time")), \
            "event_ts", jobs.DELAY
    else:
        time_col, delay = "arrival_ts", "0 seconds"
    counts = jobs.outcome_count_stream(calls, time_col, size, slide, delay)
    jobs.start_to_folder(counts, f"{out_dir}/counts", f"{out_dir}/checkpoint")


def run_topic_calls_stream(spark: SparkSession, messages: DataFrame, out_dir: str,
                           view: str = "topic_calls") -> DataFrame:
    """Stream topic messages into a typed call table and a quarantine, per batch,
    and register the parsed stream as ``view``; returns the parsed stream."""
    calls = jobs.calls_table_stream(messages, view)
    jobs.start_foreach_batch(messages, jobs.topic_calls_writer(f"{out_dir}/calls",
                                                               f"{out_dir}/quarantine"),
                             f"{out_dir}/checkpoint", mode="append")
    return calls


def run_topic_to_console(spark: SparkSession, messages: DataFrame, checkpoint: str,
                         out_dir: str | None = None, available_now: bool = False):
    """Show each message's value as text: on the console, or as text lines in
    ``out_dir``.  The checkpoint keeps the last shown offsets, so a restart
    resumes after them; where a first run starts is set when subscribing
    (``latest`` by default)."""
    from callstream.sources.topic import decode_messages

    values = decode_messages(messages).select("value")
    if out_dir is None:
        return jobs.start_to_console(values, checkpoint, available_now=available_now,
                                     wait=available_now)
    return jobs.start_to_folder(values, out_dir, checkpoint, fmt="text",
                                available_now=available_now, wait=available_now)

"""Structured Streaming forms of the jobs.

Each ``*_stream`` function takes a streaming DataFrame and returns the
streaming result; the ``start_*`` functions attach a sink and a checkpoint, so a
stopped query restarts where it left off without losing or repeating output.

Spark semantics that differ from a per-record engine, and how they are handled:

* The watermark is global and moves between micro-batches; a row is dropped
  only from windows already closed when its batch started.
* A filter placed after ``withWatermark`` would be pushed below it, so rows it
  drops would stop advancing the watermark.  The longest-call stream therefore
  keeps every parsed call and applies the success test inside the aggregate.
* Update mode emits one row per changed key per batch, not one per record; the
  per-record changelogs come from :mod:`callstream.streaming.totals`, which runs the
  batch jobs' running aggregates on each batch and carries the totals on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callstream.operators.changelog import retract_changelog
from callstream.operators.lateness import DELAY_MS
from callstream.operators.running import Running, running_aggregate
from callstream.operators.words import explode_words
from callstream.sources import lines
from callstream.streaming.totals import RunningTotals

DELAY = f"{DELAY_MS // 1000} seconds"


#: Epoch milliseconds that a timestamp can hold.
TIMESTAMP_MS = (2**63 - 1) // 1000


def event_timestamp(ms: str) -> Column:
    """Epoch milliseconds as a timestamp.  A time that no timestamp can hold, such as
    one in nanoseconds, gives null: the row joins no window and leaves the watermark
    alone."""
    fits = F.col(ms).between(-TIMESTAMP_MS, TIMESTAMP_MS)
    return F.timestamp_millis(F.when(fits, F.col(ms)))


# --- stream definitions --------------------------------------------------------

def longest_call_stream(line_stream: DataFrame, layout: str = "full", delay: str = DELAY,
                        size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Longest successful call per station and event-time window, appended once
    the watermark closes the window.  Every parsed call advances the watermark."""
    calls = (lines.good_lines(line_stream, layout)
             .withColumn("event_ts", event_timestamp("call_time"))
             .withWatermark("event_ts", delay))
    ok = F.col("call_type") == F.lit("success")
    best = F.max(F.when(ok, F.struct("duration", "seq", "call_out", "call_in", "call_time")))
    agg = (calls.groupBy("station_id", F.window("event_ts", size, slide).alias("w"))
           .agg(best.alias("best")))
    return agg.where(F.col("best").isNotNull()).select(
        "station_id",
        F.unix_millis("w.start").alias("window_start"),
        F.unix_millis("w.end").alias("window_end"),
        "best.call_out", "best.call_in", "best.duration", "best.call_time")


def with_processing_time(df: DataFrame, col: str = "arrival_ts") -> DataFrame:
    """Keep an arrival-time column the source supplies (a broker's timestamp,
    a feed's ``arrival_ts``); otherwise stamp each row with the time its
    micro-batch started, which is the same for every row of the batch."""
    return df if col in df.columns else df.withColumn(col, F.current_timestamp())


def outcome_count_stream(calls: DataFrame, time_col: str, size: str, slide: str | None = None,
                         delay: str = "0 seconds", fired_at: bool = False) -> DataFrame:
    """Calls per outcome and window of ``time_col`` (a timestamp), appended once
    the window closes.  With ``fired_at`` each row also carries the time its
    micro-batch emitted it."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = (calls.withWatermark(time_col, delay)
           .groupBy("call_type", w.alias("w"))
           .agg(F.count(F.lit(1)).alias("calls"))
           .select("call_type", F.unix_millis("w.start").alias("window_start"),
                   F.unix_millis("w.end").alias("window_end"), "calls"))
    return out.withColumn("fired_at", F.current_timestamp()) if fired_at else out


def talk_time_sql_stream(spark: SparkSession, records: DataFrame,
                         view: str = "call_records") -> DataFrame:
    """Register the record stream as ``view`` and run the talk-time SQL over it;
    use update mode to emit the changed totals each batch."""
    records.createOrReplaceTempView(view)
    query = ("SELECT call_out, SUM(duration) AS total_duration FROM {table} "
             "WHERE call_type = 'success' GROUP BY call_out")
    return spark.sql(query.format(table=view))


def word_count_stream(line_stream: DataFrame) -> DataFrame:
    """Running count per word; update mode emits the changed counts each batch."""
    return (explode_words(line_stream, keep=()).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def talk_time_changes() -> RunningTotals:
    """The per-record retract changelog of talk time per ``sid``, from the call file in the
    ``sql`` layout."""
    def successes(text: DataFrame) -> DataFrame:
        return (lines.good_lines(text, "sql").where(F.col("flag") == F.lit("success"))
                .select("seq", "sid", F.col("duration").alias("amount")))

    return RunningTotals(successes, "sid", lambda records: retract_changelog(
        records, "sid", "amount", total="total_duration"))


def running_word_counts() -> RunningTotals:
    """The count of each word so far at every occurrence; counts never expire."""
    def occurrences(text: DataFrame) -> DataFrame:
        return explode_words(text).withColumn("amount", F.lit(1).cast("long"))

    return RunningTotals(occurrences, "word", lambda records: running_aggregate(
        records, ["word"], ["seq", "pos"], [Running("count", "sum", "amount")]).select(
        "seq", "pos", "word", "count"))


# --- running queries -------------------------------------------------------------

def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def start_to_folder(stream: DataFrame, out_dir: str, checkpoint: str, mode: str = "append",
                    fmt: str = "parquet", available_now: bool = True, wait: bool = True,
                    name: str | None = None) -> StreamingQuery:
    """Write an append-mode stream to a folder.  The file sink records every
    committed batch, so a restart from ``checkpoint`` neither loses nor repeats
    output."""
    w = (stream.writeStream.format(fmt).outputMode(mode)
         .option("checkpointLocation", checkpoint).option("path", out_dir))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return _finish(w.start(), wait)


def start_foreach_batch(stream: DataFrame, callback, checkpoint: str, mode: str = "update",
                        available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Run ``callback(batch_df, batch_id)`` for every micro-batch; callbacks in
    this package are safe to repeat for the same ``batch_id``."""
    w = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(callback))
    if available_now:
        w = w.trigger(availableNow=True)
    return _finish(w.start(), wait)


def start_to_console(stream: DataFrame, checkpoint: str, mode: str = "append",
                     available_now: bool = False, wait: bool = False) -> StreamingQuery:
    """Print each micro-batch on the driver's console, for previews."""
    w = (stream.writeStream.format("console").outputMode(mode)
         .option("checkpointLocation", checkpoint).option("truncate", "false"))
    if available_now:
        w = w.trigger(availableNow=True)
    return _finish(w.start(), wait)


def ingest_batch_writer(table_dir: str, quarantine_dir: str, layout: str = "full",
                        mode: str = "lenient"):
    """A ``foreachBatch`` callback parsing raw lines, writing good lines to a
    typed table and bad lines (``seq``, ``value``) to quarantine, per batch."""
    from pyspark import StorageLevel

    from callstream.sinks.folders import write_batch

    def write(df: DataFrame, batch_id: int) -> None:
        parsed = lines.parse_lines(df, layout, mode=mode, keep=("seq", "value"))
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed = [c for c in parsed.columns if c not in ("value", "ok")]
            write_batch(parsed.where(F.col("ok")).select(*typed), table_dir, batch_id)
            write_batch(parsed.where(~F.col("ok")).select("seq", "value"), quarantine_dir, batch_id)
        finally:
            parsed.unpersist()

    return write


def calls_table_stream(messages: DataFrame, view: str = "topic_calls") -> DataFrame:
    """Parse a message stream in the station-first layout into typed calls and
    register the continuously appended table as ``view``; tombstones and
    messages that do not parse are left out (see ``topic_quarantine_writer``)."""
    from callstream.sources.topic import good_calls

    calls = good_calls(messages).select(
        "topic", "partition", "offset", "station_id", "call_index", "call_out", "call_in",
        "call_time", "call_type", "duration")
    calls.createOrReplaceTempView(view)
    return calls


def topic_calls_writer(table_dir: str, quarantine_dir: str):
    """A ``foreachBatch`` callback writing a batch of messages as typed calls
    and its unparsable messages to quarantine, per batch id."""
    from callstream.sinks.folders import write_batch
    from callstream.sources.topic import bad_messages, good_calls

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(good_calls(df), table_dir, batch_id)
        write_batch(bad_messages(df), quarantine_dir, batch_id)

    return write

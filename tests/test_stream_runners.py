"""Stream runners over stored feeds against the batch jobs."""

import os
import time

from pyspark.sql import functions as F

from callstream.plans import counts, ingest, streams, topic
from callstream.sinks.folders import read_batches
from callstream.sources import generated, text
from callstream.sources.tables import read_table_stream


def test_ingest_stream_writes_calls_and_quarantine(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "ingest")
    streams.run_ingest_stream(spark, data_dir, out)
    streams.run_ingest_stream(spark, data_dir, out)  # a restart finds nothing new
    calls = read_batches(spark, f"{out}/calls")
    bad = read_batches(spark, f"{out}/quarantine")
    parsed = ingest.ingest_calls_full(spark, data_dir)
    assert calls.count() == parsed.where("ok").count()
    assert bad.count() == parsed.where("not ok").count()
    good = parsed.where("ok").drop("ok")
    assert calls.select(*good.columns).exceptAll(good).count() == 0


def test_arrival_count_stream_matches_batch_for_closed_windows(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "counts")
    streams.run_outcome_count_stream(spark, data_dir, out, "5 seconds")
    got = spark.read.parquet(f"{out}/counts")
    expected = counts.outcome_count_tumbling_5s(spark, data_dir)
    # the last window is still open when the recorded feed ends
    last = expected.agg(F.max("window_start")).first()[0]
    assert got.count() > 0
    assert got.subtract(expected).count() == 0
    assert expected.where(F.col("window_start") < last).subtract(got).count() == 0


def test_topic_stream_quarantines_bad_messages(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    messages = read_table_stream(spark, data_dir, "topic_messages")
    streams.run_topic_calls_stream(spark, messages, str(tmp_path / "topic"))
    calls = read_batches(spark, str(tmp_path / "topic" / "calls")).drop("batch_id")
    bad = read_batches(spark, str(tmp_path / "topic" / "quarantine")).drop("batch_id")
    expected = topic.calls_table_from_stream(spark, data_dir)
    assert calls.select(*expected.columns).exceptAll(expected).count() == 0
    assert calls.count() == expected.count()
    assert bad.count() == topic.topic_quarantine(spark, data_dir).count()


def test_call_file_with_declared_layout(spark, tmp_path):
    # made-up call lines for the test, one deliberately malformed
    path = tmp_path / "calls.csv"
    path.write_text("1,611,411,7,1000,success,5\n2,612,411,8,2000,fail,0\nbad line\n")
    lenient = text.read_call_file(spark, str(path), "sql", mode="lenient", view="calls_csv")
    assert [tuple(r) for r in spark.sql("SELECT sid, times, flag FROM calls_csv ORDER BY no").collect()] \
        == [("611", 7, "success"), ("612", 8, "fail")]
    assert "times: integer" in text.schema_report(lenient)
    strict = text.read_call_file(spark, str(path), "sql", mode="strict")
    try:
        strict.collect()
        raise AssertionError("strict mode accepted a bad line")
    except Exception as e:
        assert "bad line" in str(e)


def test_generated_calls_are_repeatable(spark):
    a = generated.generated_calls(spark, 50, seed=3, partitions=4).drop("call_time")
    b = generated.generated_calls(spark, 50, seed=3, partitions=2).drop("call_time")
    assert a.exceptAll(b).count() == 0 and a.count() == 50
    row = a.where("seq = 12").first()
    assert row.call_index == 3 and row.station_id is None and row.duration is None
    assert len(row.call_out) == 11 and row.call_type == "success"


def test_topic_values_as_text_lines_resume_after_restart(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    messages = read_table_stream(spark, data_dir, "topic_messages")
    out, cp = str(tmp_path / "text"), str(tmp_path / "cp")
    streams.run_topic_to_console(spark, messages, cp, out_dir=out, available_now=True)
    streams.run_topic_to_console(spark, messages, cp, out_dir=out, available_now=True)
    # one line per message; a tombstone (null value) is an empty line
    shown = spark.read.text(out).count()
    assert shown == topic.topic_to_console(spark, data_dir).count()


def test_command_line_lists_every_job(capsys):
    from callstream.__main__ import main
    from callstream.plans.catalog import JOBS

    main(["list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert listed == sorted(JOBS)


def test_counts_by_generated_calls_processing_time(spark, tmp_path):
    from callstream.streaming import jobs

    calls = jobs.with_processing_time(generated.generated_call_stream(spark, rows_per_batch=7))
    counts_stream = jobs.outcome_count_stream(calls, "arrival_ts", "10 seconds", fired_at=True)
    q = (counts_stream.writeStream.format("memory").queryName("generated_counts")
         .outputMode("update").option("checkpointLocation", str(tmp_path / "cp"))
         .trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("generated_counts").count() == 0:
            time.sleep(1)
    finally:
        q.stop()
    rows = spark.table("generated_counts").collect()
    assert rows and all(r.call_type == "success" and r.fired_at is not None for r in rows)


def test_event_time_count_stream_counts_closed_windows(spark, data_root, tmp_path):
    from callstream.operators.windows import count_per_window
    from callstream.sources import lines

    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "event")
    streams.run_outcome_count_stream(spark, data_dir, out, "10 seconds", "5 seconds", event_time=True)
    got = spark.read.parquet(f"{out}/counts")
    # one micro-batch: nothing is late, and only windows the final watermark closed are emitted
    good = lines.good_lines(spark.read.parquet(os.path.join(data_dir, "short_lines.parquet")), "short")
    every = count_per_window(good, ["call_type"], F.col("call_time"), 10000, 5000)
    assert got.count() > 0
    assert got.select(*every.columns).exceptAll(every).count() == 0

"""Streaming forms against their batch twins, including a stop and restart."""

import os
from collections import Counter

from callstream.plans import talk_time
from callstream.streaming import jobs
from callstream.streaming.replay import replay_feed


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_sql_stream_restarts_without_double_counting(spark, data_root, tmp_path):
    from callstream.sinks.folders import batch_writer, latest_per_key, read_batches

    data_dir = os.path.join(data_root, "sf0.001")
    feed = replay_feed(spark, os.path.join(data_dir, "station_logs.parquet"), str(tmp_path / "all"), 4)
    parts = sorted(os.listdir(feed), key=lambda f: os.path.getmtime(os.path.join(feed, f)))
    parts = [p for p in parts if p.endswith(".parquet")]
    live = tmp_path / "live"
    live.mkdir()
    schema = spark.read.parquet(feed).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(live))
        totals = jobs.talk_time_sql_stream(spark, stream)
        jobs.start_foreach_batch(totals, batch_writer(str(tmp_path / "changes")), str(tmp_path / "cp"))

    for i, part in enumerate(parts):
        os.link(os.path.join(feed, part), live / part)
        if i == 1:
            run()
    run()
    got = latest_per_key(read_batches(spark, str(tmp_path / "changes")), ["call_out"])
    expected = talk_time.success_duration_by_caller(spark, data_dir)
    assert rows(got, ["call_out", "total_duration"]) == rows(expected, ["call_out", "total_duration"])


def simulate_micro_batches(batches, delay=3000, size=10000, slide=5000):
    """Plain-Python model of an append-mode windowed stream.  The watermark
    (max event time - delay, from 0) moves between batches.  Batch k emits the
    windows whose end its watermark has reached, and leaves a call out of a
    window whose end is at or below the watermark of the batch before - so a
    call late by one batch is still kept.  A final empty batch ends the run."""
    state, emitted, watermark, previous, seen = {}, {}, 0, 0, None
    for batch in batches + [[]]:
        for seq, station, out, callee, t, kind, d in batch:
            if kind != "success":
                continue
            last = t - t % slide
            for start in (last - k * slide for k in range(size // slide)):
                if start + size <= previous:
                    continue
                key = (station, start)
                cand = (d, seq, out, callee, t)
                state[key] = max(state.get(key, cand), cand)
        for key in [k for k in state if k[1] + size <= watermark]:
            emitted[key] = state.pop(key)
        times = [row[4] for row in batch]
        previous = watermark
        if times:
            seen = max(times) if seen is None else max(seen, max(times))
            watermark = max(watermark, seen - delay)
    return emitted


def test_longest_call_stream_follows_the_micro_batch_rule(spark, data_root, tmp_path):
    from callstream.sources import lines

    data_dir = os.path.join(data_root, "sf0.001")
    feed = replay_feed(spark, os.path.join(data_dir, "station_lines.parquet"), str(tmp_path / "feed"), 5)
    files = sorted((f for f in os.listdir(feed) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(feed, f)))
    batches = []
    for f in files:
        good = lines.good_lines(spark.read.parquet(os.path.join(feed, f)), "full")
        batches.append([(r.seq, r.station_id, r.call_out, r.call_in, r.call_time, r.call_type, r.duration)
                        for r in good.collect()])
    stream = (spark.readStream.schema(spark.read.parquet(feed).schema)
              .option("maxFilesPerTrigger", "1").parquet(feed))
    jobs.start_to_folder(jobs.longest_call_stream(stream), str(tmp_path / "out"), str(tmp_path / "cp"))
    got = {(r.station_id, r.window_start): (r.duration, r.call_out, r.call_in, r.call_time)
           for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    expected = {k: (v[0], v[2], v[3], v[4]) for k, v in simulate_micro_batches(batches).items()}
    assert got == expected and len(got) > 0

"""The longest-call stream: watermark, late data and window closing, batch by batch."""

import time

import pytest
from pyspark.sql import functions as F

from callstream.operators import lateness, windows
from callstream.sources import lines
from callstream.streaming import jobs


# Calls below are made up for the test: ok(t, d) succeeds at t ms for d ms.
def ok(t, d):
    return ("success", t, d)


def fail(t):
    return ("fail", t, 0)


def run_batches(spark, folder, batches):
    """Write each batch as its own file, oldest first, then stream them."""
    seq = 0
    for batch in batches:
        rows = []
        for kind, t, d in batch:
            rows.append((seq, f"{seq},a{seq},b,7,{t},{kind},{d}"))
            seq += 1
        spark.createDataFrame(rows, "seq long, value string").coalesce(1) \
            .write.mode("append").parquet(f"{folder}/in")
        time.sleep(0.05)
    stream = (spark.readStream.schema("seq long, value string")
              .option("maxFilesPerTrigger", "1").parquet(f"{folder}/in"))
    jobs.start_to_folder(jobs.longest_call_stream(stream), f"{folder}/out", f"{folder}/cp")
    out = spark.read.schema("station_id string, window_start long, window_end long, "
                            "call_out string, call_in string, duration long, call_time long") \
        .parquet(f"{folder}/out")
    return {r["window_start"]: r["duration"] for r in out.collect()}, out


CASES = {
    "failure closes windows": ([[ok(101000, 5)], [fail(200000)]], {95000: 5, 100000: 5}),
    "late by one batch is kept": ([[ok(101000, 1)], [ok(109000, 2)], [ok(102000, 9)], [fail(200000)]],
                                  {95000: 9, 100000: 9, 105000: 2}),
    "late by two batches misses one window": (
        [[ok(101000, 1)], [ok(109000, 2)], [fail(109000)], [ok(102000, 9)], [fail(200000)]],
        {95000: 1, 100000: 9, 105000: 2}),
    "just short of the boundary": ([[ok(101000, 1), fail(107999)]], {}),
    "on the boundary": ([[ok(101000, 1), fail(108000)]], {95000: 1}),
}


@pytest.mark.parametrize("name", list(CASES))
def test_stream_cases(spark, tmp_path, name):
    batches, expected = CASES[name]
    got, _ = run_batches(spark, str(tmp_path), batches)
    assert got == expected


def test_tie_goes_to_the_later_arrival(spark, tmp_path):
    got, out = run_batches(spark, str(tmp_path), [[ok(102000, 5)], [ok(101000, 5)], [fail(200000)]])
    assert {r["window_start"]: r["call_out"] for r in out.collect()} == {95000: "a1", 100000: "a1"}


def test_stored_log_agrees_when_late_by_two_batches(spark):
    rows = [ok(101000, 1), ok(109000, 2), fail(109000), ok(102000, 9), fail(200000)]
    df = spark.createDataFrame(
        [(i, f"{i},a{i},b,7,{t},{k},{d}") for i, (k, t, d) in enumerate(rows)], "seq long, value string")
    calls = lines.good_lines(df, "full")
    marked = lateness.with_watermark_before(calls, bucket_width=2)
    pairs = lateness.window_pairs(windows.only_success(marked), 10000, 5000).where(F.col("on_time"))
    best = windows.longest_call(pairs, ["station_id"], windowed=True)
    assert {r["window_start"]: r["duration"] for r in best.collect()} == \
        {95000: 1, 100000: 9, 105000: 2}

"""Streams that leave out late calls record by record give the rows of the batch jobs,
however their input is cut into batches, stopped and repeated."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from callstream.plans import counts, streams


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_failed_and_late_calls_by_hand(spark, tmp_path, feed):
    # made-up lines: a failed call far ahead closes the windows of the calls after it
    lines = ["1,a,b,st,1000,success,5", "1,a,b,st,20000,fail,0", "1,c,d,st,2000,success,9",
             "1,e,f,st,11000,success,3", "1,g,h,st,19000,success,4", "not a call"]
    for number, some in enumerate((lines[:2], lines[2:4], lines[4:])):
        seqs = [2 * number + i for i in range(len(some))]
        feed(some, seqs).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "station_lines.parquet"))
        found = streams.longest_call_on_time_stream(spark, str(tmp_path), run=str(tmp_path / "run"))
    got = {(r.window_start, r.call_out) for r in found.where(F.col("station_id") == "st").collect()}
    # after the failed call the watermark is 17000: the call at 11000 counts in one window only
    assert got == {(-5000, "a"), (0, "a"), (10000, "g"), (15000, "g")}

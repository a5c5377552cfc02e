"""Running totals over a stream give the rows of the batch jobs, however their input is
cut into batches, stopped and repeated."""

import os
import shutil

import pytest

from callstream.plans import streams, talk_time, words
from callstream.streaming import jobs
from callstream.streaming.replay import replay_feed

CASES = [(streams.talk_time_changelog_stream, talk_time.talk_time_changelog, "station_lines", "sf0.001"),
         (streams.running_word_count_stream, words.running_word_count, "word_lines", "odd")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("stream, batch, table, folder", CASES)
def test_stops_and_repeated_batches_give_the_rows_of_the_batch_job(
        spark, data_root, tmp_path, stream, batch, table, folder):
    source = os.path.join(data_root, folder)
    whole, feed, run = tmp_path / "whole", tmp_path / "data" / f"{table}.parquet", str(tmp_path / "run")
    replay_feed(spark, f"{source}/{table}.parquet", str(whole), 5)
    parts = sorted(f for f in os.listdir(whole) if f.startswith("part-"))
    os.makedirs(feed)
    for number, part in enumerate(parts):
        shutil.copy2(whole / part, feed / part)
        if number in (0, 2, len(parts) - 1):
            found = stream(spark, str(tmp_path / "data"), run=run, max_files_per_trigger=1)
    # as after a crash that came before the last batch was recorded: it runs again
    for name in (f"{len(parts) - 1}", f".{len(parts) - 1}.crc"):
        os.remove(f"{run}/checkpoint/commits/{name}")
    again = stream(spark, str(tmp_path / "data"), run=run)
    want = batch(spark, source)
    assert found.columns == want.columns and dict(found.dtypes) == dict(want.dtypes)
    assert rows(found) == rows(again) == rows(want)


def test_totals_of_idle_keys_are_kept(spark, tmp_path):
    from dataclasses import replace

    counts = replace(jobs.running_word_counts(), whole_every=2)
    texts = ["a b", "b", "c", "", "c", "a a"]
    for number, text in enumerate(texts):
        line = spark.createDataFrame([(number, text)], "seq long, value string")
        counts.writer(str(tmp_path))(line, number)
    found = streams.read_batches(spark, f"{tmp_path}/rows").select("seq", "pos", "word", "count")
    assert rows(found) == [(0, 0, "a", 1), (0, 1, "b", 1), (1, 0, "b", 2), (2, 0, "c", 1),
                           (3, 0, "", 1), (4, 0, "c", 2), (5, 0, "a", 2), (5, 1, "a", 3)]

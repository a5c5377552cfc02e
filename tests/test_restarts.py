"""Streaming jobs that are stopped, resumed, cut off, or fed with extreme times."""

import os
import shutil

import pytest

from callstream.plans import streams, talk_time, words
from callstream.sinks.kv import FolderHash
from callstream.streaming import jobs
from callstream.streaming.replay import replay_feed


@pytest.fixture
def many_files(spark, data_root, tmp_path):
    """A data folder whose feeds lie in several part files."""
    for name in ("station_logs", "word_lines"):
        (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).repartition(4)
         .write.parquet(str(tmp_path / "data" / f"{name}.parquet")))
    return str(tmp_path / "data")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored_words(spark, data_dir):
    return rows(words.word_hash_entries(words.word_count(spark, data_dir)))


def test_tables_of_many_files_give_the_same_rows(spark, data_root, many_files):
    one_file = os.path.join(data_root, "sf0.001")
    for job in (streams.word_count_to_hash, streams.talk_time_upsert_store,
                streams.continuous_sql_talk_time):
        assert rows(job(spark, many_files, max_files_per_trigger=3)) == rows(job(spark, one_file))


def test_stores_go_on_with_new_input(spark, many_files, tmp_path):
    run = {name: str(tmp_path / name) for name in ("words", "totals")}
    streams.word_count_to_hash(spark, many_files, run=run["words"])
    streams.talk_time_upsert_store(spark, many_files, run=run["totals"])
    for name in ("station_logs", "word_lines"):
        path = f"{many_files}/{name}.parquet"
        spark.read.parquet(path).limit(500).write.parquet(str(tmp_path / "more" / name))
        for file in os.listdir(tmp_path / "more" / name):
            if file.startswith("part-"):
                shutil.copy(tmp_path / "more" / name / file, path)
    assert rows(streams.word_count_to_hash(spark, many_files, run=run["words"])) \
        == stored_words(spark, many_files)
    want = talk_time.success_duration_by_caller(spark, many_files).where("call_out is not null")
    assert rows(streams.talk_time_upsert_store(spark, many_files, run=run["totals"])) == rows(want)


def test_a_batch_that_was_written_but_not_recorded_runs_again(spark, many_files, tmp_path):
    run = str(tmp_path / "run")
    first = rows(streams.word_count_to_hash(spark, many_files, run=run, max_files_per_trigger=2))
    # the state of the checkpoint when a crash comes just before the last batch is recorded
    commits = sorted((f for f in os.listdir(f"{run}/checkpoint/commits") if f.isdigit()), key=int)
    os.remove(f"{run}/checkpoint/commits/{commits[-1]}")
    for crc in (f"{run}/checkpoint/commits/.{commits[-1]}.crc",):
        if os.path.exists(crc):
            os.remove(crc)
    assert rows(streams.word_count_to_hash(spark, many_files, run=run)) == first
    assert first == stored_words(spark, many_files)


def test_a_new_checkpoint_does_not_meet_an_old_store(spark, many_files, tmp_path):
    store = FolderHash(str(tmp_path / "store"))
    streams.word_count_to_hash(spark, many_files, store=store)
    with pytest.raises(Exception, match="another stream"):
        streams.word_count_to_hash(spark, many_files, store=store)


def test_longest_calls_after_a_stop_are_those_of_an_unbroken_run(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "station_lines.parquet")
    feed = replay_feed(spark, source, str(tmp_path / "feed"), 8)

    def stream():
        lines = (spark.readStream.schema(spark.read.parquet(feed).schema)
                 .option("maxFilesPerTrigger", "2").parquet(feed))
        return jobs.longest_call_stream(lines)

    jobs.start_to_folder(stream(), str(tmp_path / "whole"), str(tmp_path / "whole-cp"))
    # the second run stops after its first batches and starts again
    query = jobs.start_to_folder(stream(), str(tmp_path / "parts"), str(tmp_path / "parts-cp"),
                                 available_now=False, wait=False)
    while not (query.lastProgress and query.lastProgress["batchId"] >= 1):
        assert query.isActive
    query.stop()
    jobs.start_to_folder(stream(), str(tmp_path / "parts"), str(tmp_path / "parts-cp"))
    whole = spark.read.parquet(str(tmp_path / "whole"))
    assert whole.count() > 0
    assert rows(spark.read.parquet(str(tmp_path / "parts"))) == rows(whole)

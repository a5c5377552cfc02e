"""Folder, hash and JDBC sinks: retries of a batch change nothing."""

import pytest

from callstream.sinks import jdbc
from callstream.sinks.folders import claim, latest_per_key, read_batches, write_batch
from callstream.sinks.kv import FolderHash, hash_upserter


def test_a_retried_batch_is_written_once(spark, tmp_path):
    path = str(tmp_path / "changes")
    df1 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write_batch(df1, path, 0)
    write_batch(df1, path, 0)  # a retry of batch 0
    write_batch(spark.createDataFrame([("a", 5), (None, 7)], "k string, v long"), path, 1)
    batches = read_batches(spark, path)
    assert batches.count() == 4
    latest = {r.k: r.v for r in latest_per_key(batches, ["k"]).collect()}
    assert latest == {"a": 5, "b": 2, None: 7}


def test_folder_hash_last_write_wins_and_skips_null_fields(spark, tmp_path):
    store = FolderHash(str(tmp_path / "store"))
    write = hash_upserter(store, "h", "word", "count")
    write(spark.createDataFrame([("x", 1), ("y", 1), (None, 3)], "word string, count long"), 0)
    write(spark.createDataFrame([("x", 2)], "word string, count long"), 1)
    write(spark.createDataFrame([("x", 2)], "word string, count long"), 1)  # retried
    got = {(r.hash, r.field): r.value for r in store.entries(spark, "h").collect()}
    assert got == {("h", "x"): "2", ("h", "y"): "1"}


def test_a_half_written_attempt_does_not_show(spark, tmp_path):
    path = str(tmp_path / "changes")
    whole = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write_batch(whole, path, 0)
    broken = tmp_path / "changes" / "batch_id=1" / "attempt=broken"
    whole.write.parquet(str(broken))
    (broken / "_SUCCESS").unlink()  # as if the write had been cut off
    assert read_batches(spark, path).count() == 2
    write_batch(whole, path, 1)
    assert read_batches(spark, path).count() == 4


def test_a_folder_belongs_to_one_stream(spark, tmp_path):
    path = str(tmp_path / "changes")
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    claim(spark, path, "first-stream")
    claim(spark, path, "first-stream")
    with pytest.raises(RuntimeError, match="another stream"):
        write_batch(df, path, 0)


def test_compaction_keeps_the_entries(spark, tmp_path):
    store = FolderHash(str(tmp_path / "store"))
    write = hash_upserter(store, "h", "word", "count")
    frame = lambda rows: spark.createDataFrame(rows, "word string, count long")
    assert store.entries(spark).count() == 0
    write(frame([("x", 1), ("y", 1), ("z", None)]), 0)
    write(frame([("x", 2)]), 1)
    store.compact(spark)
    store.compact(spark)  # nothing new
    write(frame([("y", 5)]), 2)
    entries = lambda: {r.field: r.value for r in store.entries(spark, "h").collect()}
    assert entries() == {"x": "2", "y": "5", "z": None}
    store.compact(spark)
    assert entries() == {"x": "2", "y": "5", "z": None}


def test_jdbc_copy_is_guarded_by_run_and_batch():
    stmts = jdbc.copy_statements("calls", ["call_index", "call_in"], "run-1", 12, "a1")
    assert stmts[0] == ("INSERT INTO calls (call_index, call_in) "
                        "SELECT call_index, call_in FROM calls_stage_12_a1")
    assert stmts[1] == "INSERT INTO calls_batches (run_id, batch_id) VALUES ('run-1', 12)"
    # a retry asks for what was recorded; another run's batch 12 is not it
    assert jdbc.seen_statement("calls", "run-1", 12).endswith("run_id = 'run-1' AND batch_id = 12")
    assert jdbc.seen_statement("calls", "run-2", 12) != jdbc.seen_statement("calls", "run-1", 12)
    assert "PRIMARY KEY (run_id, batch_id)" in jdbc.ledger_statement("calls")
    with pytest.raises(ValueError):
        jdbc.seen_statement("calls", "x' OR '1'='1", 0)

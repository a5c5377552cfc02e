"""A small feed made up for these tests, with results worked out by hand."""

from datetime import datetime, timezone

import pytest

from callstream.plans import counts, ingest, stations, talk_time

T0 = 1767225600000  # 2026-01-01, the start of a window
ANN, BEN, CAT, DESK = "70001", "70002", "70003", "70099"
# caller, station, start in ms after T0, outcome, duration; the place in the list is
# the arrival number.  The second call of 70 ties with the first; the call of 99
# arrives when a later call has closed both its windows.
CALLS = [
    (ANN, "41", 2_000, "success", 40),
    (BEN, "41", 4_900, "success", 70),
    (ANN, "41", 5_000, "fail", 900),
    (CAT, "42", 7_500, "success", 15),
    (BEN, "41", 8_000, "success", 70),
    (ANN, "42", 31_000, "success", 5),
    (CAT, "42", 7_900, "success", 99),
    (ANN, "41", 29_500, "success", 12),
    (BEN, "42", 33_000, "busy", 1),
]


@pytest.fixture(scope="module")
def sample_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sample")
    at = lambda ms: datetime.fromtimestamp((T0 + ms) / 1000, tz=timezone.utc)
    full = [(i, at(t), f"{i},{out},{DESK},{st},{T0 + t},{kind},{d}")
            for i, (out, st, t, kind, d) in enumerate(CALLS)]
    short = [(i, at(t), f"{i},{out},{DESK},{T0 + t},{kind}")
             for i, (out, _, t, kind, _) in enumerate(CALLS)]
    typed = [(i, st, i, out, DESK, T0 + t, kind, d, at(t))
             for i, (out, st, t, kind, d) in enumerate(CALLS)]
    # a redelivered copy, a call without a duration and one without a caller
    typed += [typed[4], (20, "41", 20, ANN, DESK, T0 + 28_000, "success", None, at(28_000)),
              (21, "41", 21, None, DESK, T0 + 29_000, "success", 3, at(29_000))]
    text = "seq long, arrival_ts timestamp, value string"
    for name, rows, schema in (
            ("station_lines", full, text), ("short_lines", short, text),
            ("station_logs", typed, "seq long, station_id string, call_index int, call_out string, "
             "call_in string, call_time long, call_type string, duration long, arrival_ts timestamp")):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def windows_of(df, value="duration", key="station_id"):
    return {(r[key], r["window_start"] - T0): r[value] for r in df.collect()}


ON_TIME = {("41", -5_000): 70, ("41", 0): 70, ("41", 5_000): 70, ("41", 20_000): 12,
           ("41", 25_000): 12, ("42", 0): 15, ("42", 5_000): 15, ("42", 25_000): 5, ("42", 30_000): 5}


def test_talk_time_by_caller(spark, sample_dir):
    got = {r["sid"]: r["total_duration"] for r in
           talk_time.talk_time_by_caller(spark, sample_dir).collect()}
    assert got == {ANN: 57, BEN: 140, CAT: 114}


def test_every_total_is_retracted_before_the_next(spark, sample_dir):
    rows = talk_time.talk_time_changelog(spark, sample_dir).orderBy("seq", "is_add").collect()
    assert [("+" if r["is_add"] else "-", r["sid"], r["total_duration"]) for r in rows] == [
        ("+", ANN, 40), ("+", BEN, 70), ("+", CAT, 15), ("-", BEN, 70), ("+", BEN, 140),
        ("-", ANN, 40), ("+", ANN, 45), ("-", CAT, 15), ("+", CAT, 114), ("-", ANN, 45), ("+", ANN, 57)]
    adds = talk_time.talk_time_adds(spark, sample_dir).orderBy("seq").collect()
    assert [r["total_duration"] for r in adds] == [40, 70, 15, 140, 45, 114, 57]


def test_calls_without_a_caller_are_a_group(spark, sample_dir):
    got = {r["call_out"]: r["total_duration"] for r in
           talk_time.success_duration_by_caller(spark, sample_dir).collect()}
    assert got == {ANN: 57, BEN: 210, CAT: 114, None: 3}  # the copy counts here


def test_positional_table(spark, sample_dir):
    table = ingest.csv_positional_table(spark, sample_dir)
    assert [t for _, t in table.dtypes] == ["int", "string", "string", "int", "string", "string", "bigint"]
    assert tuple(table.where("f1 = 3").first()) == (3, CAT, DESK, 42, str(T0 + 7_500), "success", 15)


SLIDING = {("success", -5_000): 2, ("success", 0): 5, ("success", 5_000): 3, ("success", 20_000): 1,
           ("success", 25_000): 2, ("success", 30_000): 1, ("fail", 0): 1, ("fail", 5_000): 1,
           ("busy", 25_000): 1, ("busy", 30_000): 1}


@pytest.mark.parametrize("job, expected", [
    (counts.outcome_count_tumbling_5s,
     {("success", 0): 2, ("success", 5_000): 3, ("success", 25_000): 1, ("success", 30_000): 1,
      ("fail", 5_000): 1, ("busy", 30_000): 1}),
    (counts.outcome_count_tumbling_10s,
     {("success", 0): 5, ("success", 20_000): 1, ("success", 30_000): 1, ("fail", 0): 1,
      ("busy", 30_000): 1}),
    (counts.outcome_count_sliding, SLIDING),
    (counts.outcome_count_sliding_event_time, SLIDING | {("success", 0): 4, ("success", 5_000): 2}),
])
def test_outcome_counts(spark, sample_dir, job, expected):
    assert windows_of(job(spark, sample_dir), "calls", "call_type") == expected


def test_station_jobs(spark, tmp_path):
    # station, caller, start, outcome, duration; a call ends before one that starts then
    calls = [("a", "x", 0, "success", 10), ("a", "y", 5, "success", 10), ("a", "z", 10, "success", 9),
             ("a", "x", 40, "fail", 0), ("a", "x", 60, "success", 1), ("b", "x", 20, None, None),
             ("b", "y", 30, "fail", 0), ("a", "y", 30, "success", 1)]
    rows = [(i, *call) for i, call in enumerate(calls)]
    rows += [rows[0], (50, None, "x", 100, "success", 5)]
    (spark.createDataFrame(rows, "seq long, station_id string, call_out string, call_time long, "
                                 "call_type string, duration long")
     .write.parquet(str(tmp_path / "station_logs.parquet")))
    got = lambda job: sorted(map(tuple, job(spark, str(tmp_path), range_ms=16).collect()))
    assert got(stations.station_peak_load) == [("a", 2, 5)]
    assert got(stations.station_outages) == [("a", 60, 100, 0), ("b", 20, 100, 2)]
    assert got(stations.station_moves) == [("a", "b", 2, 2), ("b", "a", 2, 2)]

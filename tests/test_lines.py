"""Parsing of comma-separated call lines."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from callstream.sources import lines

# Call lines below are made up for the test; many are deliberately malformed.
FULL_OK = "7,19581897854,17768041506,95984,1777852799510,success,5510"


def parse(feed, values, layout="full"):
    df = lines.parse_lines(feed(values), layout)
    return {r["seq"]: r.asDict() for r in df.collect()}


def test_good_full_line_keeps_strings_as_written(feed):
    r = parse(feed, [FULL_OK, "7,,b,  x ,1,Success ,0"])
    assert r[0]["ok"] and r[0]["call_index"] == 7 and r[0]["station_id"] == "95984"
    assert r[0]["call_time"] == 1777852799510 and r[0]["duration"] == 5510
    assert r[1]["ok"] and r[1]["call_out"] == "" and r[1]["station_id"] == "  x "
    assert r[1]["call_type"] == "Success "


@pytest.mark.parametrize("line", [
    "1,a,b,s,1000,success",            # six fields
    "1,a,b,s,1000,success,",           # trailing comma drops the empty duration
    "x,a,b,s,1000,success,5",          # counter not a number
    " 1,a,b,s,1000,success,5",         # space before the counter
    "98765432109,a,b,s,1000,success,5",  # counter overflows 32 bits
    "1,a,b,s,1000.0,success,5",        # '.0' on the time
    "1,a,b,s,1000,success,5ms",        # unit after the duration
    "1,a,b,s,1000,success,5\r",        # carriage return
    "",                                # empty line
    "   ",                             # line of spaces
    "1,a,b,s,99999999999999999999,success,5",  # time overflows 64 bits
])
def test_bad_full_lines(feed, line):
    r = parse(feed, [line])[0]
    assert r["ok"] is False
    assert all(r[k] is None for k in ("call_index", "call_out", "station_id", "duration"))


@pytest.mark.parametrize("line, index, time_, duration", [
    ("１２,a,b,s,１０００,success,５", 12, 1000, 5),  # full-width digits
    ("+1,a,b,s,-1000,success,+0", 1, -1000, 0),    # signs
    ("1,a,b,s,1000,success,5,extra,,", 1, 1000, 5),  # extra fields ignored
    ("-2147483648,a,b,s,9223372036854775807,ok,1", -2147483648, 9223372036854775807, 1),
])
def test_number_forms(feed, line, index, time_, duration):
    r = parse(feed, [line])[0]
    assert r["ok"] and (r["call_index"], r["call_time"], r["duration"]) == (index, time_, duration)


def test_short_layout(feed):
    r = parse(feed, ["1,a,b,1000,success", "1,a,b,1000,success,extra", "1,,b,1000,success",
                     "1,a,b", "1,a,b,1000,", "x,a,b,1000,success", "98765432109,a,b,1000,success",
                     "1,a,b,1000,,more"], "short")
    assert [r[i]["ok"] for i in range(8)] == [True, True, True, False, False, False, False, True]
    assert r[2]["call_out"] == "" and r[7]["call_type"] == ""
    assert "station_id" not in r[0]


def test_bad_line_reasons(feed):
    df = lines.bad_lines(feed(["1,a,b,s,1000,success,", "x,a,b,s,1,success,5", FULL_OK, ""]))
    got = {r["seq"]: r["reason"] for r in df.collect()}
    assert got == {0: "fields", 1: "number", 3: "fields"}


def test_strict_mode_names_the_bad_line(feed):
    df = lines.parse_lines(feed([FULL_OK, "oops,line"]), "full", mode="strict")
    with pytest.raises(PySparkException, match="oops,line"):
        df.collect()


def test_strict_mode_passes_good_lines(feed):
    assert lines.parse_lines(feed([FULL_OK]), "full", mode="strict").count() == 1


def test_sql_layout_needs_a_numeric_station(feed):
    r = parse(feed, [FULL_OK, "7,a,b, 95984,1,success,5"], "sql")
    assert r[0]["ok"] and r[0]["times"] == 95984 and r[0]["sid"] == "19581897854"
    assert r[0]["call_out"] == "1777852799510"
    assert r[1]["ok"] is False


def test_every_unicode_digit_maps_to_its_value(spark):
    df = spark.createDataFrame([(lines.NON_ASCII_DIGITS,)], "s string")
    out = df.select(lines.ascii_digits(F.col("s")).alias("d")).first()["d"]
    assert set(out) <= set("0123456789") and len(out) == len(lines.NON_ASCII_DIGITS)


def test_strict_jobs_fail_on_the_recorded_feeds(spark, data_root):
    import os

    from callstream.plans import ingest, talk_time, topic

    data_dir = os.path.join(data_root, "sf0.001")
    with pytest.raises(PySparkException, match="bad full line"):
        ingest.ingest_calls_full(spark, data_dir, mode="strict").collect()
    with pytest.raises(PySparkException, match="bad sql line"):
        talk_time.talk_time_by_caller(spark, data_dir, mode="strict").collect()
    with pytest.raises(PySparkException, match="bad station_first line"):
        topic.ingest_calls_station_first(spark, data_dir, mode="strict").collect()

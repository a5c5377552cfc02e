"""Message decoding and parsing, against a plain-Python reading of the same bytes."""

import os
import unicodedata

import pytest

from callstream.plans import topic as jobs
from callstream.sources import topic


def py_number(text, bits):
    if text is None or not text:
        return None
    body = text[1:] if text[0] in "+-" else text
    if not body or not all(unicodedata.category(c) == "Nd" for c in body):
        return None
    value = int((text[0] if text[0] == "-" else "") + "".join(str(unicodedata.decimal(c)) for c in body))
    return value if -(1 << (bits - 1)) <= value < (1 << (bits - 1)) else None


def py_parse_station_first(text):
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 7:
        return None
    index, t, d = py_number(fields[1], 32), py_number(fields[4], 64), py_number(fields[6], 64)
    if index is None or t is None or d is None:
        return None
    return (fields[0], index, fields[2], fields[3], t, fields[5], d)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def messages(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    raw = spark.read.parquet(os.path.join(data_dir, "topic_messages.parquet")).collect()
    return data_dir, raw


def test_decoding_replaces_bad_bytes(spark, messages):
    data_dir, raw = messages
    got = {(r.topic, r.partition, r.offset): (r.key, r.value)
           for r in jobs.topic_to_console(spark, data_dir).collect()}
    expected = {(r.topic, r.partition, r.offset):
                tuple(None if b is None else bytes(b).decode("utf-8", "replace") for b in (r.key, r.value))
                for r in raw}
    assert got == expected


def test_calls_table_parses_station_first_messages(spark, messages):
    data_dir, raw = messages
    got = {(r.topic, r.partition, r.offset): tuple(r)[3:]
           for r in jobs.calls_table_from_stream(spark, data_dir).collect()}
    expected = {}
    for r in raw:
        if r.value is None:
            continue
        parsed = py_parse_station_first(bytes(r.value).decode("utf-8", "replace"))
        if parsed is not None:
            expected[(r.topic, r.partition, r.offset)] = parsed
    assert got == expected
    assert spark.table("topic_calls").count() == len(expected)


def test_longest_call_from_topic_picks_a_longest_message(spark, messages):
    data_dir, raw = messages
    best = {}
    for r in raw:
        if r.value is None:
            continue
        p = py_parse_station_first(bytes(r.value).decode("utf-8", "replace"))
        if p is None or p[5] != "success":
            continue
        last = p[4] - p[4] % 5000
        for start in (last, last - 5000):
            key = (p[0], start)
            best.setdefault(key, []).append((p[6], p[2], p[3], p[4]))
    got = jobs.longest_call_from_topic(spark, data_dir).collect()
    assert {(r.station_id, r.window_start) for r in got} == set(best)
    for r in got:
        cands = best[(r.station_id, r.window_start)]
        top = max(c[0] for c in cands)
        assert r.duration == top and (r.duration, r.call_out, r.call_in, r.call_time) in cands
        assert r.window_end == r.window_start + 10000


def test_bad_messages_are_quarantined(spark, messages):
    data_dir, raw = messages
    msgs = spark.read.parquet(os.path.join(data_dir, "topic_messages.parquet"))
    bad = topic.bad_messages(msgs).count()
    good = topic.good_calls(msgs).count()
    assert bad + good == sum(1 for r in raw if r.value is not None)


def test_topic_quarantine_lists_exactly_the_unparsable_messages(spark, messages):
    data_dir, raw = messages
    got = {(r.topic, r.partition, r.offset): (r.value, r.reason)
           for r in jobs.topic_quarantine(spark, data_dir).collect()}
    expected = {}
    for r in raw:
        if r.value is None:
            continue
        text = bytes(r.value).decode("utf-8", "replace")
        if py_parse_station_first(text) is None:
            fields = text.split(",")
            while fields and fields[-1] == "":
                fields.pop()
            expected[(r.topic, r.partition, r.offset)] = (text, "fields" if len(fields) < 7 else "number")
    assert got == expected and expected


def test_station_first_ingest_flags_every_message(spark, messages):
    data_dir, raw = messages
    got = {(r.topic, r.partition, r.offset): (r.ok, tuple(r)[4:]) for r in
           jobs.ingest_calls_station_first(spark, data_dir).collect()}
    expected = {}
    for r in raw:
        if r.value is None:
            continue
        parsed = py_parse_station_first(bytes(r.value).decode("utf-8", "replace"))
        expected[(r.topic, r.partition, r.offset)] = (parsed is not None, parsed or (None,) * 7)
    assert got == expected


@pytest.mark.parametrize("stream", [True, False])
def test_subscribe_asks_spark_for_the_kafka_source(spark, stream):
    # no broker is contacted: without the connector package Spark cannot find the source
    with pytest.raises(Exception, match="(?i)kafka"):
        topic.subscribe(spark, "localhost:9092", stream=stream)

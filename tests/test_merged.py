"""The merged table of all feeds, against a plain-Python reading of the same rows."""

import os
from collections import defaultdict

import pytest

from callstream.plans import merged
from tests.test_topic import py_number, py_parse_station_first


def split(text, width):
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields if len(fields) >= width else None


def parse_full(text):
    f = split(text, 7)
    return f and py_parse_station_first(",".join([f[3], *f[:3], *f[4:7], "end"]))


def parse_short(text):
    f = split(text, 5)
    if not f or None in (index := py_number(f[0], 32), time := py_number(f[3], 64)):
        return None
    return (None, index, f[1], f[2], time, f[4], None)


PARSERS = {"station_lines": parse_full, "short_lines": parse_short,
           "station_first_lines": py_parse_station_first, "topic_messages": py_parse_station_first}


def by_hand(spark, data_dir):
    """call -> arrivals, and the places of what doesn't parse."""
    calls, bad = defaultdict(list), []
    for feed, parse in PARSERS.items():
        for r in spark.read.parquet(os.path.join(data_dir, f"{feed}.parquet")).collect():
            if r.value is None:
                continue
            if feed == "topic_messages":
                text = bytes(r.value).decode("utf-8", "replace")
                place, arrived = (feed, r.topic, r.partition, r.offset), r.timestamp
            else:
                text, place, arrived = r.value, (feed, None, None, r.seq), r.arrival_ts
            call = parse(text)
            if call:
                calls[call].append(arrived)
            else:
                bad.append((*place, text))
    return calls, bad


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feeds_become_one_table_and_a_quarantine(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    calls, bad = by_hand(spark, data_dir)
    table, quarantine = str(tmp_path / "calls"), str(tmp_path / "bad")
    merged.write_merged(spark, data_dir, table, quarantine)
    got = spark.read.parquet(table)
    assert got.columns == [*merged.CALL, "copies", "first_seen"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(calls)
    assert {r[:7]: r[7:] for r in rows} == {c: (len(a), min(a)) for c, a in calls.items()}
    found = [tuple(r)[:5] for r in spark.read.parquet(quarantine).select(
        *merged.PLACE, "value").collect()]
    assert sorted(found, key=repr) == sorted(bad, key=repr) and bad


def test_reading_a_feed_twice_changes_only_copies(spark, data_root):
    feed, layout = merged.read_feeds(spark, os.path.join(data_root, "sf0.001"))[0]
    good = merged.lines.good_lines(feed, layout, keep=("arrived",))
    once, twice = merged.merge_copies(good), merged.merge_copies(good.union(good))
    assert twice.drop("copies").exceptAll(once.drop("copies")).count() == 0
    assert twice.agg({"copies": "sum"}).first()[0] == 2 * good.count()
    assert twice.count() == once.count()

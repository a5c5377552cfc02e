import random
from base64 import b32encode
from hashlib import sha1

import pytest

from callstream.llm import warc
from callstream.session import run_folder

PAGES = [(1, "http://www.B.example.org/x?q=1#top", "<p>one</p>"), (2, None, "<p>one</p>"),
         (3, "https://a.example.org:8080/é ü\r\nX: y", None), (4, "", ""), (-5, "http://[bad", "<p>é</p>"),
         (2**62, "http://a.example.org/", "<p>one</p>"), (7, "http://a.example.org/", "z" * 200_000)]


def test_record_ids_hold_page_ids():
    for page in (None, 0, 1, 2**47, 2**48 + 9, 2**63 - 1, -1, -2**63):
        assert warc.page_of(warc.record_id(page)) == page


@pytest.mark.parametrize("runs", range(7))
def test_loser_tree_merges_runs(runs):
    rng = random.Random(runs)
    held = [sorted(rng.choice([b"a", b"b", b"bb", b"c"]) for _ in range(rng.randint(0, 9)))
            for _ in range(runs)]
    assert list(warc.merge_runs(held)) == sorted(line for run in held for line in run)


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = run_folder(spark, "archives")
    index = warc.merge_index(warc.write_archives(pages, folder))
    keys = [(r["urlkey"], r["timestamp"]) for r in index.collect()]
    assert keys == sorted(keys) and len(keys) == len(PAGES)
    assert "org,example,b)/x?q=1" in {k for k, _ in keys}
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_captures(index, folder).collect()}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        last = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        kind = ("response", None) if page == last else ("revisit", last)
        assert got[page] == (len(payload), b32encode(sha1(payload).digest()).decode(), *kind)


def test_small_payloads_are_not_revisits(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert warc.revisits(warc.with_payload(pages), 5).count() == 2
    assert warc.revisits(warc.with_payload(pages), 0).count() == 3


def test_repeated_pages_and_pages_without_id_have_a_record_each(spark):
    # made-up pages: copies of a row, one id with two payloads, and no id
    rows = [(1, "u", "same"), (1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (2, "v", "other"),
            (None, "u", "same"), (None, None, "alone"), (None, None, "alone"), (-2**63, "w", "other")]
    pages = spark.createDataFrame([(*r, "kept") for r in rows],
                                  "page_id long, url string, html string, place string")
    folder = run_folder(spark, "archives")
    index = warc.merge_index(warc.write_archives(pages.repartition(4), folder))
    found = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"])
             for r in warc.read_captures(index, folder).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 4, "revisit", 2)] * 2 + [(2, 4, "response", None)] * 2 + [(2, 5, "response", None)]
        + [(None, 4, "revisit", 2)] + [(None, 5, "response", None)] * 2
        + [(-2**63, 5, "revisit", 2)], key=str)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = run_folder(spark, "archives")
    assert warc.read_captures(warc.merge_index(warc.write_archives(pages, folder)), folder).count() == 0


def test_damage_is_found():
    record = warc.make_record(1, "http://a/", b"page", 4, b32encode(sha1(b"page").digest()).decode(), None)
    assert warc.read_record(record)["payload_bytes"] == 4
    with pytest.raises(ValueError):
        warc.read_record(record.replace(b"page", b"pagf"))

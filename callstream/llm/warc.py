"""Web pages as WARC archives with one capture index in global order.

Each task writes its pages to archives of its own and sorts its index lines: a
run.  The runs are cut at shared key bounds, and a loser tree merges the pieces
that fall between two bounds, so that the index as a whole is ordered by URL key
and capture time.  Pages with the same payload are stored once: the others are
revisit records that name the one which holds it.
"""

from __future__ import annotations

import json
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from hashlib import sha1
from urllib.parse import quote, urlsplit
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.llm.storage import new_file, open_file
from callstream.llm.texts import partitions, pieces, saved

#: Compressed bytes after which an archive is closed and the next one begun.
ARCHIVE_BYTES = 1 << 30
#: Pages looked at for each key range when the bounds are drawn.
LOOKED_AT = 32
#: The first capture, when pages have no capture time: page n follows n seconds later.
FIRST_CAPTURE = datetime(2026, 1, 1, tzinfo=timezone.utc)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RUN = "key_range int, lines binary"
#: First 32 bits of the ids of records: with a page_id, and without.
PAGE, NO_PAGE = 0x70616765, 0x6E6F6E65


def record_id(page_id: int | None) -> str:
    """A record's URI: a UUID that holds the 64-bit page_id, or says that there is none."""
    number = (page_id or 0) % 2**64
    kind = NO_PAGE if page_id is None else PAGE
    value = kind << 96 | (number >> 48) << 80 | 0x8000_8000 << 48 | number % 2**48
    return f"urn:uuid:{UUID(int=value)}"


def page_of(record: str) -> int | None:
    value = UUID(record).int
    if value >> 96 == NO_PAGE:
        return None
    number = (value >> 80) % 2**16 << 48 | value % 2**48
    return number - 2**64 if number >> 63 else number


def url_key(url: str) -> str:
    """The sort key of a URL: its host from the right, then path and query, so
    that the pages of a site and of a domain stand together."""
    safe = quote(url.strip(), safe="!#$%&'()*+,/:;=?@[]~")
    try:
        parts = urlsplit(safe)
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return safe.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def capture_time(page_id: int | None) -> datetime:
    return FIRST_CAPTURE + timedelta(seconds=(page_id or 0) % 10**9)


def sort_key(url: str | None, page_id: int | None) -> bytes:
    """URL key and 14-digit capture time, which begin an index line."""
    return f"{url_key(url or record_id(page_id))} {capture_time(page_id):%Y%m%d%H%M%S} ".encode()


def make_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                refers_to: int | None) -> bytes:
    """One record.  A revisit has the response's headers without its payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {size}\r\n\r\n").encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or record_id(page_id))
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{record_id(page_id)}>", f"WARC-Target-URI: {target}",
             f"WARC-Date: {capture_time(page_id):%Y-%m-%dT%H:%M:%SZ}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{record_id(refers_to)}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in
            (line.partition(":") for line in data.decode().split("\r\n")[1:])}


def read_record(data: bytes) -> dict:
    """What a record says about its page; a stored payload must match its digest."""
    top, _, rest = data.partition(b"\r\n\r\n")
    fields = headers(top)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['warc-record-id']}")
    refers_to = fields.get("warc-refers-to")
    return {"page_id": page_of(fields["warc-record-id"].strip("<>")),
            "payload_bytes": int(headers(http)["content-length"]), "payload_digest": digest,
            "record_type": kind, "refers_to": refers_to and page_of(refers_to.strip("<>"))}


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def merge_runs(runs: list[list[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its
    match, so the next line costs one match on each level."""
    count = len(runs)
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def with_payload(pages: DataFrame) -> DataFrame:
    """The pages' payloads in UTF-8, and ``place``, which orders pages by page_id."""
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
                        F.coalesce("page_id", F.lit(-2**63)).alias("place"))


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """place, payload_sha1 and refers_to, once each, of pages whose payload a page
    with a larger page_id has too."""
    known = (pages.where(F.octet_length("payload") >= min_bytes)
             .select("place", "page_id", F.sha1("payload").alias("payload_sha1")).distinct())
    keepers = (known.groupBy("payload_sha1").agg(F.max("page_id").alias("refers_to"),
                                                 F.count(F.lit(1)).alias("n"))
               .where("n > 1").drop("n"))
    return known.join(keepers, "payload_sha1").where("place < refers_to").select(
        "place", "payload_sha1", "refers_to")


def key_bounds(pages: DataFrame, ranges: int) -> list[bytes]:
    """Sort keys that cut the captures into about equal ranges, from a few pages
    for each range."""
    share = min(1.0, LOOKED_AT * ranges / max(1, pages.count()))
    picked = F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < share * (1 << 40)
    chosen = pages.where(picked).select("url", "page_id").collect()
    keys = sorted(sort_key(r["url"], r["page_id"]) for r in chosen)
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each page to archives in ``folder``; returns the sorted
    runs of index lines, cut into key ranges.

    A null html is an empty payload; a null URL is replaced by the record's own
    id.  Of pages with equal payloads of ``min_revisit_bytes`` or more, the one
    with the largest page_id is the response.  Repeated rows get a record each, all of
    the same kind and id.  A null page_id comes before all others.
    """
    ranges = partitions(pages.sparkSession)
    bounds = key_bounds(pages, ranges)
    placed = with_payload(pages)
    rows = (placed.withColumn("payload_sha1", F.sha1("payload"))
            .join(revisits(placed, min_revisit_bytes), ["place", "payload_sha1"], "left")
            .select("page_id", "url", "refers_to", F.col("payload").alias("html"))
            .withColumn("part", F.spark_partition_id()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right

        records = (record for batch in pieces(batches, "html") for record in
                   zip(*[batch.column(c).to_pylist() for c in
                         ("page_id", "url", "refers_to", "html", "part")]))
        number, record = 0, next(records, None)
        while record:
            name, offset, lines = f"pages-{record[4]:06d}-{number:04d}.warc.gz", 0, []
            with new_file(folder, name) as out:
                while record and offset < ARCHIVE_BYTES:
                    page_id, url, refers_to, html, _ = record
                    digest = b32encode(sha1(html).digest()).decode()
                    data = gzip_member(
                        make_record(page_id, url, html, len(html), digest, refers_to))
                    out.write(data)
                    entry = {"page_id": page_id, "url": url, "digest": digest,
                             "filename": name, "offset": offset, "length": len(data)}
                    lines.append(sort_key(url, page_id) + json.dumps(entry).encode())
                    offset += len(data)
                    record = next(records, None)
            lines.sort()
            cut: dict[int, list[bytes]] = {}
            for line in lines:
                cut.setdefault(bisect_right(bounds, line), []).append(line)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(cut), pa.int32()),
                 pa.array([b"\n".join(part) for part in cut.values()], pa.binary())],
                ["key_range", "lines"])
            number += 1

    return saved(rows.mapInArrow(write, RUN))


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures as index lines (urlkey, timestamp, entry as JSON), ordered by
    URL key and capture time within and across partitions."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(held: list[bytes]) -> pa.RecordBatch:
            lines = merge_runs([lines.split(b"\n") for lines in held])
            fields = [line.decode().split(" ", 2) for line in lines]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string()) for c in zip(*fields)], ["urlkey", "timestamp", "entry"])

        held, of = [], None
        for batch in batches:
            for key_range, lines in zip(*[c.to_pylist() for c in batch.columns]):
                if held and key_range != of:
                    yield merged(held)
                    held = []
                of = key_range
                held.append(lines)
        if held:
            yield merged(held)

    return (runs.repartitionByRange(partitions(runs.sparkSession), "key_range")
            .sortWithinPartitions("key_range")
            .mapInArrow(merge, "urlkey string, timestamp string, entry string"))


def read_captures(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that index lines point to: page_id, payload_bytes,
    payload_digest, record_type and refers_to."""
    entry = F.from_json("entry", "filename string, offset long, length long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64())])
        file, of = None, None
        for batch in batches:
            found = []
            for name, offset, length in zip(*[c.to_pylist() for c in batch.columns]):
                if name != of:
                    if file:
                        file.close()
                    file, of = open_file(folder, name), name
                file.seek(offset)
                found.append(read_record(zlib.decompress(file.read(length), 31)))
            yield pa.RecordBatch.from_pylist(found, schema)
        if file:
            file.close()

    return (index.select(entry.alias("e")).select("e.*")
            .repartition(partitions(index.sparkSession), "filename")
            .sortWithinPartitions("filename", "offset")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long"))

"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in a few bits agree on some blocks of bits, so they meet
in the bucket of those blocks.  Inside a bucket they are compared bit-sliced: 64
fingerprints lie across one row of machine words, one word for each bit, and a
few bitwise operations add a bit's differences to 64 counters at once.  A row is
left as soon as all its counters are over the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.llm.components import components
from callstream.llm.texts import byte_texts, pieces, saved

#: Rows of 64 fingerprints compared at a time, which bounds a task's memory.
COMPARED = 1 << 16
#: Shingles of a text hashed at a time, for texts of any length.
HASHED = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, A-Z in lower case; 0 without
    words.  Fewer words than a shingle has make one shingle together."""
    words = text.lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    stops = ends[min(shingle_words, len(words)) - 1:] - 1
    starts = np.concatenate([[0], ends[:-1]])
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for first in range(0, len(stops), HASHED):
        some = slice(first, first + HASHED)
        hashes = np.array([digest(line[a:b], 42) for a, b in
                           zip(starts[some].tolist(), stops[some].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = [fingerprint(t, shingle_words) for t in byte_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(read, rows.drop("text").schema.add("fingerprint", "long"))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """The fingerprints stood upright: word w of plane b holds bit b of
    fingerprints 64 w to 64 w + 63."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    upright = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(upright).view("<u8")[:, :, 0]


def close_pairs(prints: np.ndarray, ends: np.ndarray,
                max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j < ends[i] whose fingerprints differ in ``max_bits`` or fewer."""
    planes, every = bit_planes(prints), np.uint64(2**64 - 1)
    index = np.arange(len(prints))
    rows = (ends - 1) // 64 - index // 64 + 1
    total = np.cumsum(rows)
    width = max_bits.bit_length()
    for start in range(0, int(total[-1]) if len(total) else 0, COMPARED):
        numbers = np.arange(start, min(start + COMPARED, total[-1]))
        one = np.searchsorted(total, numbers, side="right")
        row = one // 64 + numbers - (total[one] - rows[one])
        low = np.clip(one + 1 - row * 64, 0, 64)
        high = np.clip(ends[one] - row * 64, 0, 64)
        alive = np.where(low < 64, every << np.minimum(low, 63).astype(np.uint64), np.uint64(0))
        alive &= np.where(high > 0, every >> np.minimum(64 - high, 63).astype(np.uint64),
                          np.uint64(0))
        # counters begin so high that the bit after max_bits carries out of them
        begin = (1 << width) - 1 - max_bits
        counters = [np.full(len(one), every if begin >> k & 1 else np.uint64(0))
                    for k in range(width)]
        for bit in range(64):
            carry = planes[bit][row] ^ (0 - (prints[one] >> np.uint64(bit) & np.uint64(1)))
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            alive &= ~carry
            if bit % 4 == 3:
                left = np.flatnonzero(alive)
                if len(left) < 0.8 * len(alive):
                    one, row, alive = one[left], row[left], alive[left]
                    counters = [c[left] for c in counters]
        lanes = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(lanes)
        yield one[at], row[at] * 64 + lane


def join_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i], in place; a set's root is its least member."""
    while len(a):
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            above = roots[roots]
            if (above == roots).all():
                break
            roots[:] = above


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple:
    """Links that tie together the close fingerprints of each bucket: not all
    pairs, but one link from each member to the root of what it is tied to."""
    bounds = np.flatnonzero(np.diff(keys, prepend=~keys[:1], append=~keys[-1:]))
    sizes = np.diff(bounds)
    shared = np.repeat(sizes > 1, sizes)
    prints, ends = prints[shared], np.cumsum(np.where(sizes > 1, sizes, 0))
    ends = np.repeat(ends, np.where(sizes > 1, sizes, 0))
    roots = np.arange(len(prints))
    for a, b in close_pairs(prints, ends, max_bits):
        join_sets(roots, a, b)
    tied = np.flatnonzero(roots != np.arange(len(roots)))
    return prints[tied], prints[roots[tied]]


def close_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``.

    The 64 bits are cut into max_bits + 2 blocks; two close fingerprints agree on
    two blocks at least, so each goes into the bucket of every pair of blocks.
    """
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    value = F.col("fingerprint")
    block = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << b - a) - 1))
             for a, b in zip(cuts, cuts[1:])]
    keys = [F.shiftleft(F.shiftleft(block[i], cuts[j + 1] - cuts[j]).bitwiseOR(block[j]), 8)
            .bitwiseOR(F.lit(n)) for n, (i, j) in enumerate(combinations(range(blocks), 2))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((2, 0), np.int64)]

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = bucket_links(rows[0], rows[1].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.array([batch.column(c).to_numpy() for c in ("key", "fingerprint")])
            last = np.searchsorted(rows[0], rows[0][-1]) if batch.num_rows else 0
            if last or held[0].shape[1] and batch.num_rows and held[-1][0, -1] != rows[0][0]:
                done = np.concatenate([*held, rows[:, :last]], axis=1)
                if done.shape[1]:
                    yield links(done)
                held = []
            held.append(rows[:, last:])
        rest = np.concatenate(held, axis=1)
        if rest.shape[1]:
            yield links(rest)

    return (prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "a long, b long"))


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others,
    by differences of ``max_bits`` or fewer.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group.  Texts that are null or blank all have fingerprint 0.
    Rows with a null doc_id take part but never name a group; a group of nothing
    else has a null component_id.
    """
    found = saved(fingerprints(docs, shingle_words))
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(close_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.select("fingerprint", "root").join(named, "root").drop("root")
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")

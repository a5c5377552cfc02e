"""Remove passages that occur in an earlier document, exactly and to the byte.

A passage is any string of LENGTH bytes.  To find the repeated ones without
sorting every suffix of the corpus in one place:

1. Every passage is assigned to the smallest-hashed GRAM-byte string inside it,
   its anchor, which is the same wherever the passage occurs.  Neighbouring
   passages mostly share an anchor and travel together, as one fragment.
2. Anchors that occur once in the corpus can't belong to a repeated passage.
   Only their hashes are exchanged, and the fragments around them stay at home.
3. The other fragments meet by anchor.  There the passages whose hash occurs more
   than once are put in order, as suffixes of the fragments.  Equal neighbours are
   compared byte by byte and learn the smallest document that holds them.
4. The answers go back to the documents, which lose every byte that lies in a
   passage of a smaller document.

Documents are dealt into blocks once; each step works on whole blocks, and a
block sends each distinct hash or fragment once, so the copies of a popular
passage cost one entry per block.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callstream.llm.texts import byte_texts, free_memory, partitions

LENGTH, GRAM = 50, 19
#: Bytes of text in a block, and those that are hashed at a time.
BLOCK_BYTES, HASHED_BYTES = 4 << 20, 1 << 18
#: Groups of anchors that a task works off one after the other, to hold few at a time.
GROUPS = 8
BASE = 0x9E3779B97F4A7C15
#: Stands for a null doc_id: after all others.
LAST = np.iinfo(np.int64).max
ANSWER = "_block long, _part int, _sizes binary, _data binary"
NAMES = ["_block", "_part", "_sizes", "_data"]


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, from which the hash of any
    part of it follows at once."""

    def __init__(self, text: np.ndarray):
        size = len(text) + 1
        down = np.full(size, pow(BASE, -1, 2**64), np.uint64)
        self.up = np.full(size, BASE, np.uint64)
        down[0] = self.up[0] = 1
        np.multiply.accumulate(down, out=down)
        np.multiply.accumulate(self.up, out=self.up)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * down[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.up[starts]

    def every(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:-length]) * self.up[:len(self.sums) - length]


def mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def cut_fragments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The fragments of some texts: text number, start, number of passages,
    place of the anchor in the fragment, and the anchor's hash."""
    found = [_cut(texts[first:last], first) for first, last in some_texts(texts)]
    return tuple(np.concatenate(column) for column in zip(*(found or [_cut([], 0)])))


def _cut(texts: list[bytes], first: int) -> tuple[np.ndarray, ...]:
    text = np.frombuffer(b"".join(texts), np.uint8)
    if len(text) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    ends = np.cumsum([len(t) for t in texts])
    hashes = mix(PrefixHashes(text).every(GRAM))
    low = np.uint64(2**32 - 1)
    # the hash's high half, then the place: the leftmost smallest hash wins
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    reach, want = 1, LENGTH - GRAM + 1
    while reach < want:
        step = min(reach, want - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & low).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - LENGTH + 1):end] = False
    turn = np.ones(len(anchor), bool)
    turn[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(turn)
    counts = np.diff(starts, append=len(anchor))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    owner = np.searchsorted(ends, starts, side="right")
    return (owner + first, starts - (ends[owner] - np.array([len(t) for t in texts])[owner]),
            counts, anchor[starts] - starts,
            mix(hashes[anchor[starts]]))  # mixed again, since anchors have small hashes


def sort_suffixes(text: np.ndarray, hashes: PrefixHashes, starts: np.ndarray,
                  group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first LENGTH bytes within each group (``group``
    ascends), and tell which ones have the same hash as the one before."""
    keys = np.empty((len(starts), 8 + LENGTH), np.uint8)
    keys[:, :8] = group.astype(">i8")[:, None].view(np.uint8)
    keys[:, 8:] = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[starts]
    order = np.argsort(keys.view(f"S{8 + LENGTH}")[:, 0], kind="stable")
    again, whole = np.zeros(len(starts), bool), hashes.of(starts[order], LENGTH)
    again[1:] = (group[1:] == group[:-1]) & (whole[1:] == whole[:-1])
    return order, again


def repeats(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def smallest_holders(fragments: list[bytes], anchors: np.ndarray,
                     holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fragment the smallest document that holds each of its passages:
    the numbers of answers (1 where all passages share it) and the answers."""
    numbers: dict[bytes, int] = {}
    which = np.fromiter((numbers.setdefault(f, len(numbers)) for f in fragments), np.int64,
                        len(fragments))
    distinct = list(numbers)
    least = np.full(len(distinct), LAST)
    np.minimum.at(least, which, holders)
    place = np.zeros(len(distinct), np.int64)
    place[which] = anchors
    text = np.frombuffer(b"".join(distinct), np.uint8)
    sizes = np.array([len(f) for f in distinct])
    offsets = np.cumsum(sizes) - sizes
    hashes = PrefixHashes(text)
    grams = hashes.of(offsets + place, GRAM)
    _, same_gram, times = np.unique(grams, return_inverse=True, return_counts=True)
    mixed = times[same_gram] > 1
    counts = np.where(mixed, sizes - LENGTH + 1, 1)
    firsts = np.cumsum(counts) - counts
    answers = np.repeat(least, counts)

    # only passages whose hash occurs again can be equal, and only they are put in order
    one = np.repeat(np.arange(len(distinct)), np.where(mixed, counts, 0))
    shift = np.arange(len(one)) - np.searchsorted(one, one)
    passages = np.flatnonzero(repeats(hashes.of(offsets[one] + shift, LENGTH)))
    # their anchors must be equal too, and lie at the same place
    key = same_gram[one[passages]] * LENGTH + place[one[passages]] - shift[passages]
    order = np.argsort(key, kind="stable")
    order, key = passages[order], key[order]
    starts = offsets[one[order]] + shift[order]
    sorted_, again = sort_suffixes(text, hashes, starts, key)
    at = starts[sorted_]
    for begin in range(0, len(at), 1 << 18):
        near = np.flatnonzero(again[begin:begin + (1 << 18)]) + begin
        byte = np.arange(LENGTH)
        if (text[at[near, None] + byte] != text[at[near - 1, None] + byte]).any():
            # hashes collided: let the bytes themselves decide
            return smallest_holders_by_bytes(distinct, which, least, counts)
    classes = np.cumsum(~again)
    if len(classes):
        passage = order[sorted_]
        smallest = np.full(classes[-1] + 1, LAST)
        np.minimum.at(smallest, classes, least[one[passage]])
        answers[firsts[one[passage]] + shift[passage]] = smallest[classes]
    return spread(counts, firsts, answers, which)


def smallest_holders_by_bytes(distinct: list[bytes], which: np.ndarray, least: np.ndarray,
                              counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same answers from a table of whole passages."""
    smallest: dict[bytes, int] = {}
    parts = [[f[i:i + LENGTH] for i in range(len(f) - LENGTH + 1)] for f in distinct]
    for held, passages in zip(least.tolist(), parts):
        for p in passages:
            smallest[p] = min(held, smallest.get(p, held))
    answers = np.array([smallest[p] for passages, n in zip(parts, counts.tolist())
                        for p in passages[:n]], np.int64)
    return spread(counts, np.cumsum(counts) - counts, answers, which)


def spread(counts: np.ndarray, firsts: np.ndarray, answers: np.ndarray,
           which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Answers of distinct fragments repeated for the fragments that asked."""
    own = counts[which]
    into = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    return own, answers[np.repeat(firsts[which], own) + into]


class Block:
    """The documents of a block in the order of their ids, cut into fragments."""

    def __init__(self, table: pa.Table, parts: int):
        table = table.combine_chunks()
        ids = [LAST if d is None else d for d in table.column("doc_id").to_pylist()]
        texts = byte_texts(table.column("text").combine_chunks())
        rank = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.rank, self.ids = rank, np.array([ids[i] for i in rank], np.int64)
        self.texts = [texts[i] for i in rank]
        self.text, self.start, self.count, self.place, self.hash = cut_fragments(self.texts)
        self.keys, self.which, self.times = np.unique(self.hash, return_inverse=True,
                                                      return_counts=True)
        self.parts = parts
        self.bounds = np.searchsorted(self.part(self.keys), np.arange(parts + 1))

    def part(self, hashes: np.ndarray) -> np.ndarray:
        """The part that an anchor belongs to; parts ascend with the hashes."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def fragments(self, shared: np.ndarray) -> tuple[np.ndarray, dict[bytes, int], np.ndarray]:
        """Number of each shared fragment, the distinct ones, and where each of
        those occurs first, which is in the smallest document of the block."""
        runs = np.flatnonzero(shared)
        texts, numbers = self.texts, {}
        which = np.fromiter(
            (numbers.setdefault(texts[t][a:b], len(numbers)) for t, a, b in zip(
                self.text[runs].tolist(), self.start[runs].tolist(),
                (self.start[runs] + self.count[runs] + LENGTH - 1).tolist())),
            np.int64, len(runs))
        first = runs[np.unique(which, return_index=True)[1]]
        return which, numbers, first


def some_texts(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """First and last number of texts that are worked on together."""
    first, size = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= HASHED_BYTES or i == len(texts):
            yield first, i
            first, size = i, 0


def to_characters(text: bytes, start: int, stop: int) -> tuple[int, int]:
    """A stretch widened by the rest of the UTF-8 characters that its ends go through."""
    while start and text[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def cut_out(text: bytes, starts: np.ndarray,
            whole_characters: bool = False) -> tuple[int, int, int, bytes]:
    """Length, bytes removed, stretches removed and the rest of a text that loses the
    passages at ``starts``."""
    breaks = np.flatnonzero(np.diff(starts) > LENGTH) + 1
    froms = starts[np.concatenate([[0], breaks])].tolist() if len(starts) else []
    tos = (starts[np.concatenate([breaks - 1, [-1]])] + LENGTH).tolist() if len(starts) else []
    if whole_characters and froms:
        froms, tos = zip(*[to_characters(text, a, z) for a, z in zip(froms, tos)])
    rest = b"".join(text[a:z] for a, z in zip([0, *tos], [*froms, len(text)]))
    return len(text), len(text) - len(rest), len(froms), rest


def answer_rows(block: int, parts: list[int], sizes: list, data: list) -> pa.Table:
    return pa.table([pa.array([block] * len(data), pa.int64()), pa.array(parts, pa.int32()),
                     pa.array(sizes, pa.binary()), pa.array(data, pa.binary())], NAMES)


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                   whole_characters: bool = False) -> DataFrame:
    """Remove from each document every byte inside a passage of LENGTH bytes that
    also occurs in a document with a smaller doc_id.

    Returns the other columns of ``docs``, n_bytes, n_removed, n_spans (stretches
    removed) and kept (the bytes that remain, laid end to end).  Passages are judged on the texts as
    they came.  A null text counts as empty; a null doc_id comes after all
    others; rows with the same doc_id leave each other alone.  With
    ``whole_characters``, a character that a cut goes through is removed whole, so
    what is kept of a valid text is valid.
    """
    tasks = partitions(docs.sparkSession)
    parts = GROUPS * tasks
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.pmod(F.xxhash64("doc_id"), F.lit(1 + total // block_bytes))
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("_row")
    dealt = (docs.select(F.col("doc_id").cast("long"), "text", blocks.alias("_block"), others)
             .repartition(tasks, "_block"))

    def hashes(key: tuple, table: pa.Table) -> pa.Table:
        b = Block(table, parts)
        low = b.keys.view(np.uint8).reshape(-1, 8)[:, :5]
        full = np.flatnonzero(np.diff(b.bounds)).tolist()
        return answer_rows(key[0].as_py(), full, [None] * len(full),
                           [low[b.bounds[p]:b.bounds[p + 1]].tobytes() for p in full])

    def find_shared(table: pa.Table) -> pa.Table:
        rows = []
        for data in table.column("_data").to_pylist():
            wide = np.zeros((len(data) // 5, 8), np.uint8)
            wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
            rows.append(wide.view("<u8")[:, 0])
        values, times = np.unique(np.concatenate(rows), return_counts=True)
        marks = [np.packbits(times[np.searchsorted(values, row)] > 1).tobytes() for row in rows]
        return table.set_column(3, "_data", pa.array(marks, pa.binary()))

    def send_fragments(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        if not table.num_rows:
            return answer_rows(0, [], [], [])
        b = Block(table, parts)
        shared = b.times > 1
        for part, bits in zip(marks.column("_part").to_pylist(), marks.column("_data").to_pylist()):
            a, z = b.bounds[part], b.bounds[part + 1]
            shared[a:z] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=z - a).astype(bool)
        runs = shared[b.which]
        _, numbers, first = b.fragments(runs)
        fragments, owner = list(numbers), b.part(b.hash[first])
        columns = np.stack([b.count[first], b.place[first], b.ids[b.text[first]]])
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(parts + 1))
        full = np.flatnonzero(np.diff(bounds)).tolist()
        picks = [order[bounds[p]:bounds[p + 1]] for p in full]
        # which fragments are shared is a note to the block itself
        block = key[0].as_py()
        free_memory()
        return answer_rows(
            block, [*full, parts + block % parts],
            [*[columns[:, p].tobytes() for p in picks], None],
            [*[b"".join([fragments[i] for i in p]) for p in picks], np.packbits(runs).tobytes()])

    def find_holders(table: pa.Table) -> pa.Table:
        if table.column("_part")[0].as_py() >= parts:
            return table
        fragments, columns = [], []
        for sizes, data in zip(*[table.column(c).to_pylist() for c in ("_sizes", "_data")]):
            columns.append(np.frombuffer(sizes, np.int64).reshape(3, -1))
            ends = np.cumsum(columns[-1][0] + LENGTH - 1).tolist()
            fragments += [data[a:z] for a, z in zip([0, *ends], ends)]
        _, places, holders = np.concatenate(columns, axis=1)
        counts, answers = smallest_holders(fragments, places, holders)
        free_memory()
        stops = np.cumsum([c.shape[1] for c in columns])
        ends = np.concatenate([[0], np.cumsum(counts)])
        sizes = [counts[a:z].astype(np.uint8).tobytes() for a, z in zip([0, *stops], stops)]
        data = [answers[ends[a]:ends[z]].tobytes() for a, z in zip([0, *stops], stops)]
        return (table.set_column(2, "_sizes", pa.array(sizes, pa.binary()))
                .set_column(3, "_data", pa.array(data, pa.binary())))

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return to_arrow_schema(schema).empty_table()
        b = Block(table, parts)
        held = {p: (s, d) for p, s, d in zip(*[answers.column(c).to_pylist() for c in NAMES[1:]])}
        note = held.pop(parts + key[0].as_py() % parts)[1]
        runs = np.unpackbits(np.frombuffer(note, np.uint8), count=len(b.text)).astype(bool)
        which, _, first = b.fragments(runs)
        order = np.argsort(b.part(b.hash[first]), kind="stable")
        counts, offsets = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        counts[order] = np.frombuffer(b"".join(held[p][0] for p in sorted(held)), np.uint8)
        offsets[order] = np.cumsum(counts[order]) - counts[order]
        values = np.frombuffer(b"".join(held[p][1] for p in sorted(held)), np.int64)

        runs, out = np.flatnonzero(runs), []
        for first_text, last_text in some_texts(b.texts):
            here = slice(*np.searchsorted(b.text[runs], [first_text, last_text]))
            mine, fragment = runs[here], which[here]
            windows = b.count[mine]
            into = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            alone = np.repeat(counts[fragment] == 1, windows)
            holder = values[np.repeat(offsets[fragment], windows) + np.where(alone, 0, into)]
            text = np.repeat(b.text[mine], windows)
            gone = holder < b.ids[text]
            starts, text = (np.repeat(b.start[mine], windows) + into)[gone], text[gone]
            bounds = np.searchsorted(text, np.arange(first_text, last_text + 1)).tolist()
            out += [cut_out(b.texts[i], starts[bounds[i - first_text]:bounds[i - first_text + 1]],
                            whole_characters) for i in range(first_text, last_text)]
        free_memory()
        columns = [pa.array(c, t) for c, t in zip(zip(*out), [*[pa.int64()] * 3, pa.binary()])]
        return pa.table([table.column("_row").take(pa.array(b.rank)), *columns], schema.names)

    schema = StructType([dealt.schema["_row"], *StructType.fromDDL(
        "n_bytes long, n_removed long, n_spans long, kept binary")])

    def grouped(rows: DataFrame, key: str) -> GroupedData:
        return rows.repartition(tasks, key).groupBy(key)

    by_block = dealt.groupBy("_block")
    seen = by_block.applyInArrow(hashes, ANSWER)
    shared = grouped(seen, "_part").applyInArrow(find_shared, ANSWER)
    asked = by_block.cogroup(grouped(shared, "_block")).applyInArrow(send_fragments, ANSWER)
    answers = grouped(asked, "_part").applyInArrow(find_holders, ANSWER)
    return by_block.cogroup(grouped(answers, "_block")).applyInArrow(
        remove, schema).select("_row.*", *schema.names[1:])


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` does to each document, with a SHA-256 of the rest."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

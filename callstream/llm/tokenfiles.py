"""Token-id files for training: documents end to end, in the order of their ids.

A file holds one array of token ids and, Elias-Fano coded, the documents' ids and
the places where they end.  A reader finds any document from those few bits per
document, without a table of 64-bit offsets.

Layout: 8 bytes of name, four 32-bit numbers (bytes of an id; rows without a
doc_id, which come first; bytes of the two coded lists), the doc_ids, the ends,
then the token ids.  All numbers are little-endian.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from io import BufferedReader
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callstream.llm.eliasfano import Ascending
from callstream.llm.storage import new_file, open_file
from callstream.llm.texts import joined, kept, partitions, pieces, saved
from callstream.llm.wordtable import id_pieces, id_type, load_tokenizer

NAME = b"TOKENS1\n"
HEAD = "<8sIIII"
#: Token ids after which a file is closed and the next one begun.
FILE_IDS = 16 << 20
#: Distinct pieces of text whose ids a Python worker remembers, about 250 MB.
REMEMBERED = 1_000_000
#: Pieces tokenized in one go.
TOGETHER = 500
#: Where a single space isn't the start of a word.
UNCLEAR = r" (?:[\s\x0B\x1C-\x1F\x{85}\pZ]|$)"

FILES = "part int, number int, file string, n_docs long, n_ids long"


class RepeatedPieces:
    """Byte-level BPE of texts that mostly repeat the same pieces.

    Such a tokenizer reads a single space as the start of the word after it, so a
    text can be cut there and the ids of each piece be looked up.  New pieces are
    tokenized many at a time, laid end to end: a token that begins with a space
    begins a piece.  A text in which a space is followed by more white space, or
    by nothing, is tokenized as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.kind = load_tokenizer(definition), id_type(definition)
        self.known: dict[str, bytes] = {}
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0].encode()
        self.begins = np.array([p.startswith(space) for p in id_pieces(definition)])

    def tokenize(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces, each read with a space before it."""
        groups = [pieces[i:i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        width = np.dtype(self.kind).itemsize
        for group, ids in zip(groups, self.tokenize([" " + " ".join(g) for g in groups])):
            starts = np.flatnonzero(self.begins[np.frombuffer(ids, self.kind)]) * width
            cuts = [*starts.tolist(), len(ids)]
            if len(starts) != len(group):
                raise ValueError("this tokenizer doesn't begin a token at every single space")
            self.known.update(zip(group, [ids[a:b] for a, b in zip(cuts, cuts[1:])]))

    def ids(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The packed token ids of each text; a null one has none."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.string())
        if len(self.known) > REMEMBERED:
            self.known = {}
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, UNCLEAR)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds, found = cut.offsets.to_numpy(), cut.flatten()
        # the first piece has no space before it
        heads = self.tokenize(pc.if_else(whole, texts, found.take(cut.offsets[:-1])).to_pylist())
        later = np.ones(len(found), bool)
        later[bounds[:-1]] = False
        coded = found.filter(pa.array(later)).dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False)
        self.learn([p for p in pieces if p not in self.known])
        places = np.empty(len(found), np.int64)
        places[later] = coded.indices.to_numpy()
        places[bounds[:-1]] = np.arange(len(pieces), len(pieces) + len(heads))
        table = pa.array([*map(self.known.__getitem__, pieces), *heads], pa.large_binary())
        return joined(table.take(pa.array(places)), bounds)


def file_bytes(doc_ids: list[int | None], ids: list[bytes], kind: str) -> list[bytes]:
    """The parts of one file, in order."""
    width = np.dtype(kind).itemsize
    named = Ascending.encode(np.array([d for d in doc_ids if d is not None], np.int64)).to_bytes()
    ends = Ascending.encode(np.cumsum([len(i) // width for i in ids])).to_bytes()
    head = struct.pack(HEAD, NAME, width, doc_ids.count(None), len(named), len(ends))
    return [head, named, ends, *ids]


class TokenFile:
    """A token file open for reading.  It holds the coded boundaries as they are and looks
    up those of the documents asked for; their token ids are read from the file alone."""

    def __init__(self, file: BinaryIO):
        # many documents are short, so read ahead
        self.file = BufferedReader(file, 1 << 20)
        name, width, self.unnamed, ids, ends = struct.unpack(
            HEAD, self.file.read(struct.calcsize(HEAD)))
        if name != NAME:
            raise ValueError("not a token file")
        self.kind, self.first = np.dtype(f"<u{width}"), struct.calcsize(HEAD) + ids + ends
        self.ids = Ascending.from_bytes(self.file.read(ids))
        self.ends = Ascending.from_bytes(self.file.read(ends))

    def __len__(self) -> int:
        return len(self.ends)

    def doc_id(self, i: int) -> int | None:
        return self.ids[i - self.unnamed] if i >= self.unnamed else None

    def places(self, doc_id: int) -> range:
        """Where the documents of this id are: none, one, or several if it repeats."""
        return range(self.unnamed + bisect_left(self.ids, doc_id),
                     self.unnamed + bisect_right(self.ids, doc_id))

    def start(self, i: int) -> int:
        """Token ids in the file before document i."""
        return self.ends[i - 1] if i else 0

    def tokens(self, i: int) -> np.ndarray:
        """The token ids of document i."""
        start, width = self.start(i), self.kind.itemsize
        self.file.seek(self.first + start * width)
        return np.frombuffer(self.file.read((self.ends[i] - start) * width), self.kind)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 0) -> DataFrame:
    """Tokenize documents and write them to ``folder`` in ascending doc_id order,
    each followed by ``end_id``.

    Returns a row for each file: part and number (their order), file, n_docs,
    n_ids.  Special tokens' strings in a text become their ids.  A null text
    counts as empty; null doc_ids come first; repeated doc_ids follow each other.
    """
    shared, kind = docs.sparkSession.sparkContext.broadcast(definition), id_type(definition)
    end, name = np.array([end_id], kind).tobytes(), f"pieces-{crc32(definition.encode())}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number, doc_ids, ids, size = None, 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            file = f"tokens-{part:06d}-{number:04d}.bin"
            with new_file(folder, file) as out:
                for section in file_bytes(doc_ids, ids, kind):
                    out.write(section)
            row = {"part": part, "number": number, "file": file, "n_docs": len(ids),
                   "n_ids": size // len(end)}
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()),
                 ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

        for batch in pieces(batches, "text", 4 << 20):
            coder = coder or kept(name, lambda: RepeatedPieces(shared.value))
            part = batch.column("part")[0].as_py()
            for doc_id, found in zip(batch.column("doc_id").to_pylist(),
                                     coder.ids(batch.column("text"))):
                doc_ids.append(doc_id)
                ids += [found + end]
                size += len(ids[-1])
            if size >= FILE_IDS * len(end):
                yield close()
                number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(partitions(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()))
    return saved(ordered.mapInArrow(write, FILES))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read files back: doc_id, start (token ids of all documents before),
    n_tokens and ids_crc32 (of the ids as 32-bit numbers)."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*[c.to_pylist() for c in batch.columns]):
                with open_file(folder, name) as raw:
                    file, rows = TokenFile(raw), []
                    for i in range(len(file)):
                        ids = file.tokens(i)
                        rows.append((file.doc_id(i), start + file.start(i), len(ids),
                                     crc32(ids.astype("<u4"))))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (placed.repartition(partitions(files.sparkSession), "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))

"""Tokenize a corpus through a table of its distinct words, and decode it.

Most words of a corpus are repeats, so each distinct word is tokenized once.
Documents are split into words block by block (a block is a stretch of one
partition) and become lists of word numbers; the block's distinct words go to the
tasks that own them, which tokenize those they have not seen yet and send the
token ids back to the block.  There the ids take the words' places.  What is
shuffled is distinct words and numbers, never texts, and a word that occurs
everywhere costs one entry per block.

The tokenizer must treat words that ASCII white space separates one by one, as
those do that drop white space.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from callstream.llm.texts import byte_texts, joined, partitions, pieces

BLOCK = "_block long, _part int, _check long, _counts binary, _data binary"


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation or padding, that stays
    on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_type(definition: str) -> str:
    """The smallest unsigned type that holds every token id."""
    parts = json.loads(definition)
    ids = [*parts["model"]["vocab"].values(), *[t["id"] for t in parts["added_tokens"]]]
    return "<u2" if max(ids) < 1 << 16 else "<u4"


def number_words(texts: pa.Array, parts: int) -> tuple[list[np.ndarray], list[bytes | None]]:
    """Each text as numbers of its words, and the distinct words by owning part, a
    line each; None where a part has none.

    Words are numbered part by part, so a word's number is its place in the
    parts' lists laid end to end.  White space at either end of a text, or no text,
    leaves an empty word there, which has no ids.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary
    owner = np.fromiter(map(crc32, byte_texts(words)), np.int64, len(words)) % parts
    order = np.argsort(owner, kind="stable")
    place = np.empty(len(words), "<u4")
    place[order] = np.arange(len(words))
    bounds = np.searchsorted(owner[order], np.arange(parts + 1))
    lists = joined(words.take(pa.array(order)), bounds, b"\n")
    return (np.split(place[coded.indices.to_numpy()], split.offsets.to_numpy()[1:-1]),
            [words if a < b else None for words, a, b in zip(lists, bounds, bounds[1:])])


def byte_planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their lowest bytes first, then the next ones, and so
    on: high bytes are mostly equal, and side by side they compress well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def replace_text(docs: DataFrame, definition: str, added: str,
                 prepare: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """Replace the text column by what a function makes of a document's token ids.

    ``prepare`` runs once in each task and returns the function, which gets the
    ids packed as ``id_type`` and returns the values of the ``added`` columns.
    Special tokens are added nowhere; where their strings occur in a text, they
    become their ids.  A null or blank text has no ids.  Rows keep their other
    columns, whatever their names; repeated rows stay repeated.  The documents
    are read twice and must come in the same order, as those of a stored table
    do; if they don't, the job fails rather than mix up words.
    """
    spark = docs.sparkSession
    kept, parts = docs.drop("text").columns, partitions(spark)
    shared, kind = spark.sparkContext.broadcast(definition), id_type(definition)
    rows = docs.select(F.struct(*[F.col(c) for c in kept]).alias("_row"),
                       F.col("text").alias("_text"),
                       F.monotonically_increasing_id().alias("_place"))
    row_type = rows.schema["_row"].dataType

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in pieces(batches, "_text"):
            texts, words = number_words(batch.column("_text"), parts)
            check = crc32(b"\n".join(part for part in words if part is not None))
            yield batch.column("_place")[0].as_py(), check, batch, texts, words

    def as_rows(block: int, part, check: int, counts, data) -> list:
        return [pa.array([block] * len(data), pa.int64()), pa.array(part, pa.int32()),
                pa.array([check] * len(data), pa.int64()), pa.array(counts, pa.binary()),
                pa.array(data, pa.binary())]

    names = ["_block", "_part", "_check", "_counts", "_data"]

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, check, _, _, words in blocks(batches):
            full = [i for i, part in enumerate(words) if part is not None]
            data = [words[i] for i in full]
            yield pa.RecordBatch.from_arrays(
                as_rows(block, full, check, [None] * len(full), data), names)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, check, batch, texts, _ in blocks(batches):
            data = [byte_planes(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*as_rows(block, [parts] * len(data), check, [None] * len(data), data),
                 batch.column("_row")], [*names, "_row"])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = None, {}
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer(shared.value)
            counts, data = [], []
            for words in batch.column("_data").to_pylist():
                words = words.split(b"\n")
                new = [w for w in words if w not in known]
                found = tokenizer.encode_batch_fast([w.decode() for w in new],
                                                    add_special_tokens=False)
                known.update((w, np.array(e.ids, kind).tobytes()) for w, e in zip(new, found))
                ids = [known[w] for w in words]
                counts.append(np.fromiter(map(len, ids), "<u4", len(ids)).tobytes())
                data.append(b"".join(ids))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in range(3)], pa.array(counts, pa.binary()),
                 pa.array(data, pa.binary())], names)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finish, block, check, table = prepare(), None, None, []
        for batch in batches:
            done, out, held = [], [], []

            def put_together() -> None:
                """Turn the held documents' numbers into ids."""
                nonlocal table, held
                if held:
                    table = [pa.concat_arrays(table)]
                    bounds = np.cumsum([0, *map(len, held)])
                    out.extend(map(finish, joined(table[0].take(pa.array(np.concatenate(held))), bounds)))
                    held = []

            fields = [batch.column(n).to_pylist() for n in names]
            for i, (of, part, expected, counts, data) in enumerate(zip(*fields)):
                if of != block:
                    put_together()
                    block, check, table = of, expected, []
                if check != expected:
                    raise RuntimeError("the documents came in another order when read again; "
                                       "write them to a table first")
                if part < parts:
                    ends = np.cumsum(np.frombuffer(counts, "<u4"), dtype=np.int64)
                    table.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
                        None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)]))
                else:
                    done.append(i)
                    held.append(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0])
            put_together()
            values = zip(*out) if out else [[] for _ in new_fields]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row").take(pa.array(done, pa.int64())),
                 *[pa.array(v, f.type) for v, f in zip(values, new_fields)]],
                ["_row", *new_fields.names])

    tokenized = (rows.mapInArrow(distinct_words, BLOCK).repartition(parts, "_part")
                 .mapInArrow(tokenize, BLOCK))
    with_row = StructType([*tokenized.schema, StructField("_row", row_type)])
    together = (tokenized.withColumn("_row", F.lit(None).cast(row_type))
                .union(rows.mapInArrow(numbered, with_row))
                .repartition(parts, "_block").sortWithinPartitions("_block", "_part"))
    new_columns = StructType.fromDDL(added)
    new_fields = to_arrow_schema(new_columns)
    return together.mapInArrow(assemble, StructType(
        [StructField("_row", row_type), *new_columns])).select("_row.*", *new_columns.names)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Replace the text column by ``ids``, packed as ``id_type``."""
    return replace_text(docs, definition, "ids binary", lambda: lambda ids: (ids,))


def id_pieces(definition: str) -> np.ndarray:
    """The piece of every token id in UTF-8, empty for ids that are not in use."""
    parts = json.loads(definition)
    named = {**{i: piece for piece, i in parts["model"]["vocab"].items()},
             **{t["id"]: t["content"] for t in parts["added_tokens"]}}
    table = np.full(max(named) + 1, b"", object)
    table[list(named)] = [piece.encode() for piece in named.values()]
    return table


def decoder(definition: str) -> Callable[[bytes], bytes]:
    """A function from packed ids to the text they stand for, in UTF-8: their
    pieces with a space between them.

    The id-to-piece table is no larger than the vocabulary, so each task holds all
    of it and joins a document's ids to it by position.
    """
    if json.loads(definition)["decoder"] is not None:
        raise ValueError("only tokenizers whose pieces are joined by spaces can be decoded here")
    table, kind = id_pieces(definition), id_type(definition)
    return lambda ids: b" ".join(table[np.frombuffer(ids, kind)].tolist())


def decode(tokens: DataFrame, definition: str) -> DataFrame:
    """Replace ``ids`` by the ``text`` they stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)
    kept = tokens.drop("ids").columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = decoder(shared.value)
        for batch in pieces(batches, "ids"):
            texts = [decoded(ids).decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(texts, pa.string())], [*kept, "text"])

    schema = StructType([*tokens.select(*kept).schema, StructField("text", StringType())])
    return tokens.select(*kept, "ids").mapInArrow(read, schema)


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Tokenize documents and decode them again: doc_id, n_tokens, ids_sha256 (of
    the decimal ids with a space between them) and decoded_sha256."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def prepare() -> Callable[[bytes], tuple]:
        decoded, kind = decoder(shared.value), id_type(shared.value)
        decimal = np.array([b"%d" % i for i in range(len(id_pieces(shared.value)))], object)

        def digests(packed: bytes) -> tuple[int, str, str]:
            ids = np.frombuffer(packed, kind)
            return (len(ids), sha256(b" ".join(decimal[ids].tolist())).hexdigest(),
                    sha256(decoded(packed)).hexdigest())

        return digests

    return replace_text(docs.select("doc_id", "text"), definition,
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", prepare)


def read_definition(path: str) -> str:
    """A tokenizer's JSON text, read on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()

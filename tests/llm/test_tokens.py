import os
from hashlib import sha256
from io import BytesIO
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from callstream.llm import tokenfiles, wordtable
from callstream.llm.eliasfano import Ascending
from callstream.session import run_folder


def definition(name):
    return wordtable.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def word_bpe():
    return definition("word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_bpe():
    return definition("byte_bpe_50k.json")


def test_word_table_agrees_with_the_tokenizer(odd_docs, no_docs, word_bpe):
    docs = odd_docs.union(odd_docs)
    tokenizer = wordtable.load_tokenizer(word_bpe)
    want = []
    for row in docs.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((row["doc_id"], len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, wordtable.token_digests(docs, word_bpe).collect())) == sorted(want)
    assert wordtable.token_digests(no_docs, word_bpe).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_numbers_of_words_lead_back_to_the_words(parts):
    texts = ["skipped", None, "", " \n", "one", " two  one\ttwo ", "é\x1cü \u2003 one"]
    for kind in (pa.string(), pa.large_string()):
        numbers, lists = wordtable.number_words(pa.array(texts, kind)[1:], parts)
        words = [w for part in lists if part is not None for w in part.split(b"\n")]
        assert len(lists) == parts and len(words) == len(set(words))
        assert [[words[i] for i in n if words[i]] for n in numbers] == [
            (t or "").encode().split() for t in texts[1:]]


def test_encode_and_decode_keep_other_columns(odd_docs, word_bpe):
    encoded = wordtable.encode(odd_docs, word_bpe)
    assert encoded.columns == ["doc_id", "lang", "source", "score", "size", "ids"]
    decoded = {r["doc_id"]: r for r in wordtable.decode(encoded, word_bpe).collect()}
    assert decoded[4]["text"] == "two</w> words</w>" and decoded[0]["text"] == ""
    assert {(d, r["lang"]) for d, r in decoded.items()} == {
        (r["doc_id"], r["lang"]) for r in odd_docs.collect()}


def test_byte_level_decoding_is_refused(odd_docs, byte_bpe):
    with pytest.raises(ValueError):
        wordtable.decoder(byte_bpe)


@pytest.mark.parametrize("values", [
    [], [0], [7], [-5, -5, 3], [4] * 1500, list(range(1200)), [0, 10**15],
    np.cumsum(np.random.default_rng(0).integers(0, 900, 2000)).tolist()])
def test_ascending_numbers_come_back(values):
    coded = Ascending.from_bytes(Ascending.encode(np.array(values, np.int64)).to_bytes())
    assert coded.values.tolist() == values and len(coded) == len(values)
    assert [coded[i] for i in range(0, len(values), 13)] == values[::13]
    with pytest.raises(IndexError):
        coded[len(values)]


def test_boundaries_take_few_bits():
    ends = np.cumsum(np.random.default_rng(1).integers(0, 2000, 100_000))
    assert len(Ascending.encode(ends).to_bytes()) * 8 / len(ends) < 13


def test_texts_cut_at_spaces_give_the_same_ids(byte_bpe):
    tokenizer = wordtable.load_tokenizer(byte_bpe)
    cutter = tokenfiles.RepeatedPieces(byte_bpe)
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list(" \n\ta'b1.é "), rng.integers(0, 12))) for _ in range(3000)]
    texts += ["a<|endoftext|> b <|endoftext|>", "one two  three", "Ġ Ġa x Ġ", " ", "  ", "x ", " x"]
    got = [np.frombuffer(ids, "<u2").tolist() for ids in cutter.ids(texts)]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_columns_of_texts_are_cut_without_a_loop_over_words(byte_bpe):
    tokenizer = wordtable.load_tokenizer(byte_bpe)
    # made-up texts: null, empty, blank, with other white space than the space
    texts = ["skipped", None, "", " ", "a b a b", "a\u2003b \u00a0c", "x \x85y", "é  ü", "b a\nb a"]
    for kind in (pa.string(), pa.large_string()):
        got = tokenfiles.RepeatedPieces(byte_bpe).ids(pa.array(texts, kind)[1:])
        assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]


def test_token_files_round_trip(spark, odd_docs, no_docs, byte_bpe, monkeypatch):
    monkeypatch.setattr(tokenfiles, "FILE_IDS", 50)
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(None, "no id"), (-3, "below zero")], "doc_id long, text string"))
    folder = run_folder(spark, "tokens")
    files = tokenfiles.write_token_files(docs, folder, byte_bpe, end_id=0)
    got = tokenfiles.read_token_files(files, folder).orderBy("start").collect()
    tokenizer, start = wordtable.load_tokenizer(byte_bpe), 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    for row, found in zip(rows, got, strict=True):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        assert tuple(found) == (row["doc_id"], start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = run_folder(spark, "tokens")
    assert tokenfiles.read_token_files(
        tokenfiles.write_token_files(no_docs, empty, byte_bpe), empty).count() == 0


def test_one_document_is_read_by_its_id():
    ids = [np.arange(n, dtype="<u2") for n in (3, 0, 5, 1, 2000, 4)]
    data = b"".join(tokenfiles.file_bytes([None, -2, 7, 7, 90, 10**12],
                                          [i.tobytes() for i in ids], "<u2"))
    file = tokenfiles.TokenFile(BytesIO(data))
    assert [file.doc_id(i) for i in range(len(file))] == [None, -2, 7, 7, 90, 10**12]
    assert [*file.places(7)] == [2, 3] and [*file.places(8)] == [] and [*file.places(90)] == [4]
    for i in (4, 0, 5, 1, 3, 2):
        assert file.tokens(i).tolist() == ids[i].tolist()
    assert "values" not in vars(file.ends)  # the boundaries were never decoded as a whole
    with pytest.raises(ValueError):
        tokenfiles.TokenFile(BytesIO(b"something else, but as long as a head"))

import random
from hashlib import sha256

import numpy as np

from callstream.llm import suffixes

LENGTH = suffixes.LENGTH


def removed_by_hand(rows):
    """doc_id -> (bytes, removed, stretches, hash of the rest), passage by passage."""
    first = {}
    for doc, text in sorted(rows):
        for i in range(len(text) - LENGTH + 1):
            first.setdefault(text[i:i + LENGTH], doc)
    out = {}
    for doc, text in rows:
        gone = [False] * (len(text) + 1)
        for i in range(len(text) - LENGTH + 1):
            if first[text[i:i + LENGTH]] < doc:
                gone[i:i + LENGTH] = [True] * LENGTH
        rest = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[doc] = (len(text), sum(gone), spans, sha256(rest).hexdigest())
    return out


def test_repeated_passages_go_to_the_byte(spark, odd_docs):
    # few letters, so that passages start alike, overlap, repeat within a text and
    # end one byte short of being long enough
    rng = random.Random(3)
    base = ["".join(rng.choice("ab") for _ in range(300)) for _ in range(4)] + ["a" * 250, "ab" * 150]
    rows = []
    for doc in range(1000, 1150):
        text = ""
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(base)
            start = rng.randint(0, len(source))
            text += source[start:start + rng.choice([20, 49, 50, 51, 130])] + rng.choice(["", "é", " b"])
        rows.append((doc, text))
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: tuple(r)[1:] for r in suffixes.repeat_digests(docs).collect()}
    assert got == removed_by_hand([(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()])


def test_blocks_of_any_size_agree(spark):
    rows = [(i, f"{i} " + "a passage that many documents share, word for word " * 2 + f" {i}")
            for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = suffixes.remove_repeats(docs).collect()
    many = suffixes.remove_repeats(docs, block_bytes=300).collect()
    assert sorted(map(str, one)) == sorted(map(str, many))


def test_suffixes_are_sorted_and_equals_found():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 4000).astype(np.uint8)
    text[1000:1400] = text[:400]
    starts = rng.permutation(np.concatenate([np.arange(300), np.arange(1000, 1300)]))
    order, again = suffixes.sort_suffixes(text, suffixes.PrefixHashes(text), starts,
                                          np.zeros(len(starts), np.int64))
    found = [text[s:s + LENGTH].tobytes() for s in starts[order]]
    assert found == sorted(found)
    assert again.tolist() == [False, *[a == b for a, b in zip(found, found[1:])]]


def test_only_passages_that_occur_again_are_sorted(monkeypatch):
    # made-up fragments around one very common string; the last one is in two documents
    rng = random.Random(4)
    around = [bytes(rng.choices(b"abcdef", k=62)) for _ in range(500)]
    fragments = [a[:31] + b"a very common words" + a[31:] for a in around]
    fragments.append(fragments[-1] + b"!")
    sorted_, sort = [], suffixes.sort_suffixes

    def counted(text, hashes, starts, group):
        sorted_.append(len(starts))
        return sort(text, hashes, starts, group)

    monkeypatch.setattr(suffixes, "sort_suffixes", counted)
    counts, answers = suffixes.smallest_holders(fragments, np.full(501, 31), np.arange(501, 0, -1))
    assert sorted_ == [2 * 32] and counts.tolist() == [32] * 500 + [33]
    assert answers.tolist() == [*np.repeat(np.arange(501, 2, -1), 32), *[1] * 65]


def test_passages_by_bytes_when_hashes_collide(monkeypatch):
    rng = random.Random(2)
    word = lambda n: bytes(rng.choice(b"abc") for _ in range(n))
    gram = word(suffixes.GRAM)
    fragments = [word(31) + gram + word(31) for _ in range(5)]
    fragments += [fragments[0][:70] + b"x" * 11, fragments[0]]
    args = fragments, np.full(7, 31), np.array([5, 4, 3, 2, 1, 0, 9])
    right = suffixes.smallest_holders(*args)
    monkeypatch.setattr(suffixes.PrefixHashes, "of",
                        lambda self, starts, length: np.zeros(len(starts), np.uint64))
    wrong = suffixes.smallest_holders(*args)
    assert [x.tolist() for x in right] == [x.tolist() for x in wrong]


def test_columns_stay_and_empty_tables_work(odd_docs, no_docs):
    rest = suffixes.remove_repeats(odd_docs)
    assert rest.columns == ["doc_id", "lang", "source", "score", "size",
                            "n_bytes", "n_removed", "n_spans", "kept"]
    want = {(r["doc_id"], r["lang"], r["size"]) for r in odd_docs.collect()}
    assert {(r["doc_id"], r["lang"], r["size"]) for r in rest.collect()} == want
    assert suffixes.remove_repeats(no_docs).count() == 0

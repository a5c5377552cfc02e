"""Word splitting at single spaces, and counting."""

import pytest

from callstream.operators import words as W


@pytest.mark.parametrize("line, expected", [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("Wörd wörd x", ["Wörd", "wörd x"]),
])
def test_split_rule(feed, line, expected):
    got = W.explode_words(feed([line])).orderBy("pos").collect()
    assert [r["word"] for r in got] == expected
    assert [r["pos"] for r in got] == list(range(len(expected)))


def test_word_count_keeps_case_and_forms(feed):
    # "é" composed and decomposed are different words
    df = W.word_count(W.explode_words(feed(["Word word", "word café café", ""])))
    got = {r["word"]: r["count"] for r in df.collect()}
    assert got == {"Word": 1, "word": 2, "café": 1, "café": 1, "": 1}


@pytest.mark.parametrize("width", [1, 2, 5, 1 << 18])
def test_running_word_count_matches_brute_force(feed, width):
    text = ["a b a", "b a", "", "a  a", "c", "a b c a"]
    got = W.running_word_count(W.explode_words(feed(text)), bucket_width=width)
    seen, expected = {}, []
    for seq, line in enumerate(text):
        stripped = line.rstrip(" ")
        toks = [""] if line == "" else ([] if stripped == "" else stripped.split(" "))
        for pos, w in enumerate(toks):
            seen[w] = seen.get(w, 0) + 1
            expected.append((seq, pos, w, seen[w]))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)

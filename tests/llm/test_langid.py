import random

import numpy as np
from pyspark.sql import functions as F

from callstream.llm import langid

#: Syllables of two languages made up for the tests.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "nk", "mi"]}


def sentence(language, rng, words=12):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_gradients_agree_with_small_steps():
    rng = np.random.default_rng(0)
    net = langid.new_network(["a", "b", "c"], 3, rng)
    symbols = rng.integers(97, 101, (6, 5)).astype(np.int16)
    symbols[4:, 2] = langid.PAD
    labels = np.array([0, 1, 2, 0, 1])

    def loss():
        odds = langid.label_positions(net, symbols)[0].astype(np.float64)
        real = symbols != langid.PAD
        return -(np.log(odds[:, labels, np.arange(5)]) * real).sum() / real.sum()

    for weight, found in zip(net.weights(), langid.gradients(net, symbols, labels)):
        for at in np.argsort(-np.abs(found), axis=None)[:3]:
            at = np.unravel_index(at, found.shape)
            weight[at] += 0.01
            above = loss()
            weight[at] -= 0.02
            below = loss()
            weight[at] += 0.01
            assert abs(found[at] - (above - below) / 0.02) < 2e-4


def test_texts_are_read_whole():
    texts = [b"", b"ab", b"c" * 200]
    symbols, owner = langid.stretches(texts, 64)
    assert symbols.shape == (5, 64) and owner.tolist() == [1, 2, 2, 2, 2]
    assert (symbols != langid.PAD).sum() == 202


def test_held_out_documents_get_their_language(spark, odd_docs):
    rng = random.Random(4)
    rows = [(i, sentence(lang, rng), lang) for i in range(400) for lang in [["aa", "bb"][i % 2]]]
    rows += [(400, None, "aa"), (401, "12 34 !!", "bb"), (402, "", None), (403, "kalomi", None),
             (404, sentence("bb", rng, 20_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in langid.document_languages(docs).collect()}
    assert len(got) == len(rows)
    held = [doc for doc, _, _ in rows[:400] if got[doc]["held_out"]]
    right = sum(got[doc]["lang_pred"] == rows[doc][2] for doc in held)
    assert len(held) > 50 and right >= 0.97 * len(held)
    assert [got[d]["lang_pred"] for d in (400, 401, 402)] == ["und"] * 3
    assert got[403]["lang_pred"] == "aa" and got[404]["lang_pred"] == "bb"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    again = {r["doc_id"]: r["lang_pred"] for r in langid.document_languages(docs).collect()}
    assert again == {d: r["lang_pred"] for d, r in got.items()}


def test_nothing_to_learn_from(odd_docs, no_docs):
    got = langid.identify(odd_docs, F.lit(False))
    assert got.columns == [*(c for c in odd_docs.columns if c != "score"), "lang_pred", "score"]
    assert {(r["lang_pred"], r["score"]) for r in got.collect()} == {("und", 0.0)}
    assert langid.identify(no_docs, F.lit(True)).count() == 0

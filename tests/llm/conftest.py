import pytest

#: Texts made up for the tests: null, empty, blank, ties, repeated rows, odd characters.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "two words", "Two  words", "a b c d", "a b c d", "a b c d e",
    "café Été naïve ΣΑΣ 漢字 \U0001f600", "x y\u0085z \x1c q",
    "line\nline\n\nline \n other", "### $$$ %%% ***", "12345 67890 !!!", "long " * 3000,
    "w" * 20_000, "<|endoftext|> <|startoftext|>don't DON'T",
]


@pytest.fixture
def odd_docs(spark):
    """Documents with every odd text, nulls in each column and extra columns whose
    names clash with those that the operators add."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 3], i, "kept")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, score long, size string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")

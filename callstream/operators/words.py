"""Split text lines into words and count them.

Lines are split at every single space (U+0020); tabs and other white space stay
inside words.  Empty words at the end of a line are dropped while leading and
inner ones are kept, so an empty line is one empty word, a line of spaces has
none and ``"a  b"`` is ``a``, ``""``, ``b``.  Words are kept exactly as written:
no case folding and no Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.operators.running import BUCKET_WIDTH, Running, running_aggregate


def split_words(value: Column) -> Column:
    """The words of a line, by the rule above, as an array."""
    trimmed = F.rtrim(value)
    return F.when((trimmed == F.lit("")) & (value != F.lit("")), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " ", -1))


def explode_words(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("seq",)
                  ) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` from 0, ``word``."""
    return lines.select(*keep, F.posexplode(split_words(F.col(value_col))).alias("pos", "word"))


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word.  Counting is partial on each map task, so
    a word that is a large share of all tokens costs one row per task in the
    shuffle."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(words: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """For every occurrence, in ``(seq, pos)`` order, how many occurrences of
    exactly that word there have been so far, itself included."""
    out = running_aggregate(words, ["word"], ["seq", "pos"], [Running("count", "count")],
                            inclusive=True, bucket_width=bucket_width)
    return out.select("seq", "pos", "word", "count")

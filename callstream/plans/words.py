"""Word jobs over the free-text feed: split, count, running count, hash store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.functions.user import flat_map
from callstream.operators import words as W
from callstream.operators.running import BUCKET_WIDTH
from callstream.plans import sqlparts
from callstream.sources.tables import read_table

#: Name of the hash the word counts are kept in.
WORD_HASH = "word_count"


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence: ``seq``, ``pos`` (from 0) and ``word``."""
    return W.explode_words(read_table(spark, data_dir, "word_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each distinct word."""
    return W.word_count(W.explode_words(read_table(spark, data_dir, "word_lines"), keep=()))


def running_word_count(spark: SparkSession, data_dir: str,
                       bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """The count of each word so far, at every occurrence, in arrival order."""
    occurrences = W.explode_words(read_table(spark, data_dir, "word_lines"))
    return W.running_word_count(occurrences, bucket_width)


def word_hash_entries(counts: DataFrame, hash_name: str = WORD_HASH) -> DataFrame:
    """Word counts as hash entries: ``hash``, ``field`` (the word), ``value``
    (the count as decimal text)."""
    return counts.select(F.lit(hash_name).alias("hash"), F.col("word").alias("field"),
                         F.col("count").cast("string").alias("value"))


def udtf_flat_map(spark: SparkSession, data_dir: str, fn=None) -> DataFrame:
    """A user function turning each line into any number of rows; by default
    the line's words with their positions."""
    fn = fn or (lambda row: F.transform(W.split_words(row["value"]),
                                        lambda w, i: F.struct(i.alias("pos"), w.alias("word"))))
    return flat_map(read_table(spark, data_dir, "word_lines"), fn, keep=("seq",))


_WORDS = sqlparts.words("word_lines")

EXPLODE_WORDS_SQL = _WORDS
UDTF_FLAT_MAP_SQL = _WORDS

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_WORDS}) GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_WORDS})
"""

WORD_COUNT_TO_HASH_SQL = f"""
SELECT 'word_count' AS hash, word AS field, CAST(count(*) AS VARCHAR) AS value
FROM ({_WORDS}) GROUP BY word
"""

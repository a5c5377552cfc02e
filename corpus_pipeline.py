"""From raw documents to training tokens.

Each stage takes the documents that the one before it left, as a Parquet table, and
returns documents again; the last one returns token ids.  ``run`` applies them all
to the documents of a data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm import langid, mixing, simhash, suffixes, wordtable
from callstream.llm.jobs import tokenizer_file
from callstream.session import run_folder
from callstream.sources.tables import read_table

#: Lowest mean probability of a language that counts as telling it.
LEAST_SCORE = 0.3


def packed(docs: DataFrame, *read: str) -> DataFrame:
    """The columns that an operator reads, and the others packed into one (``rest``), so
    that no column of the documents can clash with what the operator adds."""
    return docs.select(*read, F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The documents' columns again, some of them with new values."""
    return rows.select(*[(new[c] if c in new else F.col("rest")[c]).alias(c) for c in columns])


def text_and_size(text: Column) -> dict[str, Column]:
    return {"text": text, "n_chars": F.length(text).cast("long")}


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; fill in the missing ones."""
    found = langid.identify(packed(docs, "doc_id", "text", "lang"), F.lit(True)).where(
        (F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return unpacked(found, docs.columns, text=F.col("text"), lang=F.coalesce("lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that of the least doc_id, and
    the first of those that share it.  Rows without a doc_id come last."""
    path = run_folder(spark, "numbered")
    # written down, because the numbers must be the same each time they are read
    (packed(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = simhash.near_groups(rows.select(place.alias("doc_id"), "text"))
    others = groups.where("doc_id <> component_id").select("doc_id.row")
    return unpacked(rows.join(others, "row", "left_anti"), docs.columns, text=F.col("text"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of earlier documents, and drop documents that have no
    word left."""
    rest = suffixes.remove_repeats(packed(docs, "doc_id", "text"), whole_characters=True)
    cut = rest.withColumn("text", F.col("kept").cast("string"))
    return unpacked(cut.where(r"n_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'"),
                    docs.columns, **text_and_size(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources' shares; a document taken twice is there twice."""
    new = text_and_size(F.col("text"))
    return mixing.mixed_documents(docs).select(
        *[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 16-bit numbers."""
    definition = wordtable.read_definition(tokenizer_file(None, "word_bpe_49k.json"))
    tokens = wordtable.encode(docs.select("doc_id", "source", "lang", "text"), definition)
    width = int(wordtable.id_type(definition)[-1])
    return tokens.withColumn("n_tokens", F.expr(f"octet_length(ids) div {width}"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop repeated passages", drop_repeated_passages),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each result is written under the shared checkpoint folder
    and read by the next."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

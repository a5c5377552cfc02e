"""The corpus jobs by name, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callstream.llm import (langid, mixing, quality, resampling, search, sharding, simhash,
                            suffixes, tokenfiles, warc, wordtable)
from callstream.session import run_folder
from callstream.sources.tables import read_table


def tokenizer_file(folder: str | None, name: str) -> str:
    """A tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    return suffixes.repeat_digests(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are a few bits apart."""
    return simhash.near_groups(read_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether quality rules keep it."""
    return quality.judge(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "labels"))


def tokenize_by_words(spark: SparkSession, data_dir: str,
                      tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    definition = wordtable.read_definition(tokenizer_file(tokenizers, "word_bpe_49k.json"))
    return wordtable.token_digests(read_table(spark, data_dir, "documents"), definition)


def write_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None,
                      folder: str | None = None) -> DataFrame:
    """Write documents as token files and read them back: where each document
    starts, its length and a checksum.  The files go to ``folder``, or to a new
    one under the shared checkpoint folder."""
    definition = wordtable.read_definition(tokenizer_file(tokenizers, "byte_bpe_50k.json"))
    folder = folder or run_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    files = tokenfiles.write_token_files(docs, folder, definition)
    return tokenfiles.read_token_files(files, folder)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in a shuffle into 16 shards."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by its text, with a fifth held out to
    measure accuracy on."""
    return langid.document_languages(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write pages to web archives and read them back through their index.  The
    archives go to ``folder``, or to a new one under the shared checkpoint folder."""
    folder = folder or run_folder(spark, "archives")
    runs = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_captures(warc.merge_index(runs), folder)


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 matches, among all documents, for the whole text of every
    document whose id is a multiple of 50."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id")
    return search.top_matches(docs, queries)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that it resembles the benchmark's texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))

"""What the text operators share: words, and whole texts as bytes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.session import checkpoint_root

T = TypeVar("T")

#: A word is a run of characters other than ASCII white space; the same rule as
#: ``bytes.split()`` applies to UTF-8.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_texts(column: pa.Array) -> list[bytes]:
    """A string column of an Arrow batch as UTF-8; null becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_numpy(zero_copy_only=False)]


def joined(column: pa.Array, bounds: np.ndarray, between: bytes = b"") -> list[bytes]:
    """Strings laid end to end: those between each two neighbouring bounds."""
    lists = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), column.cast(pa.large_binary()))
    return pc.binary_join(lists, pa.scalar(between, pa.large_binary())).to_pylist()


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of one piece stay near ``max_bytes``."""
    for batch in batches:
        size = batch.column(column).nbytes
        step = max(1, batch.num_rows * max_bytes // max(size, 1))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
    free_memory()


def free_memory() -> None:
    """Give back what a task no longer needs.  A Python worker lives on for other
    tasks, and would keep as much memory as the greediest of them took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def kept(name: str, make: Callable[[], T]) -> T:
    """What ``make`` returns, made once by a Python worker and kept for its later
    tasks.  It hangs on the interpreter, since functions that are shipped by value
    get new globals with every task."""
    store = sys.__dict__.setdefault("_kept_by_callstream", {})
    if name not in store:
        store[name] = make()
    return store[name]


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back, so that
    later stages neither recompute them nor depend on any one executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

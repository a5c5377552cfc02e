"""Rows of a key seen against the rows before them: stretches, and rivals.

Both work in passes of :func:`callstream.operators.running.running_aggregate`, so the
rows of a hot key are spread over ranges of time, and what a range needs to know
about earlier ones is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.operators.running import Running, running_aggregate


def cut_stretches(df: DataFrame, keys: list[str], order: list[str], before: Column,
                  begins: Column, range_width: int, out: str = "stretch") -> DataFrame:
    """Cut the rows of each key, taken in ``order``, into stretches, and add the order
    columns of a stretch's first row as the struct ``out``.

    ``before`` is a value of each row.  ``begins`` says whether a row starts a new
    stretch, judging by the row and by ``_before``, the greatest such value among the
    earlier rows; a key's first row always does.  ``order`` must tell the rows of a
    key apart, and its first column must be a whole number.
    """
    marked = running_aggregate(df.withColumn("_value", before), keys, order,
                               [Running("_before", "max", "_value")], inclusive=False,
                               bucket_width=range_width)
    start = F.when(F.col("_before").isNull() | begins, F.struct(*order))
    placed = running_aggregate(marked.withColumn("_start", start), keys, order,
                               [Running("_stretch", "max", "_start")], bucket_width=range_width)
    return placed.select(*df.columns, F.col("_stretch").alias(out))


def greatest_rival(df: DataFrame, keys: list[str], order: list[str], side: str, rank: list[str],
                   range_width: int, out: str = "rival") -> DataFrame:
    """Add the greatest of the earlier rows of the same key that stand on another
    ``side``, as a struct of the ``rank`` columns and ``side``; null without one.

    The greatest earlier row of all is the answer for rows of other sides.  For the
    rows of its own side it is the greatest loser: whenever a row meets a leader from
    another side, the smaller of the two loses, and a leader that is overtaken by
    another side loses last, so the greatest loser never stands on the leader's side.
    ``rank`` must tell rows apart.
    """
    row = F.struct(*rank, side)
    led = running_aggregate(df.withColumn("_row", row), keys, order,
                            [Running("_leader", "max", "_row")], inclusive=False,
                            bucket_width=range_width)
    other = F.col(f"_leader.{side}") != F.col(side)
    lost = led.withColumn("_lost", F.when(other, F.least("_leader", "_row")))
    found = running_aggregate(lost, keys, order, [Running("_loser", "max", "_lost")],
                              inclusive=False, bucket_width=range_width)
    return found.select(*df.columns, F.when(other, F.col("_leader")).otherwise(F.col("_loser"))
                        .alias(out))

"""Watermarks and late data over a stored, arrival-ordered log.

A stream's event-time watermark, as each record arrives, is the greatest event
time seen before it (0 before any record) minus the out-of-order allowance.  It
is global: every station and every outcome advance it, including calls a later
filter drops.  A record is late for a window when the watermark before it has
already reached the window's last millisecond (``end - 1``), so a call may miss
one of its sliding windows and still count in the other.

Over a stored log this is computed exactly, for every record, with the bucketed
running maximum of :mod:`callstream.operators.running`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.operators.running import BUCKET_WIDTH, Running, running_aggregate
from callstream.operators.windows import SIZE_MS, assign_windows

#: Out-of-order allowance of the event-time jobs, in milliseconds.
DELAY_MS = 3_000


def with_watermark_before(df: DataFrame, seq: str = "seq", time_col: str = "call_time",
                          delay_ms: int = DELAY_MS, bucket_width: int = BUCKET_WIDTH,
                          out: str = "watermark", least: int = 0) -> DataFrame:
    """Add the watermark in force when each row arrived.

    ``seq`` must be unique; null event times do not advance the watermark.  ``least``
    is the greatest event time before the first row.
    """
    r = running_aggregate(df, [], [seq], [Running("_prior", "max", time_col)],
                          inclusive=False, bucket_width=bucket_width)
    return (r.withColumn(out, F.greatest("_prior", F.lit(least)) - F.lit(delay_ms))
            .drop("_prior"))


def window_pairs(df: DataFrame, size_ms: int = SIZE_MS, slide_ms: int | None = None,
                 watermark: str = "watermark") -> DataFrame:
    """One row per (row, window holding it), flagged ``on_time`` when the window
    was still open at the row's arrival (``end - 1 > watermark``)."""
    w = assign_windows(df, "call_time", size_ms, slide_ms)
    return w.withColumn(
        "on_time", F.col("window_start") + F.lit(size_ms - 1) > F.col(watermark))

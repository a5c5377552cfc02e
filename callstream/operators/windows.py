"""Event-time and arrival-time windows over epoch-millisecond columns.

Windows are half-open ``[start, start + size)`` and aligned to the epoch; a
window of ``size`` sliding by ``slide`` holds each instant ``size / slide`` times.
Batch jobs assign windows with exact integer arithmetic on ``BIGINT``
milliseconds and one ``explode``, which is cheaper than Spark's ``window``
expression and never rounds.  Streaming jobs use ``window`` on a timestamp, which
the state store needs to evict closed windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstream.schema import SUCCESS

#: Window of the longest-call and sliding-count jobs: 10 s long, a new one every 5 s.
SIZE_MS = 10_000
SLIDE_MS = 5_000


def in_reach(t_ms: Column, size_ms: int = SIZE_MS) -> Column:
    """Whether the windows around ``t_ms`` have bounds that fit 64 bits.  A call
    within a window's length of either end belongs to no window.  True for null."""
    most = 2**63 - 1 - size_ms
    return F.coalesce(t_ms.between(-most, most), F.lit(True))


def window_starts(t_ms: Column, size_ms: int = SIZE_MS, slide_ms: int | None = None) -> Column:
    """Array of the starts of every window that holds instant ``t_ms``."""
    slide_ms = slide_ms or size_ms
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = t_ms - F.pmod(t_ms, F.lit(slide_ms))
    return F.array(*[last - F.lit(k * slide_ms) for k in range(size_ms // slide_ms)])


def assign_windows(df: DataFrame, t_ms: str | Column, size_ms: int = SIZE_MS,
                   slide_ms: int | None = None, start_col: str = "window_start") -> DataFrame:
    """One row per (row, window holding it), with ``window_start``."""
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    return df.where(in_reach(t, size_ms)).withColumn(
        start_col, F.explode(window_starts(t, size_ms, slide_ms)))


def pane_of(t_ms: Column, slide_ms: int) -> Column:
    """Start of the slide-sized pane that holds instant ``t_ms``."""
    return t_ms - F.pmod(t_ms, F.lit(slide_ms))


def panes_to_windows(panes: DataFrame, size_ms: int, slide_ms: int, pane_col: str = "pane",
                     start_col: str = "window_start") -> DataFrame:
    """One row per (pane, window holding the pane): a window of ``size_ms``
    sliding by ``slide_ms`` is the union of ``size_ms / slide_ms`` panes."""
    starts = [F.col(pane_col) - F.lit(k * slide_ms) for k in range(size_ms // slide_ms)]
    return panes.withColumn(start_col, F.explode(F.array(*starts))).drop(pane_col)


def longest_call(df: DataFrame, keys: list[str], size_ms: int = SIZE_MS,
                 slide_ms: int | None = SLIDE_MS, order: tuple[str, ...] = ("duration", "seq"),
                 payload: tuple[str, ...] = ("call_out", "call_in", "call_time"),
                 windowed: bool = False) -> DataFrame:
    """Per key and window, the whole record with the greatest ``order`` tuple.

    ``order`` is compared left to right, so ``("duration", "seq")`` picks the
    longest call and, among equal durations, the later arrival.  The winner is
    taken as ``max(struct(...))``, with a partial aggregate on each map task, so
    a hot station costs no more shuffle than a cold one.  Sliding windows are
    aggregated per pane (one slide long) first and the panes' winners then
    combined per window, so the large aggregation sees each record once
    instead of once per window.

    ``df`` must hold ``call_time``; with ``windowed`` it already has
    ``window_start`` (one row per row and window) and is aggregated as it is.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    best_of = F.max(F.struct(*[F.col(c) for c in fields])).alias("best")
    df = df.where(in_reach(F.col("call_time"), size_ms))
    if windowed:
        best = df.groupBy(*keys, "window_start").agg(best_of)
    elif slide_ms is None or slide_ms == size_ms:
        tumbling = df.withColumn("window_start", pane_of(F.col("call_time"), size_ms))
        best = tumbling.groupBy(*keys, "window_start").agg(best_of)
    else:
        if size_ms % slide_ms:
            raise ValueError("window size must be a multiple of the slide")
        panes = (df.withColumn("pane", pane_of(F.col("call_time"), slide_ms))
                 .groupBy(*keys, "pane").agg(best_of))
        best = (panes_to_windows(panes, size_ms, slide_ms)
                .groupBy(*keys, "window_start").agg(F.max("best").alias("best")))
    return best.select(*keys, "window_start",
                       (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                       *[F.col("best")[c].alias(c) for c in fields])


def only_success(df: DataFrame, col: str = "call_type") -> DataFrame:
    """Rows whose outcome is exactly ``success``: case, spaces and invisible
    characters count, and a null outcome is dropped."""
    return df.where(F.col(col) == F.lit(SUCCESS))


def count_per_window(df: DataFrame, keys: list[str], t_ms: Column, size_ms: int,
                     slide_ms: int | None = None, count_col: str = "calls") -> DataFrame:
    """Rows per key and window; empty windows give no row.  Sliding windows
    count per pane first and add the panes of each window."""
    slide_ms = slide_ms or size_ms
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    panes = (df.where(in_reach(t_ms, size_ms)).select(*keys, pane_of(t_ms, slide_ms).alias("pane"))
             .groupBy(*keys, "pane").agg(F.count(F.lit(1)).alias(count_col)))
    if slide_ms == size_ms:
        per_window = panes.withColumnRenamed("pane", "window_start")
    else:
        per_window = (panes_to_windows(panes, size_ms, slide_ms)
                      .groupBy(*keys, "window_start").agg(F.sum(count_col).alias(count_col)))
    return per_window.select(*keys, "window_start",
                             (F.col("window_start") + F.lit(size_ms)).alias("window_end"), count_col)

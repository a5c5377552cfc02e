"""Running aggregates in arrival order, without a single-task window.

A running aggregate ordered by ``seq`` (``max`` of earlier event times, ``sum``
of earlier durations per caller, ``count`` of earlier occurrences per word) is
naively a window over the whole table, or over a whole key, which lands in one
task.  Here the order column is cut into ranges of ``bucket_width`` values:

1. rows are shuffled once by ``(key, bucket)`` and a window inside each bucket
   gives the running value within the bucket;
2. the input is summarised per ``(key, bucket)`` with a partial aggregate on
   each map task - one row per bucket, a table ``bucket_width`` times smaller
   than the data;
3. a running aggregate over that summary, per key in bucket order, gives the
   value carried in from earlier buckets;
4. the two are combined after a join on ``(key, bucket)``.

Each task then holds at most one bucket of one key, however hot the key, and the
summary join is broadcast by adaptive execution only when its measured size is
small, else it is a shuffle join on the existing partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default number of ``seq`` values per bucket.
BUCKET_WIDTH = 1 << 18


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``max``, ``sum`` or ``count``."""

    name: str
    kind: str
    value: str | None = None


_AGG = {"max": F.max, "sum": F.sum}


def _agg(r: Running) -> Column:
    if r.kind == "count":
        return F.count(F.lit(1))
    return _AGG[r.kind](F.col(r.value))


def _combine(r: Running, carried: Column, within: Column) -> Column:
    if r.kind == "max":
        return F.greatest(carried, within)
    if r.kind == "count":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(within, F.lit(0))
    # sum: null only when both parts are null, as SQL's sum over no values
    return F.when(carried.isNull(), within).when(within.isNull(), carried).otherwise(carried + within)


def floor_div(c: Column, width: int) -> Column:
    """Floor division of an integer column by ``width``, in integer arithmetic
    and exact for negative values."""
    w = F.lit(width)
    return F.call_function("div", c, w) - F.when(c % w < 0, F.lit(1)).otherwise(F.lit(0))


def bucket_of(order_col: str, width: int) -> Column:
    """Floor division of the order column by ``width``, exact for negatives."""
    return floor_div(F.col(order_col), width)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running],
                      inclusive: bool = True, bucket_width: int = BUCKET_WIDTH,
                      summary_levels: int = 1) -> DataFrame:
    """Add running aggregates over rows of the same key in ``order``.

    ``order[0]`` must be an integer column (the arrival number); later order
    columns break ties within it.  With ``inclusive`` the current row counts,
    otherwise only strictly earlier rows do.  Rows with equal order values are
    taken in an arbitrary order, so the order columns should be unique per key.
    Key columns must not be null.

    The carried-in values are a running aggregate over the bucket summary.
    With ``summary_levels`` above 1 that summary is itself processed by this
    function, so no task holds more than ``bucket_width`` summary rows either -
    for keys whose arrival numbers span more than ``bucket_width ** 2``.
    """
    b = "_bucket"
    while b in df.columns:  # a nested level summarises a table that has one already
        b += "_"
    bucketed = df.withColumn(b, bucket_of(order[0], bucket_width))
    rows = bucketed.repartition(*keys, b)
    frame_end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys, b).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, frame_end))
    within = rows.select("*", *[_agg(r).over(w).alias(f"_in_{r.name}") for r in aggs])

    # Summarised from the input, so each map task sends one partial row per
    # (key, bucket) instead of every row.
    summary = bucketed.groupBy(*keys, b).agg(*[_agg(r).alias(f"_b_{r.name}") for r in aggs])
    if summary_levels > 1:
        # Earlier buckets' partials combine by max (for max) or sum (for sum and count).
        inner = [Running(f"_c_{r.name}", "max" if r.kind == "max" else "sum", f"_b_{r.name}")
                 for r in aggs]
        carried = running_aggregate(summary, keys, [b], inner, inclusive=False,
                                    bucket_width=bucket_width,
                                    summary_levels=summary_levels - 1)
        carried = carried.select(*keys, b, *[f"_c_{r.name}" for r in aggs])
    else:
        earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        carried_aggs = []
        for r in aggs:
            part = F.col(f"_b_{r.name}")
            if r.kind == "max":
                carried_value = F.max(part).over(earlier)
            else:
                carried_value = F.sum(part).over(earlier)
            carried_aggs.append(carried_value.alias(f"_c_{r.name}"))
        carried = summary.select(*keys, b, *carried_aggs)
    # Same partitioning as the rows, so the join never shuffles the rows again.
    carried = carried.repartition(*keys, b)

    joined = within.join(carried, on=[*keys, b], how="left")
    out = joined.select(
        *[c for c in df.columns],
        *[_combine(r, F.col(f"_c_{r.name}"), F.col(f"_in_{r.name}")).alias(r.name) for r in aggs])
    return out

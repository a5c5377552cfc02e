"""The two-line text report of a window's longest call."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default report: window bounds in epoch ms, then station, caller, callee,
#: duration and time.  Any ``format_string`` template taking the same seven
#: values in this order may be passed instead.
DEFAULT_TEMPLATE = ("longest call from %d to %d\n"
                    "at %s: %s called %s for %d ms, starting %d")


def format_report(template: str = DEFAULT_TEMPLATE) -> Column:
    """Render the report from ``window_start``, ``window_end``, ``station_id``,
    ``call_out``, ``call_in``, ``duration`` and ``call_time`` columns."""
    return F.format_string(template, F.col("window_start"), F.col("window_end"),
                           F.col("station_id"), F.col("call_out"), F.col("call_in"),
                           F.col("duration"), F.col("call_time"))

"""Turn a running per-key total into a retract changelog.

A continuously updated ``SUM ... GROUP BY key`` result, observed after every
record, is a changelog: a key's first record adds its total; each later record
that changes the total retracts the old total and then adds the new one, both
stamped with that record's ``seq``; a record that leaves the total unchanged
emits nothing.  Folding the changelog (adds minus retracts) gives the final
totals.

The running totals come from :func:`callstream.operators.running.running_aggregate`,
so no key - however hot - is handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.operators.running import BUCKET_WIDTH, Running, running_aggregate


def retract_changelog(records: DataFrame, key: str, value: str, seq: str = "seq",
                      total: str = "total", bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Changelog rows ``seq, is_add, key, total`` for a running sum of ``value``
    per ``key`` in ``seq`` order.  ``key`` must not be null and ``value`` not
    null; ``seq`` must be unique."""
    run = running_aggregate(records.select(seq, key, value), [key], [seq],
                            [Running("_total", "sum", value), Running("_n", "count")],
                            inclusive=True, bucket_width=bucket_width)
    first = F.col("_n") == F.lit(1)
    changed = F.col(value) != F.lit(0)
    old = F.struct(F.lit(False).alias("is_add"), (F.col("_total") - F.col(value)).alias(total))
    new = F.struct(F.lit(True).alias("is_add"), F.col("_total").alias(total))
    changes = (F.when(first, F.array(new))
               .when(changed, F.array(old, new))
               .otherwise(F.array().cast("array<struct<is_add:boolean,%s:bigint>>" % total)))
    return (run.select(seq, key, F.inline(changes))
            .select(seq, "is_add", key, total))

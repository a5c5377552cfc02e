"""Generated call records, for load trials and demonstrations.

Calls are derived from a row number and a seed by integer arithmetic, so a
retried task produces the same rows.  Each call has a counter cycling through
1..``cycle``, a caller and a callee made of a fixed prefix and one digit, the
current time (batch) or the generation time (stream) as event time, a fixed
outcome, and no station or duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _digit(n: Column, seed: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(n, F.lit(seed), F.lit(salt)), F.lit(10))


def _calls(n: Column, time_ms: Column, seed: int, cycle: int, caller_prefix: str,
           callee_prefix: str, outcome: str) -> list[Column]:
    return [
        n.alias("seq"),
        F.lit(None).cast("string").alias("station_id"),
        (F.pmod(n, F.lit(cycle)) + F.lit(1)).cast("int").alias("call_index"),
        F.concat(F.lit(caller_prefix), _digit(n, seed, 1).cast("string")).alias("call_out"),
        F.concat(F.lit(callee_prefix), _digit(n, seed, 2).cast("string")).alias("call_in"),
        time_ms.alias("call_time"),
        F.lit(outcome).alias("call_type"),
        F.lit(None).cast("long").alias("duration"),
    ]


def generated_calls(spark: SparkSession, rows: int, seed: int = 0, cycle: int = 10,
                    caller_prefix: str = "1860000000", callee_prefix: str = "1890000000",
                    outcome: str = "success", partitions: int | None = None) -> DataFrame:
    """``rows`` generated calls as a batch, spread over ``partitions``."""
    n = F.col("id")
    base = spark.range(0, rows, numPartitions=partitions)
    return base.select(*_calls(n, F.unix_millis(F.current_timestamp()), seed, cycle,
                               caller_prefix, callee_prefix, outcome))


def generated_call_stream(spark: SparkSession, rows_per_batch: int = 10, seed: int = 0,
                          cycle: int = 10, caller_prefix: str = "1860000000",
                          callee_prefix: str = "1890000000", outcome: str = "success"
                          ) -> DataFrame:
    """A stream of generated calls, ``rows_per_batch`` per micro-batch (pair it
    with a processing-time trigger to set the pace)."""
    rate = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", str(rows_per_batch)).load())
    return rate.select(*_calls(F.col("value"), F.unix_millis(F.col("timestamp")), seed, cycle,
                               caller_prefix, callee_prefix, outcome))

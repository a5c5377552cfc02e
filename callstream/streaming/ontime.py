"""Event-time windows over a stream with a watermark that moves record by record.

Spark's own watermark moves between micro-batches, so what it drops depends on how
the input was cut into batches.  Here every record is judged by the greatest event
time that arrived before it, as a record-at-a-time engine does, and the result is the
same for any batch sizes and after any stops.

Each micro-batch is one batch job.  What it needs to know about earlier ones is small
and lies next to the output, one whole attempt for each batch: the greatest event
time so far, and the partial value of every window that is still open.  Batches must
hold the records in arrival order, each batch later ones than the batch before it;
inside a batch the order of rows doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.operators.lateness import DELAY_MS, window_pairs, with_watermark_before
from callstream.operators.windows import SIZE_MS, SLIDE_MS
from callstream.sinks.folders import read_batches, whole_attempts, write_batch


@dataclass(frozen=True)
class OnTimeWindows:
    """Windows per key over records that arrive while the window is open.

    ``parse`` turns a batch of input into records with seq (unique), call_time and
    ``keys``.  Every record moves the watermark, those that the SQL condition ``counts``
    accepts enter windows.  The expression ``value`` aggregates the records of a window
    in one batch, and the function ``merge`` the values of several batches.
    """

    parse: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    counts: str
    value: str
    merge: str
    size_ms: int = SIZE_MS
    slide_ms: int | None = SLIDE_MS
    delay_ms: int = DELAY_MS

    def writer(self, folder: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` callback that keeps windows and progress in ``folder``.
        A batch that runs again starts from the same state and writes the same rows."""
        def write(batch: DataFrame, batch_id: int) -> None:
            records = self.parse(batch).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self.add(records, folder, batch_id)
            finally:
                records.unpersist()
        return write

    def add(self, records: DataFrame, folder: str, batch_id: int) -> None:
        spark, group = records.sparkSession, [*self.keys, "window_start"]
        greatest, open_ = 0, None
        if batch_id:
            greatest = self.before(spark, f"{folder}/progress", batch_id).first()["greatest"]
            open_ = self.before(spark, f"{folder}/windows", batch_id).where("not closed")
        marked = with_watermark_before(records, delay_ms=self.delay_ms, least=greatest)
        pairs = window_pairs(marked.where(self.counts), self.size_ms, self.slide_ms)
        values = pairs.where("on_time").groupBy(*group).agg(F.expr(self.value).alias("value"))
        if open_ is not None:
            values = (values.unionByName(open_.select(*group, "value"))
                      .groupBy(*group).agg(F.expr(f"{self.merge}(value)").alias("value")))
        greatest = max(greatest, records.agg(F.max("call_time")).first()[0] or 0)
        closed = F.col("window_start") + F.lit(self.size_ms - 1) <= F.lit(greatest - self.delay_ms)
        write_batch(values.withColumn("closed", closed), f"{folder}/windows", batch_id)
        write_batch(spark.range(1).select(F.lit(greatest).cast("long").alias("greatest")),
                    f"{folder}/progress", batch_id)

    @staticmethod
    def before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
        """What the batch before this one left."""
        return spark.read.parquet(whole_attempts(spark, path, only=batch_id - 1)[batch_id - 1])

    def results(self, spark: SparkSession, folder: str, at_end: bool = True) -> DataFrame:
        """The closed windows: keys, window_start, window_end and value.  ``at_end`` closes
        the open ones too, as the end of the input does."""
        last = max(whole_attempts(spark, f"{folder}/progress"))
        found = read_batches(spark, f"{folder}/windows")
        done = F.col("closed") | (F.col("batch_id") == last) if at_end else F.col("closed")
        return found.where(done & (F.col("batch_id") <= last)).select(
            *self.keys, "window_start",
            (F.col("window_start") + F.lit(self.size_ms)).alias("window_end"), "value")

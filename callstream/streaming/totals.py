"""Running totals per key over a stream, with a row for every record.

Each micro-batch is one batch job: the totals that its keys had before come in as one
more record per key, ahead of all others, and the running aggregate of the batch jobs does
the rest.  So a key with most of a batch's records is still split over tasks.  The totals
lie next to the output, one whole attempt for each batch, and a batch that runs again starts
from the same ones.  Each batch must hold later records than the batch before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstream.sinks.folders import latest_per_key, read_batches, write_batch

#: An arrival number before all others, for what earlier batches left.
EARLIER = -(1 << 62)


@dataclass(frozen=True)
class RunningTotals:
    """``parse`` turns a batch of input into records with seq, ``key`` (never null) and
    amount (a long); ``change`` turns records into output rows, each with its record's seq.

    A batch writes down the totals of its own keys, and every ``whole_every``-th one those
    of all keys, which bounds what later batches read.
    """

    parse: Callable[[DataFrame], DataFrame]
    key: str
    change: Callable[[DataFrame], DataFrame]
    whole_every: int = 50

    def writer(self, folder: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` callback that keeps output and totals in ``folder``."""
        def write(batch: DataFrame, batch_id: int) -> None:
            records = self.parse(batch).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self.add(records, folder, batch_id)
            finally:
                records.unpersist()
        return write

    def add(self, records: DataFrame, folder: str, batch_id: int) -> None:
        totals = records.groupBy(self.key).agg(F.sum("amount").alias("amount"))
        rows = records
        if batch_id:
            before = self.totals(records, folder, batch_id)
            known = before.join(totals.select(self.key), self.key, "left_semi")
            rows = records.unionByName(known.withColumn("seq", F.lit(EARLIER)),
                                       allowMissingColumns=True)
            kept = known if batch_id % self.whole_every else before
            totals = (totals.unionByName(kept).groupBy(self.key)
                      .agg(F.sum("amount").alias("amount")))
        write_batch(self.change(rows).where(F.col("seq") > EARLIER), f"{folder}/rows", batch_id)
        write_batch(totals, f"{folder}/totals", batch_id)

    def totals(self, records: DataFrame, folder: str, batch_id: int) -> DataFrame:
        """The total of each key before a batch."""
        whole = (batch_id - 1) // self.whole_every * self.whole_every
        written = read_batches(records.sparkSession, f"{folder}/totals", after=whole - 1)
        return latest_per_key(written.where(F.col("batch_id") < batch_id), [self.key])

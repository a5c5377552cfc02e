"""Replay a stored feed as a file stream, in arrival order.

A stored feed is often one large file, which a file stream takes as a single
micro-batch.  ``replay_feed`` rewrites it in one parallel, range-partitioned write
whose files hold consecutive ranges of ``seq``.  A file stream takes files oldest
first, so the files get modification times in the order of their ranges: recorded
data then reaches watermarks and state in the order in which it arrived.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession

from callstream.sinks.folders import hadoop_path


def replay_feed(spark: SparkSession, feed_path: str, out_dir: str, files: int = 8,
                order: str = "seq") -> str:
    """Write the feed at ``feed_path`` to the new folder ``out_dir`` as ``files``
    files in arrival order, each by a task of its own; returns ``out_dir``.  Read it
    with ``maxFilesPerTrigger`` set to the files that a micro-batch should take.  The
    file system must let modification times be set."""
    (spark.read.parquet(feed_path).repartitionByRange(files, order).sortWithinPartitions(order)
     .write.mode("errorifexists").parquet(out_dir))
    fs, folder = hadoop_path(spark, out_dir)
    # part-00000 holds the first range, part-00001 the next, and so on
    parts = sorted((s.getPath() for s in fs.listStatus(folder)
                    if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    newest = int(time.time()) * 1000
    for age, part in enumerate(reversed(parts)):
        fs.setTimes(part, newest - 1000 * age, -1)
    return out_dir

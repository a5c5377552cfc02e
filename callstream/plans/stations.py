"""How stations carry their load: peaks, outages, and callers moving between them.

All jobs read the typed call records.  What depends on the order of events runs as
a running aggregate over ranges of time (see :mod:`callstream.operators.running`),
so the calls of a hot station or caller are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.operators.running import Running, running_aggregate
from callstream.operators.windows import only_success
from callstream.sources.tables import read_table

#: Milliseconds in a range of the running aggregates, about 70 minutes.
RANGE_MS = 1 << 22


def station_peak_load(spark: SparkSession, data_dir: str, range_ms: int = RANGE_MS) -> DataFrame:
    """Per station, the most successful calls in progress at once, and when that
    was first reached.  A call ends just before ``call_time + duration``."""
    calls = (only_success(read_table(spark, data_dir, "station_logs"))
             .where("station_id is not null and call_time is not null and duration > 0")
             .select("seq", "station_id", "call_time", "duration").distinct())
    end = F.try_add("call_time", "duration")  # null beyond 64 bits: no end in reach
    steps = F.array(F.struct(F.col("call_time").alias("t"), F.lit(1).alias("step")),
                    F.struct(end.alias("t"), F.lit(-1).alias("step")))
    changes = (calls.select("station_id", F.inline(steps)).where("t is not null")
               .groupBy("station_id", "t").agg(F.sum("step").alias("step")))
    load = running_aggregate(changes, ["station_id"], ["t"], [Running("load", "sum", "step")],
                             bucket_width=range_ms)
    peak = F.max(F.struct("load", (-F.col("t")).alias("t")))
    return load.groupBy("station_id").agg(peak.alias("p")).select(
        "station_id", F.col("p.load").alias("peak_calls"), (-F.col("p.t")).alias("peak_time"))


def station_outages(spark: SparkSession, data_dir: str, range_ms: int = RANGE_MS) -> DataFrame:
    """Per station, the longest stretch without a successful call, from its first
    call to the end of the log, and the calls that failed in it."""
    calls = (read_table(spark, data_dir, "station_logs").where("call_time is not null")
             .select("seq", "station_id", "call_time", "call_type").distinct())
    log_end = calls.agg(F.max("call_time")).first()[0]
    calls = calls.where("station_id is not null")
    ends = calls.groupBy("station_id").agg(F.min("call_time").alias("t")).select(
        "station_id", F.explode(F.array("t", F.lit(log_end).cast("long"))).alias("t"))
    marks = (only_success(calls).select("station_id", F.col("call_time").alias("t"))
             .union(ends).distinct())
    before = running_aggregate(marks, ["station_id"], ["t"], [Running("before", "max", "t")],
                               inclusive=False, bucket_width=range_ms)
    start = F.coalesce("before", "t")
    gap = F.max(F.struct((F.col("t") - start).alias("length"), (-start).alias("start")))
    gaps = before.groupBy("station_id").agg(gap.alias("g")).select(
        "station_id", (-F.col("g.start")).alias("gap_start"),
        (F.col("g.length") - F.col("g.start")).alias("gap_end"))
    failed = ~F.col("call_type").eqNullSafe(F.lit("success"))
    inside = F.col("call_time").between(F.col("gap_start"), F.col("gap_end"))
    return (calls.join(gaps, "station_id").groupBy("station_id", "gap_start", "gap_end")
            .agg(F.count(F.when(failed & inside, 1)).alias("failed_calls")))


def station_moves(spark: SparkSession, data_dir: str, range_ms: int = RANGE_MS) -> DataFrame:
    """How often callers moved from one station to another between successive
    calls of any outcome, and how many callers did."""
    calls = (read_table(spark, data_dir, "station_logs")
             .where("station_id is not null and call_out is not null and call_time is not null")
             .select("seq", "call_out", "call_time", "station_id").distinct()
             .withColumn("at", F.struct("call_time", "seq", "station_id")))
    # the greatest of the earlier (time, seq, station) is the call before
    placed = running_aggregate(calls, ["call_out"], ["call_time", "seq"],
                               [Running("before", "max", "at")], inclusive=False,
                               bucket_width=range_ms)
    moves = placed.select("call_out", F.col("before.station_id").alias("from_station"),
                          F.col("station_id").alias("to_station")).where(
        "from_station <> to_station")
    return (moves.groupBy("from_station", "to_station", "call_out").count()
            .groupBy("from_station", "to_station")
            .agg(F.sum("count").alias("moves"), F.count(F.lit(1)).alias("callers")))


def station_duration_percentiles(spark: SparkSession, data_dir: str, range_ms: int = RANGE_MS
                                 ) -> DataFrame:
    """Exact median, 90th and 99th percentile duration of successful calls per station.

    Equal durations are counted together, and the counts are added up over ranges of
    durations, so no task sorts or holds the calls of a station.
    """
    counts = (only_success(read_table(spark, data_dir, "station_logs"))
              .where("station_id is not null and duration is not null")
              .select("seq", "station_id", "duration").distinct()
              .groupBy("station_id", "duration").agg(F.count(F.lit(1)).alias("n")))
    calls = counts.groupBy("station_id").agg(F.sum("n").alias("calls"))
    up_to = running_aggregate(counts, ["station_id"], ["duration"], [Running("up_to", "sum", "n")],
                              bucket_width=range_ms)
    reached = [F.min(F.when(100 * F.col("up_to") >= p * F.col("calls"), F.col("duration")))
               .alias(f"p{p}") for p in (50, 90, 99)]
    return up_to.join(calls, "station_id").groupBy("station_id", "calls").agg(*reached)


# --- the same results stated in SQL ------------------------------------------

STATION_PEAK_LOAD_SQL = """
WITH calls AS (SELECT DISTINCT seq, station_id, call_time, duration FROM station_logs
               WHERE call_type = 'success' AND station_id IS NOT NULL AND duration > 0
                 AND call_time IS NOT NULL),
changes AS (SELECT station_id, call_time AS t, 1 AS step FROM calls
            UNION ALL SELECT station_id, call_time + duration, -1 FROM calls),
load AS (SELECT station_id, t, sum(step) OVER (PARTITION BY station_id ORDER BY t) AS n FROM changes)
SELECT station_id, CAST(max(n) AS BIGINT) AS peak_calls, arg_min(t, (-n, t)) AS peak_time
FROM load GROUP BY station_id
"""

STATION_OUTAGES_SQL = """
WITH calls AS (SELECT DISTINCT seq, station_id, call_time, call_type FROM station_logs
               WHERE call_time IS NOT NULL),
known AS (SELECT * FROM calls WHERE station_id IS NOT NULL),
marks AS (SELECT station_id, min(call_time) AS t FROM known GROUP BY station_id
          UNION SELECT station_id, call_time FROM known WHERE call_type = 'success'
          UNION SELECT station_id, (SELECT max(call_time) FROM calls) FROM known),
gaps AS (SELECT station_id, coalesce(lag(t) OVER (PARTITION BY station_id ORDER BY t), t) AS a, t AS b
         FROM marks),
longest AS (SELECT station_id, a AS gap_start, b AS gap_end FROM gaps
            QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY b - a DESC, a) = 1)
SELECT l.*, count(*) FILTER (k.call_type IS DISTINCT FROM 'success'
                             AND k.call_time BETWEEN gap_start AND gap_end) AS failed_calls
FROM longest l JOIN known k USING (station_id) GROUP BY ALL
"""

STATION_MOVES_SQL = """
WITH calls AS (SELECT DISTINCT seq, station_id, call_out, call_time FROM station_logs
               WHERE station_id IS NOT NULL AND call_out IS NOT NULL AND call_time IS NOT NULL),
steps AS (SELECT call_out, station_id AS to_station, lag(station_id) OVER (
            PARTITION BY call_out ORDER BY call_time, seq) AS from_station FROM calls)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT call_out) AS callers
FROM steps WHERE from_station <> to_station GROUP BY from_station, to_station
"""

STATION_DURATION_PERCENTILES_SQL = """
WITH calls AS (SELECT DISTINCT seq, station_id, duration FROM station_logs
               WHERE call_type = 'success' AND station_id IS NOT NULL AND duration IS NOT NULL)
SELECT station_id, count(*) AS calls, quantile_disc(duration, 0.5) AS p50,
       quantile_disc(duration, 0.9) AS p90, quantile_disc(duration, 0.99) AS p99
FROM calls GROUP BY station_id
"""

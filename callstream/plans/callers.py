"""What callers do: cloned numbers, redialling, automatic dialers, circles and routes.

All jobs read the typed call records, in which rows that are equal in ``seq`` are
copies and count once.  A hot caller's calls are spread over ranges of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstream.operators.running import Running, running_aggregate
from callstream.operators.stretches import cut_stretches, greatest_rival
from callstream.operators.windows import SIZE_MS, SLIDE_MS, count_per_window, only_success
from callstream.plans.stations import RANGE_MS
from callstream.session import written_down
from callstream.sources.tables import read_table

#: Silence that ends a session, and the longest pause between two attempts of a chain.
SILENCE_MS, REDIAL_MS = 60_000, 300_000


def end_of_call() -> Column:
    """When a call ends, which is its start if it has no length.  An end beyond 64 bits
    counts as the greatest number."""
    length = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0))
    return F.coalesce(F.try_add("call_time", length), F.lit(2**63 - 1))


def much_later(before: Column, pause_ms: int) -> Column:
    """Whether a call starts more than ``pause_ms`` after ``before``."""
    return F.coalesce(F.col("call_time") > F.try_add(before, F.lit(pause_ms)), F.lit(False))


def calls_in_two_places(spark: SparkSession, data_dir: str, range_ms: int = RANGE_MS) -> DataFrame:
    """Successful calls begun while the same number was still in a call at another
    station, each with the latest-ending of those calls: a sign of a cloned SIM card."""
    calls = (only_success(read_table(spark, data_dir, "station_logs"))
             .where("station_id is not null and call_out is not null and call_time is not null "
                    "and duration > 0")
             .select("seq", "call_out", "station_id", "call_time", end_of_call().alias("end"))
             .distinct())
    met = greatest_rival(calls, ["call_out"], ["call_time", "seq"], "station_id", ["end", "seq"],
                         range_ms)
    return met.where("rival.end > call_time").select(
        "seq", "call_out", "station_id", "call_time", F.col("rival.seq").alias("other_seq"),
        F.col("rival.station_id").alias("other_station"), F.col("rival.end").alias("other_end"))


def redial_chains(spark: SparkSession, data_dir: str, range_ms: int = RANGE_MS) -> DataFrame:
    """Chains of attempts to reach the same number after a failed one, which end with a
    success or a pause of over five minutes: how many failed, and whether one succeeded."""
    calls = (read_table(spark, data_dir, "station_logs")
             .where("call_out is not null and call_in is not null and call_time is not null")
             .select("seq", "call_out", "call_in", "call_time",
                     F.col("call_type").eqNullSafe(F.lit("success")).alias("reached")).distinct())
    last = F.struct("call_time", "seq", "reached")  # the greatest is the attempt before
    chains = cut_stretches(calls, ["call_out", "call_in"], ["call_time", "seq"], last,
                           F.col("_before.reached") | much_later(F.col("_before.call_time"), REDIAL_MS),
                           range_ms, out="first")
    return (chains.groupBy("call_out", "call_in", "first")
            .agg(F.max("call_time").alias("last_time"),
                 F.count(F.when(~F.col("reached"), 1)).alias("failures"),
                 F.max("reached").alias("connected"))
            .where("failures > 0")
            .select(F.col("first.seq").alias("first_seq"), "call_out", "call_in",
                    F.col("first.call_time").alias("first_time"), "last_time", "failures",
                    "connected"))


def caller_sessions(spark: SparkSession, data_dir: str, range_ms: int = RANGE_MS) -> DataFrame:
    """Stretches in which a number kept calling without a minute of silence, with its
    calls and the different numbers called."""
    calls = (read_table(spark, data_dir, "station_logs")
             .where("call_out is not null and call_time is not null")
             .select("seq", "call_out", "call_in", "call_time", end_of_call().alias("end")).distinct())
    # all calls of earlier sessions ended before the running one began
    sessions = cut_stretches(calls, ["call_out"], ["call_time", "seq"], F.col("end"),
                             much_later(F.col("_before"), SILENCE_MS), range_ms, out="first")
    # a number called often counts once, and is folded before the rows of a session meet
    per_callee = sessions.groupBy("call_out", "first", "call_in").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("calls"))
    return per_callee.groupBy("call_out", "first").agg(
        F.max("end").alias("session_end"), F.sum("calls").alias("calls"),
        F.count("call_in").alias("callees")).select(
        "call_out", F.col("first.call_time").alias("session_start"), "session_end", "calls", "callees")


def busiest_callers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The numbers that place the most calls in each 10 s window sliding by 5 s; of
    equals the smaller number comes first.  Each task ranks the callers it holds
    before any window's callers meet, and sends on the best only."""
    calls = (read_table(spark, data_dir, "station_logs")
             .where("call_out is not null and call_time is not null")
             .select("seq", "call_out", "call_time").distinct())
    counts = count_per_window(calls, ["call_out"], F.col("call_time"), SIZE_MS, SLIDE_MS)
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("calls"), "call_out"))
    return counts.withColumn("place", place).where(F.col("place") <= places).select(
        "window_start", "window_end", "place", "call_out", "calls")


def calling_circles(spark: SparkSession, data_dir: str, few: int = 1_000_000) -> DataFrame:
    """How many other numbers each number is in contact with, and the greatest k for
    which it belongs to a circle whose members each have k contacts inside.

    Every number starts with its contacts as a guess.  A guess then falls to the
    greatest k for which k contacts have a guess of k or more, until none changes.
    Contacts with equal guesses are counted together first, so the contacts of a hub
    never meet in one task.  In a network of more than ``few`` contacts, once the numbers
    that fell have at most ``few`` together, only those are looked at again that a fall
    can touch.
    """
    calls = only_success(read_table(spark, data_dir, "station_logs")).where("call_out <> call_in")
    pairs = written_down(calls.select(F.least("call_out", "call_in").alias("a"),
                                      F.greatest("call_out", "call_in").alias("b")).distinct(), "pairs")
    # short ids stand for the numbers until the end
    numbers = written_down(pairs.select(F.explode(F.array("a", "b")).alias("number"))
                           .groupBy("number").agg(F.count(F.lit(1)).alias("contacts"))
                           .withColumn("id", F.monotonically_increasing_id()), "numbers")
    links = (pairs.join(numbers.select(F.col("number").alias("a"), F.col("id").alias("one")), "a")
             .join(numbers.select(F.col("number").alias("b"), F.col("id").alias("two")), "b"))
    contacts = written_down(links.select(F.explode(F.array(
        F.struct(F.col("one").alias("id"), F.col("two").alias("other")),
        F.struct(F.col("two").alias("id"), F.col("one").alias("other")))).alias("link"))
        .select("link.*"), "contacts")
    falling = Window.partitionBy("id").orderBy(F.desc("guess"))

    def fall(cores: DataFrame, links: DataFrame = contacts) -> DataFrame:
        counted = (links.join(cores.select(F.col("id").alias("other"), F.col("core").alias("guess")),
                              "other").groupBy("id", "guess").agg(F.count(F.lit(1)).alias("n")))
        return (counted.withColumn("above", F.sum("n").over(falling)).groupBy("id")
                .agg(F.max(F.least("guess", "above")).alias("core")))

    def touched(cores: DataFrame) -> DataFrame:
        """The contacts of numbers with a contact that fell past their own guess."""
        fell = cores.where("core < was").select(F.col("id").alias("other"), F.col("core").alias("low"),
                                                F.col("was").alias("high"))
        near = contacts.join(F.broadcast(fell), "other").select("id", "low", "high")
        met = cores.join(F.broadcast(near), "id").where("low < core and core <= high").select("id")
        return contacts.join(F.broadcast(met), "id", "left_semi")

    cores = numbers.select("id", "contacts", F.col("contacts").alias("core"))
    every = reach = total = cores.agg(F.sum("core")).first()[0]
    before = None
    while every and every <= few and total != before:
        cores = written_down(fall(fall(cores)), "cores")
        before, total = total, cores.agg(F.sum("core")).first()[0]
    while every and every > few and reach:
        lower = F.broadcast(fall(cores, touched(cores))) if reach <= few else fall(cores)
        cores = written_down(
            cores.join(lower.withColumnRenamed("core", "lower"), "id", "left").select(
                "id", "contacts", F.coalesce("lower", "core").alias("core"), F.col("core").alias("was")),
            "cores")
        reach = cores.where("core < was").agg(F.sum("contacts")).first()[0]
    return numbers.join(cores.select("id", "core"), "id").select("number", "contacts", "core")


def common_routes(spark: SparkSession, data_dir: str, range_ms: int = RANGE_MS,
                  share: int = 1000) -> DataFrame:
    """Routes over three or more stations that at least two callers, and one in
    ``share``, took in the same order, direct repeats of a station left out.

    Routes grow by one station at a time.  A longer one can only be common if both
    its parts without the last and without the first station are, so only those places
    in the callers' lists are looked at again.
    """
    at = F.struct("call_time", "seq", "station_id")
    calls = (read_table(spark, data_dir, "station_logs")
             .where("station_id is not null and call_out is not null and call_time is not null")
             .select("seq", "call_out", "call_time", "station_id").distinct().withColumn("at", at))
    order = ["call_time", "seq"]
    moved = running_aggregate(calls, ["call_out"], order, [Running("before", "max", "at")],
                              inclusive=False, bucket_width=range_ms).where(
        "before is null or before.station_id <> station_id")
    stops = written_down(running_aggregate(
        moved.select("call_out", "station_id", *order), ["call_out"], order,
        [Running("place", "count")], bucket_width=range_ms).select(
        "call_out", "place", F.array("station_id").alias("stations")), "stops")
    callers = stops.select("call_out").distinct().count()

    def longer(routes: DataFrame) -> DataFrame:
        """Each route with the last station of the one that starts a stop later."""
        after = routes.select("call_out", (F.col("place") - 1).alias("place"),
                              F.slice("stations", -1, 1).alias("last"))
        return routes.join(after, ["call_out", "place"]).select(
            "call_out", "place", F.concat("stations", "last").alias("stations"))

    found, routes = None, longer(longer(stops))
    while True:
        routes = written_down(routes, "routes")
        common = written_down(
            routes.select("stations", "call_out").distinct().groupBy("stations")
            .agg(F.count(F.lit(1)).alias("callers"))
            .where((F.col("callers") >= 2) & (F.col("callers") * share >= callers)), "common")
        found = common if found is None else found.union(common)
        if common.isEmpty():
            return found
        routes = longer(routes.join(common.select("stations"), "stations", "left_semi"))


# --- the same results stated in SQL ------------------------------------------

CALLS_IN_TWO_PLACES_SQL = """
WITH calls AS (SELECT DISTINCT seq, call_out, station_id, call_time, call_time + duration AS call_end
               FROM station_logs
               WHERE call_type = 'success' AND station_id IS NOT NULL AND call_out IS NOT NULL
                 AND call_time IS NOT NULL AND duration > 0)
SELECT b.seq, b.call_out, b.station_id, b.call_time, a.seq AS other_seq,
       a.station_id AS other_station, a.call_end AS other_end
FROM calls b JOIN calls a ON a.call_out = b.call_out AND a.station_id <> b.station_id
  AND (a.call_time, a.seq) < (b.call_time, b.seq) AND a.call_end > b.call_time
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY a.call_end DESC, a.seq DESC) = 1
"""

REDIAL_CHAINS_SQL = """
WITH calls AS (SELECT DISTINCT seq, call_out, call_in, call_time,
                      coalesce(call_type = 'success', false) AS reached
               FROM station_logs
               WHERE call_out IS NOT NULL AND call_in IS NOT NULL AND call_time IS NOT NULL),
marked AS (SELECT *, coalesce(lag(reached) OVER w OR call_time - lag(call_time) OVER w > 300000,
                              true) AS begins
           FROM calls WINDOW w AS (PARTITION BY call_out, call_in ORDER BY call_time, seq)),
chains AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY call_out, call_in
                                                    ORDER BY call_time, seq) AS chain FROM marked)
SELECT arg_min(seq, (call_time, seq)) AS first_seq, call_out, call_in, min(call_time) AS first_time,
       max(call_time) AS last_time, count(*) FILTER (NOT reached) AS failures,
       bool_or(reached) AS connected
FROM chains GROUP BY call_out, call_in, chain HAVING failures > 0
"""

CALLER_SESSIONS_SQL = """
WITH calls AS (SELECT DISTINCT seq, call_out, call_in, call_time,
                      call_time + greatest(coalesce(duration, 0), 0) AS call_end
               FROM station_logs WHERE call_out IS NOT NULL AND call_time IS NOT NULL),
marked AS (SELECT *, coalesce(call_time > 60000 + max(call_end) OVER (
             PARTITION BY call_out ORDER BY call_time, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM calls),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY call_out
                                                      ORDER BY call_time, seq) AS n FROM marked)
SELECT call_out, min(call_time) AS session_start, max(call_end) AS session_end, count(*) AS calls,
       count(DISTINCT call_in) AS callees
FROM numbered GROUP BY call_out, n
"""

BUSIEST_CALLERS_SQL = """
WITH calls AS (SELECT DISTINCT seq, call_out, call_time FROM station_logs
               WHERE call_out IS NOT NULL AND call_time IS NOT NULL),
counts AS (SELECT (call_time - (call_time % 5000 + 5000) % 5000) - k * 5000 AS window_start,
                  call_out, count(*) AS calls
           FROM calls, (VALUES (0), (1)) o(k) GROUP BY ALL)
SELECT window_start, window_start + 10000 AS window_end, CAST(row_number() OVER (
         PARTITION BY window_start ORDER BY calls DESC, call_out) AS INTEGER) AS place,
       call_out, calls
FROM counts QUALIFY place <= 10
"""

"""Ingest jobs: raw text feeds to typed call records, with quarantine.

Each job reads the feed with a fixed schema, parses every line with the named
layout and flags the lines that do not parse.  Writers put good lines in a typed
table and bad lines, with their arrival number and text, in a quarantine folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.plans import sqlparts
from callstream.sources import lines
from callstream.sources.tables import read_table


def ingest_calls_full(spark: SparkSession, data_dir: str, mode: str = "lenient") -> DataFrame:
    """Every line of the full-layout feed with ``ok`` and its typed fields."""
    feed = read_table(spark, data_dir, "station_lines")
    out = lines.parse_lines(feed, "full", mode=mode)
    return out.select("seq", "ok", "station_id", "call_index", "call_out", "call_in",
                      "call_time", "call_type", "duration")


def ingest_calls_short(spark: SparkSession, data_dir: str, mode: str = "lenient") -> DataFrame:
    """Every line of the short-layout feed (no station, no duration), flagged."""
    feed = read_table(spark, data_dir, "short_lines")
    return lines.parse_lines(feed, "short", mode=mode)


def ingest_station_first_lines(spark: SparkSession, data_dir: str,
                               mode: str = "lenient") -> DataFrame:
    """Every line of the station-first feed with ``ok`` and its typed fields."""
    feed = read_table(spark, data_dir, "station_first_lines")
    return lines.parse_lines(feed, "station_first", mode=mode)


def validate_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-layout lines that do not parse, with ``fields`` or ``number``."""
    feed = read_table(spark, data_dir, "station_lines")
    return lines.bad_lines(feed, "full")


def csv_positional_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call file as a table with positional names ``f1``..``f7``.

    Good lines are those of the full layout whose station field is also a
    32-bit number; ``f5`` keeps the time as written.  ``df.schema`` reports the
    table schema.
    """
    feed = read_table(spark, data_dir, "station_lines")
    return lines.good_lines(feed, "positional", keep=())


def write_ingested(parsed_with_text: DataFrame, table_dir: str, quarantine_dir: str,
                   mode: str = "errorifexists") -> None:
    """Write good lines as a typed Parquet table and bad lines to quarantine.

    ``parsed_with_text`` holds ``seq``, ``value``, ``ok`` and the typed fields.
    The parsed rows are persisted for the two writes, so the feed is read and
    parsed once; a lost block is recomputed from the feed.
    """
    typed = [c for c in parsed_with_text.columns if c not in ("value", "ok")]
    rows = parsed_with_text.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.where(F.col("ok")).select(*typed).write.mode(mode).parquet(table_dir)
        rows.where(~F.col("ok")).select("seq", "value").write.mode(mode).parquet(quarantine_dir)
    finally:
        rows.unpersist()


def run_ingest(spark: SparkSession, feed_path: str, table_dir: str, quarantine_dir: str,
               layout: str = "full", mode: str = "lenient") -> None:
    """Batch ingest of a stored feed (``seq``, ``value``) in ``layout``."""
    feed = spark.read.parquet(feed_path)
    parsed = lines.parse_lines(feed, layout, mode=mode, keep=("seq", "value"))
    write_ingested(parsed, table_dir, quarantine_dir)


INGEST_CALLS_FULL_SQL = f"""
SELECT seq, ok, station_id, call_index, call_out, call_in, call_time, call_type, duration
FROM ({sqlparts.parsed_lines('station_lines', 'full')})
"""

INGEST_STATION_FIRST_LINES_SQL = (
    "SELECT seq, ok, station_id, call_index, call_out, call_in, call_time, call_type, duration "
    f"FROM ({sqlparts.parsed_lines('station_first_lines', 'station_first')})")

INGEST_CALLS_SHORT_SQL = f"""
SELECT seq, ok, call_index, call_out, call_in, call_time, call_type
FROM ({sqlparts.parsed_lines('short_lines', 'short')})
"""

VALIDATE_STATION_LINES_SQL = f"""
SELECT seq, value, CASE WHEN nf < 7 THEN 'fields' ELSE 'number' END AS reason
FROM ({sqlparts.parsed_lines('station_lines', 'full')}) WHERE NOT ok
"""

CSV_POSITIONAL_TABLE_SQL = f"""
SELECT f1, f2, f3, f4, f5, f6, f7
FROM ({sqlparts.parsed_lines('station_lines', 'positional')}) WHERE ok
"""

"""Jobs over the typed call records: filter, project, deduplicate, group."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.functions.user import map_filter_key
from callstream.sources.tables import read_table

#: Columns of the relational call table, the callee before the caller.
JDBC_COLUMNS = ["call_index", "call_in", "call_out", "call_time", "call_type"]


def filter_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose outcome is exactly ``success``; copies kept."""
    logs = read_table(spark, data_dir, "station_logs")
    return logs.where(F.col("call_type") == F.lit("success"))


def udf_map_filter(spark: SparkSession, data_dir: str, map_fn=None, predicate=None,
                   key_fn=None) -> DataFrame:
    """User map, predicate and key over the records; the defaults keep the
    successful calls and key them by station."""
    return map_filter_key(read_table(spark, data_dir, "station_logs"),
                          map_fn=map_fn, predicate=predicate, key_fn=key_fn)


def dedupe_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``seq``.  A redelivered record repeats its ``seq`` and all its
    values, so removing repeated whole rows leaves one row per ``seq``; as a
    hash aggregate on the row it is partial on each map task, so even a record
    redelivered a great many times sends one row per task into the shuffle."""
    return read_table(spark, data_dir, "station_logs").distinct()


def project_key_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as the pair (outcome, 1), the input of the counting jobs."""
    logs = read_table(spark, data_dir, "station_logs")
    return logs.select("call_type", F.lit(1).cast("int").alias("one"))


def calls_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per station id as written; a null id is a group of its own."""
    logs = read_table(spark, data_dir, "station_logs")
    return logs.groupBy("station_id").agg(F.count(F.lit(1)).alias("calls"))


def jdbc_rows(records: DataFrame) -> DataFrame:
    """The five columns of the relational call table."""
    return records.select(*JDBC_COLUMNS)


def station_logs_to_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                         table: str = "station_log", properties: dict | None = None,
                         run_id: str | None = None) -> DataFrame:
    """The rows the relational call table holds after appending every record.

    With a ``url`` the records are appended to ``table`` over JDBC and the table
    is read back; without one the rows that would be appended are returned.  Each
    call is a run of its own and adds the records again; to retry a run that
    failed, pass its ``run_id``, and what it had added is not added twice.
    """
    rows = jdbc_rows(read_table(spark, data_dir, "station_logs"))
    if url is None:
        return rows
    from callstream.sinks.jdbc import append_once, read_table as read_jdbc
    append_once(rows, url, table, run_id or uuid.uuid4().hex, 0, properties)
    return read_jdbc(spark, url, table, properties).select(*JDBC_COLUMNS)


FILTER_SUCCESS_SQL = "SELECT * FROM station_logs WHERE call_type = 'success'"

UDF_MAP_FILTER_SQL = ("SELECT *, station_id AS key FROM station_logs "
                      "WHERE call_type = 'success'")

DEDUPE_CALLS_SQL = "SELECT * FROM station_logs QUALIFY row_number() OVER (PARTITION BY seq) = 1"

PROJECT_KEY_ONE_SQL = "SELECT call_type, CAST(1 AS INTEGER) AS one FROM station_logs"

CALLS_PER_STATION_SQL = "SELECT station_id, count(*) AS calls FROM station_logs GROUP BY station_id"

STATION_LOGS_TO_JDBC_SQL = ("SELECT call_index, call_in, call_out, call_time, call_type "
                            "FROM station_logs")

"""Append rows to a relational table over JDBC, exactly once per batch.

Spark's JDBC writer appends from many tasks over many connections, so a retried
batch would append its rows again.  ``append_once`` therefore:

1. writes the batch to a staging table of its own (named after the batch and
   this attempt), in parallel from the tasks;
2. in one transaction on the Spark driver, copies the staging rows into the
   target and records the run and the batch id in a ledger table - unless the
   ledger already holds both, in which case nothing is copied;
3. drops the staging table it made.

A run is one stream, known by its checkpoint, or one batch job.  Each has batches
of its own: repeating a batch adds nothing, another run adds its rows.

Connection details (URL, user, password, driver) are parameters; the driver jar
of the database must be on the classpath.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from callstream.sinks.folders import stream_id


def _props(properties: dict | None) -> dict:
    return {k: str(v) for k, v in (properties or {}).items()}


def stage_table(table: str, batch_id: int, attempt: str = "") -> str:
    return f"{table}_stage_{int(batch_id)}{'_' + attempt if attempt else ''}"


def ledger_table(table: str) -> str:
    return f"{table}_batches"


def ledger_statement(table: str) -> str:
    return (f"CREATE TABLE {ledger_table(table)} (run_id VARCHAR(64) NOT NULL, "
            "batch_id BIGINT NOT NULL, PRIMARY KEY (run_id, batch_id))")


def seen_statement(table: str, run_id: str, batch_id: int) -> str:
    return (f"SELECT COUNT(*) FROM {ledger_table(table)} "
            f"WHERE run_id = '{plain(run_id)}' AND batch_id = {int(batch_id)}")


def plain(run_id: str) -> str:
    """A run id that is safe inside a statement."""
    if not re.fullmatch(r"[\w-]{1,64}", run_id):
        raise ValueError("a run id is up to 64 letters, digits, '_' and '-'")
    return run_id


def copy_statements(table: str, columns: list[str], run_id: str, batch_id: int,
                    attempt: str = "") -> list[str]:
    """The statements of step 2, in order (the ledger is checked before them)."""
    cols = ", ".join(columns)
    stage = stage_table(table, batch_id, attempt)
    return [f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}",
            f"INSERT INTO {ledger_table(table)} (run_id, batch_id) "
            f"VALUES ('{plain(run_id)}', {int(batch_id)})"]


def _run_on_driver(spark: SparkSession, url: str, properties: dict, table: str,
                   columns: list[str], run_id: str, batch_id: int, attempt: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(ledger_statement(table))
        except Exception:
            conn.rollback()  # the ledger exists already
        rs = stmt.executeQuery(seen_statement(table, run_id, batch_id))
        rs.next()
        if rs.getLong(1) == 0:
            for sql in copy_statements(table, columns, run_id, batch_id, attempt):
                stmt.executeUpdate(sql)
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {stage_table(table, batch_id, attempt)}")
        conn.commit()
    finally:
        conn.close()


def append_once(df: DataFrame, url: str, table: str, run_id: str, batch_id: int,
                properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` so that repeating the call with the same
    ``run_id`` and ``batch_id`` adds nothing.  The target table must exist."""
    props = _props(properties)
    attempt = uuid.uuid4().hex[:8]
    (df.write.mode("errorifexists").option("batchsize", str(batch_size))
     .jdbc(url, stage_table(table, batch_id, attempt), properties=props))
    _run_on_driver(df.sparkSession, url, props, table, df.columns, run_id, batch_id, attempt)


def batch_appender(url: str, table: str, properties: dict | None = None):
    """A ``foreachBatch`` callback appending each micro-batch exactly once."""
    def write(df: DataFrame, batch_id: int) -> None:
        append_once(df, url, table, stream_id(df.sparkSession), batch_id, properties)
    return write


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None
               ) -> DataFrame:
    """Read a table back over JDBC."""
    return spark.read.jdbc(url, table, properties=_props(properties))

"""User-supplied per-row, per-group and per-window functions.

Users write their logic as functions of :class:`~pyspark.sql.Column` values, so
it runs in the JVM, inside code generation, with filters pushed to the scan:

* ``map_filter_key`` - a map ``row -> struct``, a predicate ``row -> boolean``
  and a key ``row -> value``, each given the row as a struct column;
* ``flat_map`` - ``row -> array<struct>``, one output row per element;
* ``reduce_groups`` - a pairwise reduce ``(earlier, later) -> winner`` applied
  in arrival order, as a tree so that no task ever holds a whole group;
* ``accumulate`` - an accumulator (zero, add, merge, result), folded per chunk
  and merged up the same tree, so the result does not depend on the split.

Logic that only Python can express goes through the Arrow-batched pandas forms
(``map_filter_key_pandas``, ``flat_map_pandas``) and Arrow batches
(``process_windows``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstream.operators.running import floor_div

RowFn = Callable[[Column], Column]

#: Default number of entries a tree level folds together.
FANOUT = 4096


def _row(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def map_filter_key(df: DataFrame, map_fn: RowFn | None = None, predicate: RowFn | None = None,
                   key_fn: RowFn | None = None, key_col: str = "key") -> DataFrame:
    """Map every row, keep those the predicate accepts and add the key.

    Defaults: identity map, ``call_type == 'success'`` exactly, key
    ``station_id``.  Field access on the row struct is folded away by the
    optimizer, so the default predicate still reaches the Parquet scan.
    """
    if map_fn is not None:
        df = df.select(map_fn(_row(df)).alias("_mapped")).select("_mapped.*")
    predicate = predicate or (lambda r: r["call_type"] == F.lit("success"))
    key_fn = key_fn or (lambda r: r["station_id"])
    row = _row(df)
    return df.where(predicate(row)).withColumn(key_col, key_fn(row))


def map_filter_key_pandas(df: DataFrame, schema: T.StructType | str,
                          map_fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                          predicate: Callable[[pd.DataFrame], pd.Series] | None = None,
                          key_fn: Callable[[pd.DataFrame], pd.Series] | None = None,
                          key_col: str = "key") -> DataFrame:
    """The same with vectorised pandas functions over Arrow batches.

    ``schema`` is the output schema, the key column included.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if map_fn is not None:
                pdf = map_fn(pdf)
            if predicate is not None:
                pdf = pdf[predicate(pdf).fillna(False).astype(bool)]
            pdf = pdf.assign(**{key_col: key_fn(pdf) if key_fn is not None else None})
            yield pdf

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: RowFn, keep: tuple[str, ...] = ()) -> DataFrame:
    """One output row per element of ``fn(row)``, an array of structs, after
    the ``keep`` columns; a row giving an empty array gives no rows."""
    return df.select(*keep, F.inline(fn(_row(df))))


def flat_map_pandas(df: DataFrame, fn: Callable[[dict], Any], schema: T.StructType | str
                    ) -> DataFrame:
    """One output row per item ``fn(row)`` yields (dicts or tuples), for logic
    that columns cannot express; rows travel in Arrow batches."""
    out_schema = schema if isinstance(schema, T.StructType) else \
        df.sparkSession.createDataFrame([], schema).schema
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [item for rec in pdf.to_dict("records") for item in fn(rec)]
            yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(run, out_schema)


def order_span(df: DataFrame, order: str) -> int:
    """Greatest minus least ``order`` value; cheapest on a stored table, where only
    that column is read."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    return 0 if lo is None else int(hi) - int(lo)


def _chunk(order: Column, width: int) -> Column:
    return floor_div(order, width)


def _tree(df: DataFrame, keys: list[str], order: str, value: Column,
          first: Callable[[Column], Column], merge: Callable[[Column], Column],
          fanout: int, span: int | None) -> DataFrame:
    """Fold groups level by level.  Level ``l`` groups by ``order div fanout**l``
    so each collected list holds at most ``fanout`` arrival numbers; the last
    level groups by the keys alone once one chunk covers the whole span."""
    span = order_span(df, order) if span is None else span
    cur = df.select(*keys, F.col(order).alias("_o"), value.alias("_v"))
    level, fold = 1, first
    while True:
        width = fanout ** level
        last = width > span
        groups = [*keys] if last else [*keys, _chunk(F.col("_o"), width).alias("_c")]
        cur = (cur.groupBy(*groups)
               .agg(F.min("_o").alias("_o"),
                    F.sort_array(F.collect_list(F.struct("_o", "_v"))).alias("_a")))
        cur = cur.select(*keys, "_o", fold(F.col("_a.`_v`")).alias("_v"))
        if last:
            return cur.select(*keys, "_v")
        level, fold = level + 1, merge


def reduce_groups(df: DataFrame, keys: list[str], fields: list[str],
                  reduce_fn: Callable[[Column, Column], Column], order: str = "seq",
                  fanout: int = FANOUT, span: int | None = None) -> DataFrame:
    """Fold each group's rows two at a time in ``order``: ``reduce_fn(a, b)``
    gets the running result ``a`` and the next row ``b`` (structs of
    ``fields``) and returns a struct of the same fields.

    The reduce must be associative, as an incremental window reduce assumes:
    rows are folded per chunk of arrival numbers and the partial results are
    folded again in arrival order.  Returns the keys and the ``fields`` of each
    group's result.  ``span`` (greatest minus least ``order`` value) sets the
    number of tree levels; when not given it is found with one min/max pass.
    """
    def fold(arr: Column) -> Column:
        return F.aggregate(F.slice(arr, 2, F.greatest(F.size(arr), F.lit(1))),
                           F.element_at(arr, 1), lambda acc, x: reduce_fn(acc, x))

    value = F.struct(*[F.col(c) for c in fields])
    out = _tree(df, keys, order, value, fold, fold, fanout, span)
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in fields])


@dataclass(frozen=True)
class Accumulator:
    """A user aggregate: ``zero`` accumulator, ``add(acc, row)``,
    ``merge(acc, acc)`` and ``result(acc)``, all column functions.  ``result``
    returns a struct whose fields become output columns."""

    zero: Column
    add: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    result: Callable[[Column], Column]

    @staticmethod
    def count(name: str = "count") -> "Accumulator":
        """Counts rows."""
        return Accumulator(zero=F.lit(0).cast("long"),
                           add=lambda acc, row: acc + F.lit(1),
                           merge=lambda a, b: a + b,
                           result=lambda acc: F.struct(acc.alias(name)))


def accumulate(df: DataFrame, keys: list[str], acc: Accumulator, order: str = "seq",
               fanout: int = FANOUT, span: int | None = None, finish: bool = True,
               fields: list[str] | None = None) -> DataFrame:
    """Apply an accumulator per group.  It sees the ``fields`` of a row, by default all
    columns but the keys; name only those it reads, since they are shuffled.  Rows are added into one accumulator
    per chunk of arrival numbers and the chunk accumulators merged up a tree,
    so no task collects more than ``fanout`` arrival numbers of a group.

    With ``finish`` the result's fields are returned; otherwise the raw
    accumulator, as column ``_acc``, for further merging.  ``span`` is as in
    :func:`reduce_groups`."""
    fields = [c for c in df.columns if c not in keys] if fields is None else fields
    row = F.struct(*[F.col(c) for c in fields]) if fields else F.lit(True)
    first = lambda arr: F.aggregate(arr, acc.zero, acc.add)
    merge = lambda arr: F.aggregate(arr, acc.zero, acc.merge)
    out = _tree(df, keys, order, row, first, merge, fanout, span)
    if not finish:
        return out.select(*keys, F.col("_v").alias("_acc"))
    return out.select(*keys, acc.result(F.col("_v")).alias("_r")).select(*keys, "_r.*")


def merge_accumulators(accs: DataFrame, keys: list[str], acc: Accumulator) -> DataFrame:
    """Merge the ``_acc`` accumulators of each group and return the result's
    fields.  For a few accumulators per group, such as the panes of a window."""
    merged = accs.groupBy(*keys).agg(
        F.aggregate(F.collect_list("_acc"), acc.zero, acc.merge).alias("_v"))
    return merged.select(*keys, acc.result(F.col("_v")).alias("_r")).select(*keys, "_r.*")


ProcessFn = Callable[[tuple, Iterator[Any]], Iterator[Any]]

#: Output of the default window process: the key, the bounds and the count.
COUNT_SCHEMA = "call_type string, window_start bigint, window_end bigint, calls bigint"


def count_rows(names: tuple[str, ...] = ("call_type", "window_start", "window_end", "calls")
               ) -> ProcessFn:
    """The default window process: one row with the key, the bounds and the row
    count, under ``names``.  Built as a closure so that it travels to the
    Python workers by value."""
    out_names = list(names)

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sum(b.num_rows for b in batches)
        yield pa.RecordBatch.from_pylist([dict(zip(out_names, [*key, n]))])

    return count


def process_windows(rows: DataFrame, keys: list[str], fn: ProcessFn | None = None,
                    schema: T.StructType | str | None = None, batch_format: str = "arrow"
                    ) -> DataFrame:
    """Run ``fn(key, batches)`` once per key and window.  ``batches`` streams the
    window's rows - as Arrow record batches, or pandas DataFrames with
    ``batch_format="pandas"`` - so a large window is never held whole; ``fn``
    yields any number of output batches of ``schema``.  Arrow batches skip the
    per-group pandas conversion, which dominates when windows are small."""
    fn = fn or count_rows()
    schema = schema or COUNT_SCHEMA
    grouped = rows.groupBy(*keys)
    if batch_format == "pandas":
        def run_pandas(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield from fn(tuple(k.item() if hasattr(k, "item") else k for k in key), batches)

        return grouped.applyInPandas(run_pandas, schema)

    def run_arrow(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in fn(tuple(k.as_py() for k in key), batches):
            yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pandas(
                out, preserve_index=False)

    return grouped.applyInArrow(run_arrow, schema)

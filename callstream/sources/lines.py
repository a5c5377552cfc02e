"""Parse comma-separated call lines into typed records.

A line is split at every comma; empty fields at the end are dropped, so a
trailing comma leaves one field fewer, while leading and inner empty fields are
kept as empty strings.  Fields past the layout's width are ignored.  A number
field is an optional sign and one or more decimal digits of any script (so
full-width digits count) and must fit its type; nothing else is accepted - no
spaces, no ``.0``, no carriage return.

Everything here is a column expression, so parsing runs inside whole-stage code
generation on the executors and works the same on batch and streaming input.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, built by rule."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


NON_ASCII_DIGITS, ASCII_EQUIVALENTS = _decimal_digit_table()

_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "str": T.StringType()}


@dataclass(frozen=True)
class Field:
    """One field of a layout: output name, output type, and the number check
    the text must pass (``None``, ``"int"`` or ``"long"``)."""

    name: str
    type: str = "str"
    check: str | None = None


def _f(name: str, type_: str = "str", check: str | None = None) -> Field:
    return Field(name, type_, check if check else (type_ if type_ != "str" else None))


#: The named layouts of a call line, fields in order.
LAYOUTS: dict[str, tuple[Field, ...]] = {
    # counter, caller, callee, station, time, outcome, duration
    "full": (_f("call_index", "int"), _f("call_out"), _f("call_in"), _f("station_id"),
             _f("call_time", "long"), _f("call_type"), _f("duration", "long")),
    # counter, caller, callee, time, outcome (no station, no duration)
    "short": (_f("call_index", "int"), _f("call_out"), _f("call_in"),
              _f("call_time", "long"), _f("call_type")),
    # station, counter, caller, callee, time, outcome, duration
    "station_first": (_f("station_id"), _f("call_index", "int"), _f("call_out"), _f("call_in"),
                      _f("call_time", "long"), _f("call_type"), _f("duration", "long")),
    # The full layout under the SQL job's declared names: ``sid`` is the caller,
    # ``times`` the station (a 32-bit number) and ``call_out`` the time as text.
    "sql": (_f("no", "int"), _f("sid"), _f("call_in"), _f("times", "int"),
            _f("call_out", "str", "long"), _f("flag"), _f("duration", "long")),
    # The same file with positional names f1..f7.
    "positional": (_f("f1", "int"), _f("f2"), _f("f3"), _f("f4", "int"),
                   _f("f5", "str", "long"), _f("f6"), _f("f7", "long")),
}


def layout_schema(layout: str) -> T.StructType:
    """The typed schema a layout parses into."""
    return T.StructType([T.StructField(f.name, _TYPES[f.type]) for f in LAYOUTS[layout]])


def ascii_digits(text: Column) -> Column:
    """Map every decimal digit of any script to its ASCII digit."""
    return F.translate(text, NON_ASCII_DIGITS, ASCII_EQUIVALENTS)


#: A number written in ASCII digits, and one written in decimal digits of any script.
ASCII_NUMBER = r"\A[+-]?[0-9]+\z"
ANY_SCRIPT_NUMBER = r"\A[+-]?\p{Nd}+\z"


def parse_number(text: Column, kind: str) -> Column:
    """The number a field holds, or null when it is not a number of ``kind``.

    The common ASCII form is checked and cast directly; only a field in other
    digits goes through the digit translation.
    """
    t = _TYPES[kind]
    return (F.when(text.rlike(ASCII_NUMBER), text.try_cast(t))
            .when(text.rlike(ANY_SCRIPT_NUMBER), ascii_digits(text).try_cast(t)))


def has_fields(parts: Column, n: int) -> Column:
    """Whether at least ``n`` fields remain once trailing empty fields are
    dropped, i.e. some field at position ``n`` or later is not empty."""
    later = F.exists(F.slice(parts, n, F.size(parts)), lambda x: x != F.lit(""))
    return (F.size(parts) >= F.lit(n)) & (
        (F.try_element_at(parts, F.lit(n)) != F.lit("")) | later)


@dataclass(frozen=True)
class Parsed:
    """Column expressions for a parsed line."""

    ok: Column
    reason: Column
    fields: list[Column]


def parse_columns(value: Column, layout: str, guard: bool = True) -> Parsed:
    """Column expressions that parse ``value`` in ``layout``.

    With ``guard`` the fields are null on a bad line; without it the caller
    has already kept only good lines and the fields are taken as they are.
    """
    spec = LAYOUTS[layout]
    parts = F.split(value, ",", -1)
    texts = [F.try_element_at(parts, F.lit(i + 1)) for i in range(len(spec))]
    numbers = {i: parse_number(texts[i], f.check) for i, f in enumerate(spec) if f.check}
    enough = has_fields(parts, len(spec))
    numbers_ok = F.lit(True)
    for n in numbers.values():
        numbers_ok = numbers_ok & n.isNotNull()
    ok = F.coalesce(enough & numbers_ok, F.lit(False))
    reason = F.when(~F.coalesce(enough, F.lit(False)), F.lit("fields")) \
        .when(~ok, F.lit("number"))
    fields = []
    for i, f in enumerate(spec):
        raw = numbers[i] if (f.check and f.type != "str") else texts[i]
        typed = raw.cast(_TYPES[f.type])
        fields.append((F.when(ok, typed) if guard else typed).alias(f.name))
    return Parsed(ok, reason, fields)


def parse_lines(df: DataFrame, layout: str = "full", mode: str = "lenient",
                value_col: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse a DataFrame of text lines into typed call records.

    Returns ``keep`` columns, ``ok`` and the layout's fields.  A bad line has
    ``ok`` false and null fields in lenient mode; in strict mode the first bad
    line met fails the job with an error naming the line.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"mode must be 'lenient' or 'strict', not {mode!r}")
    p = parse_columns(F.col(value_col), layout)
    ok = p.ok
    if mode == "strict":
        where = F.format_string("%s", F.col(keep[0])) if keep else F.lit("?")
        ok = F.when(p.ok, F.lit(True)).otherwise(F.raise_error(F.format_string(
            "bad %s line (%s): %s", F.lit(layout), where, F.col(value_col))))
    out = df.select(*keep, ok.alias("ok"), *p.fields)
    if mode == "strict":
        out = out.where(F.col("ok"))
    return out


def bad_lines(df: DataFrame, layout: str = "full", value_col: str = "value",
              keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The lines that do not parse, unchanged, with a coarse ``reason``:
    ``fields`` when too few fields remain, else ``number``."""
    p = parse_columns(F.col(value_col), layout)
    return df.where(~p.ok).select(*keep, F.col(value_col), p.reason.alias("reason"))


def good_lines(df: DataFrame, layout: str = "full", value_col: str = "value",
               keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Only the lines that parse, as typed records (without the ``ok`` flag)."""
    p = parse_columns(F.col(value_col), layout, guard=False)
    return df.where(p.ok).select(*keep, *p.fields)

"""Plain-SQL statements of the line rules, used to state what a job returns.

The jobs themselves run on Spark; these fragments express the same rules in
portable SQL (DuckDB dialect) so that tests can compare a job's rows with an
independent formulation over the same tables.
"""

from __future__ import annotations

from callstream.sources.lines import ASCII_EQUIVALENTS, LAYOUTS, NON_ASCII_DIGITS

_SQL_TYPES = {"int": "INTEGER", "long": "BIGINT", "str": "VARCHAR"}


def _number(expr: str, kind: str) -> str:
    digits = f"translate({expr}, '{NON_ASCII_DIGITS}', '{ASCII_EQUIVALENTS}')"
    t = _SQL_TYPES[kind]
    return (f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {t}) "
            f"WHEN regexp_full_match({expr}, '[+-]?\\p{{Nd}}+') "
            f"THEN TRY_CAST({digits} AS {t}) END")


def parsed_lines(table: str, layout: str, keep: str = "seq") -> str:
    """A SELECT giving ``keep``, ``value``, ``nf`` (fields left after dropping
    trailing empty ones), ``ok`` and the layout's typed fields."""
    spec = LAYOUTS[layout]
    cols, checks = [], []
    for i, f in enumerate(spec, start=1):
        text = f"f[{i}]"
        if f.check:
            checks.append(f"({_number(text, f.check)}) IS NOT NULL")
        if f.check and f.type != "str":
            cols.append(f"({_number(text, f.type)}) AS {f.name}")
        else:
            cols.append(f"{text} AS {f.name}")
    ok = f"(nf >= {len(spec)} AND " + " AND ".join(checks) + ")"
    names = ", ".join(f"CASE WHEN ok THEN {f.name} END AS {f.name}" for f in spec)
    inner = (f"SELECT {keep}, value, nf, coalesce({ok}, false) AS ok, {', '.join(cols)} "
             f"FROM (SELECT *, string_split(value, ',') AS f, "
             f"len(string_split(regexp_replace(value, ',+$', ''), ',')) AS nf FROM {table})")
    return f"SELECT {keep}, value, nf, ok, {names} FROM ({inner})"


def good_lines(table: str, layout: str, keep: str = "seq") -> str:
    names = ", ".join(f.name for f in LAYOUTS[layout])
    return f"SELECT {keep}, {names} FROM ({parsed_lines(table, layout, keep)}) WHERE ok"


def words(table: str = "word_lines") -> str:
    """One row per word occurrence: seq, pos (from 0), word; lines are split at
    single spaces and trailing empty words dropped, except that an empty line
    is one empty word."""
    return (f"SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, word FROM ("
            f"SELECT seq, unnest(w) AS word, generate_subscripts(w, 1) AS pos FROM ("
            f"SELECT seq, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim(value, ' '), ' ') END AS w FROM {table}))")

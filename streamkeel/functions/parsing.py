"""Parsing comma-separated sensor lines ``id,ts,temperature`` into typed columns.

Four rule sets are used by the jobs:

* ``plain``: split on commas dropping trailing empty fields (``String.split``),
  at least three fields, id taken unchanged, ts an integer with no blanks,
  temperature blank-trimmed; later fields ignored.
* ``trimmed``: as plain, but all of the first three fields lose leading and
  trailing characters at or below U+0020.
* ``csv``: a headerless CSV row of exactly three fields with nothing around the
  numbers; an empty id is null.
* ``upsert``: as plain, but the id may hold at most 20 characters, the
  temperature must be finite, and ts is not read.
* ``id_ts``: at least two fields; only id and ts are read.

A parse yields a struct ``(ok, id, ts, temperature)``; for a bad line ``ok`` is
false and the three values are null, so a job can route bad lines to a
quarantine table without a second pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import COMMA

# Textual forms accepted as numbers.  An integer: optional sign, then digits.
INTEGER_RE = r"[+-]?[0-9]+"
# A finite decimal or exponent number such as 25.8, .5, 7., 2.580E1.
FINITE_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Any double: a finite number, NaN, or a signed Infinity.
DOUBLE_RE = r"(?:" + FINITE_RE + r"|[+-]?Infinity|NaN)"

# Characters at or below U+0020 (controls, tab, CR, space), stripped around fields.
BLANKS = "".join(chr(c) for c in range(0x21))

MODES = ("plain", "trimmed", "csv", "upsert", "id_ts")


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020; a no-break space stays."""
    return F.btrim(c, F.lit(BLANKS))


def _full(c: Column, pattern: str) -> Column:
    return F.coalesce(c.rlike(f"^(?:{pattern})\\z"), F.lit(False))


def _as_long(c: Column) -> Column:
    return F.when(_full(c, INTEGER_RE), c.try_cast("bigint"))


def _as_double(c: Column, pattern: str = DOUBLE_RE) -> Column:
    return F.when(_full(c, pattern), c.try_cast("double"))


def _result(ok: Column, id_: Column, ts: Column, temperature: Column) -> Column:
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, id_).alias("id"),
        F.when(ok, ts).cast("bigint").alias("ts"),
        F.when(ok, temperature).cast("double").alias("temperature"),
    )


def _first_fields(line: Column) -> Column:
    """The line split on commas into at most four parts: the first three fields and the rest.

    A reading needs only fields 1 to 3.  Dropping trailing empty fields (as
    ``String.split`` does) never changes them when the last field a rule reads
    holds a valid number, which is non-empty; so the field-count rules follow
    from validating that field, and no trailing-comma handling is needed.
    """
    return F.split(line, COMMA, 4)


def parse_line(line: Column | str, mode: str = "plain") -> Column:
    """Parse one sensor line; returns ``struct<ok, id, ts, temperature>``.

    For a whole frame prefer :func:`parse_lines`, which evaluates each step once.
    """
    if mode not in MODES:
        raise ValueError(f"unknown parse mode {mode!r}; expected one of {MODES}")
    line = F.col(line) if isinstance(line, str) else line
    parts = _first_fields(line)
    f1, f2, f3 = (F.get(parts, i) for i in range(3))
    if mode == "csv":
        ts, temperature = _as_long(f2), _as_double(f3)
        ok = (F.size(parts) == 3) & ts.isNotNull() & temperature.isNotNull()
        return _result(ok, F.when(f1 != F.lit(""), f1), ts, temperature)
    if mode == "id_ts":
        ts = _as_long(f2)
        return _result(ts.isNotNull(), f1, ts, F.lit(None))
    if mode == "upsert":
        temperature = _as_double(strip_blanks(f3), FINITE_RE)
        ok = (F.char_length(f1) <= 20) & temperature.isNotNull() & (F.abs(temperature) != F.lit(float("inf")))
        return _result(ok, f1, F.lit(None), temperature)
    if mode == "trimmed":
        f1, f2 = strip_blanks(f1), strip_blanks(f2)
    ts, temperature = _as_long(f2), _as_double(strip_blanks(f3))
    return _result(ts.isNotNull() & temperature.isNotNull(), f1, ts, temperature)


def parse_lines(df: DataFrame, line_col: str = "line", mode: str = "plain", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``ok, id, ts, temperature`` for every row of ``df``.

    Same rules as :func:`parse_line`, as two projections: pick and trim the
    fields, then type and validate them, so each step runs once per row.
    """
    if mode not in MODES:
        raise ValueError(f"unknown parse mode {mode!r}; expected one of {MODES}")
    parts = _first_fields(F.col(line_col))
    f1, f2, f3 = (F.get(F.col("_parts"), i) for i in range(3))
    if mode == "trimmed":
        f1, f2 = strip_blanks(f1), strip_blanks(f2)
    if mode in ("plain", "trimmed", "upsert"):
        f3 = strip_blanks(f3)
    staged = df.select(*keep, parts.alias("_parts")).select(
        *keep, F.size("_parts").alias("_n"), f1.alias("_f1"), f2.alias("_f2"), f3.alias("_f3")
    )
    ts = F.lit(None).cast("bigint") if mode == "upsert" else _as_long(F.col("_f2"))
    pattern = FINITE_RE if mode == "upsert" else DOUBLE_RE
    temperature = F.lit(None).cast("double") if mode == "id_ts" else _as_double(F.col("_f3"), pattern)
    typed = staged.select(*keep, "_n", "_f1", ts.alias("_ts"), temperature.alias("_t"))
    n, id_raw, ts_c, t_c = F.col("_n"), F.col("_f1"), F.col("_ts"), F.col("_t")
    id_ = id_raw
    if mode == "csv":
        ok, id_ = (n == 3) & ts_c.isNotNull() & t_c.isNotNull(), F.when(id_raw != F.lit(""), id_raw)
    elif mode == "id_ts":
        ok = ts_c.isNotNull()
    elif mode == "upsert":
        ok = (F.char_length(id_raw) <= 20) & t_c.isNotNull() & (F.abs(t_c) != F.lit(float("inf")))
    else:
        ok = ts_c.isNotNull() & t_c.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    flagged = typed.select(*keep, ok.alias("_ok"), id_.alias("_id"), "_ts", "_t")
    ok = F.col("_ok")
    parsed = F.struct(
        ok.alias("ok"),
        F.when(ok, F.col("_id")).alias("id"),
        F.when(ok, F.col("_ts")).cast("bigint").alias("ts"),
        F.when(ok, F.col("_t")).cast("double").alias("temperature"),
    )
    # Emitting the result through a generator keeps later filters on ok or on
    # the values (e.g. temperature > 30) above it, where they read the computed
    # columns; pushed below, each filter would re-run the whole parse inline.
    return flagged.select(*keep, F.inline(F.array(parsed)))

"""Rendering readings as text messages.

Messages look like ``CaseClass(sensor_7,1547718202,26.7)``: the id, the event
time as a plain integer and the temperature as the JVM prints a double (the
shortest decimal that reads back to the same value, at least one fraction
digit, scientific form such as ``1.0E7`` outside [0.001, 10^7), and ``NaN``,
``Infinity``, ``-Infinity``).  Spark's double-to-string cast prints exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_PREFIX = "CaseClass("
RECORD_SUFFIX = ")"


def double_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double").cast("string")


def record_message(id_: Column | str = "id", ts: Column | str = "ts", temperature: Column | str = "temperature") -> Column:
    id_ = F.col(id_) if isinstance(id_, str) else id_
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(
        F.lit(RECORD_PREFIX),
        F.concat_ws(",", id_, ts.cast("bigint").cast("string"), double_text(temperature)),
        F.lit(RECORD_SUFFIX),
    )


def window_report_line(start: Column | str, end: Column | str, count: Column | str) -> Column:
    """One text line per window: its start and end as ``yyyy-MM-dd HH:mm:ss.S``, and that it holds ``count`` elements in all."""
    fmt = "yyyy-MM-dd HH:mm:ss.S"
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    count = F.col(count) if isinstance(count, str) else count
    return F.concat(
        F.date_format(start, fmt), F.lit("~"), F.date_format(end, fmt),
        F.lit(" 这段窗口内共有  "), count.cast("string"), F.lit(" 个元素！"),
    )

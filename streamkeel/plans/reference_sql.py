"""Reference SQL (DuckDB dialect) stating what each job returns, for testing the Spark jobs.

Each constant is a complete query over the input tables registered as views
under their own names (``sensor_readings``, ``sensor_lines``,
``sensor_messages``, ``word_lines``, ``sensor_sink``).  The SQL is written for
clarity, with plain global windows; it is a statement of the result, not a
plan for large data.  The shared fragments below spell out the parsing rules
(``String.split`` semantics, blank trimming, number syntax) once.
"""

from __future__ import annotations

# --- shared fragments --------------------------------------------------------

INTEGER_RE = r"[+-]?[0-9]+"
FINITE_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DOUBLE_RE = r"(?:" + FINITE_RE + r"|[+-]?Infinity|NaN)"


def _split(text: str, sep: str) -> str:
    """Tokens of ``text`` split on regex ``sep``; trailing empty tokens dropped, leading ones kept."""
    run = sep if sep.endswith("+") else f"(?:{sep})+"
    stripped = f"regexp_replace({text}, '{run}$', '')"
    return (
        f"(CASE WHEN {text} <> '' AND {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '{sep}') END)"
    )


def _trim(text: str) -> str:
    """Remove leading and trailing characters at or below U+0020."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _is_int(text: str) -> str:
    return f"(coalesce(regexp_full_match({text}, '{INTEGER_RE}'), false) AND TRY_CAST({text} AS BIGINT) IS NOT NULL)"


def _is_double(text: str, pattern: str = DOUBLE_RE) -> str:
    return f"(coalesce(regexp_full_match({text}, '{pattern}'), false) AND TRY_CAST({text} AS DOUBLE) IS NOT NULL)"


def _isnan(t: str) -> str:
    # NaN tested through its text: DuckDB's statistics on Parquet columns can
    # fold isnan() to false after a pushed-down filter
    return f"(lower(CAST({t} AS VARCHAR)) = 'nan')"


def _hot(t: str = "temperature") -> str:
    return f"coalesce({t} > 30 AND NOT {_isnan(t)}, false)"


def _nan_min(t: str = "temperature") -> str:
    return f"CASE WHEN bool_or({_isnan(t)}) THEN 'NaN'::DOUBLE ELSE min({t}) END"


def _floor_to(ts: str, size: int) -> str:
    return f"({ts} - ((({ts}) % {size}) + {size}) % {size})"


def _java_double(t: str = "temperature") -> str:
    """The JVM's text for a double, for the magnitudes readings take."""
    return (
        f"CASE WHEN {_isnan(t)} THEN 'NaN' WHEN isinf({t}) AND {t} > 0 THEN 'Infinity' "
        f"WHEN isinf({t}) THEN '-Infinity' ELSE CAST({t} AS VARCHAR) END"
    )


def _plain_good(source: str, text: str, keep: str) -> str:
    """Good readings of the plain parse: id unchanged, ts an integer, temperature blank-trimmed."""
    return f"""
    SELECT {keep}, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST({_trim('f[3]')} AS DOUBLE) AS temperature
    FROM (SELECT *, {_split(text, ',')} AS f FROM {source})
    WHERE len(f) >= 3 AND {_is_int('f[2]')} AND {_is_double(_trim('f[3]'))}
    """


def _trimmed_parsed(source: str, text: str, keep: str) -> str:
    """Every line with ``ok`` and the trimmed parse."""
    t1, t2, t3 = _trim("f[1]"), _trim("f[2]"), _trim("f[3]")
    ok = f"(len(f) >= 3 AND {_is_int(t2)} AND {_is_double(t3)})"
    return f"""
    SELECT {keep}, {ok} AS ok,
           CASE WHEN {ok} THEN {t1} END AS id,
           CASE WHEN {ok} THEN TRY_CAST({t2} AS BIGINT) END AS ts,
           CASE WHEN {ok} THEN TRY_CAST({t3} AS DOUBLE) END AS temperature
    FROM (SELECT *, {_split(text, ',')} AS f FROM {source})
    """


def _csv_good(source: str, text: str, keep: str) -> str:
    """Good rows of the strict CSV table: exactly three fields, nothing around the numbers."""
    return f"""
    SELECT {keep}, nullif(f[1], '') AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS DOUBLE) AS temperature
    FROM (SELECT *, string_split({text}, ',') AS f FROM {source})
    WHERE len(f) = 3 AND {_is_int('f[2]')} AND {_is_double('f[3]')}
    """


def _upsert_good(source: str, text: str, keep: str) -> str:
    t3 = _trim("f[3]")
    return f"""
    SELECT {keep}, f[1] AS id, TRY_CAST({t3} AS DOUBLE) AS temperature
    FROM (SELECT *, {_split(text, ',')} AS f FROM {source})
    WHERE len(f) >= 3 AND length(f[1]) <= 20 AND {_is_double(t3, FINITE_RE)}
      AND NOT isinf(TRY_CAST({t3} AS DOUBLE))
    """


def _id_ts_good(source: str, text: str, keep: str) -> str:
    return f"""
    SELECT {keep}, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts
    FROM (SELECT *, {_split(text, ',')} AS f FROM {source})
    WHERE len(f) >= 2 AND {_is_int('f[2]')}
    """


# UTF-8 text of a message value; the bytes FE and FF, which no UTF-8 sequence
# contains, become U+FFFD (other malformed input makes the statement fail).
DECODED = (
    "coalesce(try(decode(value)), decode(unhex(array_to_string(list_transform("
    "regexp_extract_all(hex(value), '..'), lambda b: CASE WHEN b IN ('FE', 'FF') THEN 'EFBFBD' ELSE b END), ''))))"
)
SENSOR_VALUES = f"""(SELECT "partition", "offset", "timestamp", {DECODED} AS value
    FROM sensor_messages WHERE topic = 'sensor-csv' AND value IS NOT NULL)"""
TEXT_VALUES = f"""(SELECT {DECODED} AS value FROM sensor_messages WHERE topic = 'text-lines' AND value IS NOT NULL)"""
NONWORD = "[^A-Za-z0-9_]+"
BROKER_COLUMNS = '"timestamp", "partition", "offset"'


def _word_totals(source: str, sep: str) -> str:
    return f"SELECT word, count(*) AS cnt FROM (SELECT unnest({_split('value', sep)}) AS word FROM {source}) GROUP BY word"


def _changelog(source: str) -> str:
    return f"""
    WITH n AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM {source})
    SELECT seq, true AS is_add, id, n AS cn FROM n
    UNION ALL SELECT seq, false AS is_add, id, n - 1 AS cn FROM n WHERE n > 1
    """


def _count_window_sliding(source: str) -> str:
    return f"""
    WITH n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM {source}),
    w AS (SELECT id, n, first_value(ts) OVER win AS ts,
                 CASE WHEN bool_or({_isnan('temperature')}) OVER win THEN 'NaN'::DOUBLE ELSE min(temperature) OVER win END AS temperature
          FROM n WINDOW win AS (PARTITION BY id ORDER BY n ROWS BETWEEN 8 PRECEDING AND CURRENT ROW))
    SELECT id, n, ts, temperature FROM w WHERE n % 3 = 0
    """


def _event_window_count(source: str, order: str) -> str:
    """Window counts over ``source`` (id, ts, order columns) without the rows late under the watermark."""
    return f"""
    WITH wm AS (SELECT *, max(ts) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS watermark
                FROM {source}),
    kept AS (SELECT id, {_floor_to('ts', 10)} AS ws FROM wm WHERE watermark IS NULL OR {_floor_to('ts', 10)} + 10 > watermark)
    SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) AS cnt
    FROM kept GROUP BY id, ws
    """


def _late(source: str) -> str:
    return f"""
    SELECT seq, id, ts, watermark,
           coalesce({_floor_to('ts', 10)} + 10 <= watermark, false) AS late
    FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS watermark
          FROM {source} WHERE ts IS NOT NULL)
    """


READINGS_WITH_VALUES = "(SELECT * FROM sensor_readings WHERE ts IS NOT NULL AND temperature IS NOT NULL)"


def _window_first_min(source: str, start: str, end: str) -> str:
    return f"""
    SELECT id, {start} AS window_start, {end} AS window_end, first(ts ORDER BY seq) AS ts,
           {_nan_min()} AS temperature, count(*) AS cnt
    FROM {source} GROUP BY id, ws
    """


# --- one statement per job ---------------------------------------------------

PARSE_READINGS_SQL = _trimmed_parsed("sensor_lines", "line", "seq")

LAND_READINGS_TABLE_SQL = f"""
SELECT seq, file, landed_at, id, ts, temperature, CAST(make_timestamp(ts * 1000000) AS DATE) AS event_date
FROM ({_trimmed_parsed('sensor_lines', 'line', 'seq, file, landed_at')}) WHERE ok
"""

STREAM_TEXT_INGEST_SQL = "SELECT seq, file, landed_at, line FROM sensor_lines"

REDELIVERED_READINGS_SQL = """
SELECT id, ts, temperature, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM sensor_readings WHERE ts IS NOT NULL AND temperature IS NOT NULL
GROUP BY id, ts, temperature HAVING count(*) >= 2
"""

DEDUP_READINGS_SQL = """
SELECT seq, id, ts, temperature, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts, temperature ORDER BY seq) AS rn FROM sensor_readings)
WHERE rn = 1
"""

LATEST_PER_SENSOR_SQL = """
SELECT id, temperature, seq FROM (
  SELECT id, temperature, seq, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM sensor_readings)
WHERE rn = 1
"""

HIGH_READINGS_HOURLY_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, cnt_high, cnt FROM (
  SELECT id, {_floor_to('ts', 3600)} AS ws, count(*) FILTER (WHERE {_hot()}) AS cnt_high, count(*) AS cnt
  FROM sensor_readings WHERE ts IS NOT NULL GROUP BY id, ws)
WHERE cnt_high > 0
"""

KAFKA_WORD_TOTALS_SQL = _word_totals(TEXT_VALUES, NONWORD)

KAFKA_THRESHOLD_ALERTS_SQL = f"""
SELECT "partition", "offset", 'CaseClass(' || id || ',' || CAST(ts AS VARCHAR) || ',' || {_java_double()} || ')' AS value
FROM ({_plain_good(SENSOR_VALUES, 'value', '"partition", "offset"')}) WHERE {_hot()}
"""


def _latest_upsert(good: str, order: str) -> str:
    return f"""
    WITH good AS ({good}),
    latest AS (SELECT id, temperature FROM (
        SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn FROM good) WHERE rn = 1)
    SELECT s.id, CASE WHEN l.id IS NOT NULL THEN l.temperature ELSE s.temperature END AS temperature
    FROM sensor_sink s LEFT JOIN latest l ON s.id = l.id
    UNION ALL
    SELECT id, temperature FROM latest l WHERE NOT EXISTS (SELECT 1 FROM sensor_sink s WHERE s.id = l.id)
    """


KAFKA_LATEST_UPSERT_SQL = _latest_upsert(
    _upsert_good(SENSOR_VALUES, "value", '"timestamp", "partition", "offset"'),
    '"timestamp" DESC, "partition" DESC, "offset" DESC',
)

LATEST_TEMPERATURE_UPSERT_SQL = _latest_upsert(_upsert_good("sensor_lines", "line", "seq"), "seq DESC")

KAFKA_EVENT_WINDOW_COUNT_SQL = _event_window_count(
    f"({_id_ts_good(SENSOR_VALUES, 'value', BROKER_COLUMNS)})",
    '"timestamp", "partition", "offset"',
)

MERGED_READINGS_UNION_SQL = f"""
SELECT 'file' AS source, -1 AS "partition", seq AS position, id, ts, temperature
FROM ({_plain_good('sensor_lines', 'line', 'seq')})
UNION ALL
SELECT 'topic' AS source, "partition", "offset" AS position, id, ts, temperature
FROM ({_plain_good(SENSOR_VALUES, 'value', '"partition", "offset"')})
"""

THRESHOLD_ALERT_STREAM_SQL = f"""
SELECT seq, id, ts, temperature FROM ({_trimmed_parsed('sensor_lines', 'line', 'seq')}) WHERE ok AND {_hot()}
"""

HIGH_LOW_ROUTING_SQL = f"""
WITH g AS ({_plain_good('sensor_lines', 'line', 'seq')})
SELECT seq, CASE WHEN {_hot()} THEN 'high' ELSE 'low' END AS route, id, ts, temperature FROM g
UNION ALL
SELECT seq, 'all' AS route, id, ts, temperature FROM g
"""

ROLLING_REDUCE_STREAM_SQL = f"""
SELECT seq, id, n, first_ts + n - 1 AS ts, temperature FROM (
  SELECT seq, id, temperature,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
         first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts
  FROM ({_plain_good('sensor_lines', 'line', 'seq')}))
"""

KAFKA_TEXT_INGEST_SQL = f"""
SELECT topic, "partition", "offset", "timestamp" AS ts, {DECODED} AS value FROM sensor_messages
"""

KAFKA_RECORD_PUBLISH_SQL = f"""
SELECT seq, 'CaseClass(' || id || ',' || CAST(ts AS VARCHAR) || ',' || {_java_double()} || ')' AS value
FROM ({_plain_good('sensor_lines', 'line', 'seq')})
"""

EVENT_WINDOW_REPORT_SQL = _event_window_count(f"({_id_ts_good('sensor_lines', 'line', 'seq')})", "seq")

COUNT_WINDOW_MIN_STREAM_SQL = _count_window_sliding(f"({_plain_good('sensor_lines', 'line', 'seq')})")

BATCH_WORD_COUNT_SQL = _word_totals("word_lines", " ")

STREAMING_WORD_COUNT_SQL = f"""
WITH l AS (SELECT line_no, {_split('value', NONWORD)} AS toks FROM word_lines),
t AS (SELECT line_no, toks, unnest(range(1, len(toks) + 1)) AS pos FROM l),
u AS (SELECT line_no, CAST(pos AS INTEGER) AS pos, toks[pos] AS word FROM t)
SELECT line_no, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_no, pos) AS cnt FROM u
"""

STREAM_SQL_SENSOR_SELECT_SQL = f"""
SELECT seq, id, temperature FROM ({_plain_good('sensor_lines', 'line', 'seq')}) WHERE id = 'sensor_1'
"""

CSV_TABLE_SCAN_SQL = _csv_good("sensor_lines", "line", "seq")

KAFKA_CSV_TABLE_SCAN_SQL = _csv_good(SENSOR_VALUES, "value", '"partition", "offset"')

SQL_FILTER_COUNT_RETRACT_SQL = _changelog(f"({_csv_good('sensor_lines', 'line', 'seq')})")

CONTAINS_FILTER_LINES_SQL = "SELECT line_no, value FROM word_lines WHERE contains(value, 'the')"

GROUP_COUNT_DSL_SQL = f"SELECT id, count(id) AS cn FROM ({_csv_good('sensor_lines', 'line', 'seq')}) GROUP BY id"

READINGS_PER_SENSOR_SQL = "SELECT id, count(*) AS cn FROM sensor_readings GROUP BY id"

SENSOR_COUNT_CHANGELOG_SQL = _changelog("sensor_readings")

CONNECT_COMAP_SQL = f"""
SELECT seq, id, CASE WHEN {_hot()} THEN temperature END AS temperature,
       CASE WHEN {_hot()} THEN 'warning' ELSE 'health' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""

EVENT_TIME_WATERMARK_SQL = """
SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS watermark
FROM sensor_readings
"""

LATE_ROWS_REPORT_SQL = f"SELECT seq, id, ts, watermark FROM ({_late('sensor_readings')}) WHERE late"

LATE_ROWS_PER_SENSOR_SQL = f"""
SELECT id, count(*) FILTER (WHERE late) AS late, count(*) AS total FROM ({_late('sensor_readings')}) GROUP BY id
"""

LABELLED_FANOUT_SQL = f"""
SELECT 'input' AS label, seq, id, ts, temperature FROM sensor_readings
UNION ALL
SELECT 'high' AS label, seq, id, ts, temperature FROM sensor_readings WHERE {_hot()}
"""

HIGH_LOW_COUNTS_SQL = f"""
SELECT id, count(*) FILTER (WHERE {_hot()}) AS high, count(*) FILTER (WHERE NOT {_hot()}) AS low
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id
"""

SQL_SELECT_WHERE_SQL = "SELECT seq, id, ts, temperature, received_at FROM sensor_readings WHERE id = 'sensor_1'"

WORD_TOTALS_NONWORD_SQL = _word_totals("word_lines", NONWORD)

CONTAINS_FILTER_WORD_COUNT_SQL = _word_totals("(SELECT value FROM word_lines WHERE contains(value, 'the'))", " ")

COUNT_WINDOW_TUMBLING_SQL = f"""
SELECT id, max(n) AS n, arg_min(ts, n) AS ts, {_nan_min()} AS temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM {READINGS_WITH_VALUES})
GROUP BY id, (n - 1) // 5 HAVING count(*) = 5
"""

COUNT_WINDOW_SLIDING_SQL = _count_window_sliding(READINGS_WITH_VALUES)

TIME_WINDOW_TUMBLING_SQL = _window_first_min(
    f"(SELECT *, {_floor_to('ts', 15)} AS ws FROM {READINGS_WITH_VALUES})", "to_timestamp(ws)", "to_timestamp(ws + 15)"
)

TIME_WINDOW_SLIDING_SQL = _window_first_min(
    f"(SELECT *, unnest([{_floor_to('ts', 5)}, {_floor_to('ts', 5)} - 5, {_floor_to('ts', 5)} - 10]) AS ws FROM {READINGS_WITH_VALUES})",
    "to_timestamp(ws)",
    "to_timestamp(ws + 15)",
)

SESSION_WINDOW_SQL = f"""
WITH g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 60 THEN 1 ELSE 0 END AS opens
           FROM {READINGS_WITH_VALUES} WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 60) AS session_end,
       arg_min(ts, seq) AS ts, {_nan_min()} AS temperature, count(*) AS cnt
FROM s GROUP BY id, sid
"""

PROCESSING_TIME_WINDOW_MIN_SQL = _window_first_min(
    f"(SELECT *, {_floor_to('epoch_us(received_at)', 15000000)} AS ws FROM sensor_readings WHERE temperature IS NOT NULL)",
    "make_timestamp(ws)",
    "make_timestamp(ws + 15000000)",
)

EVENT_WINDOW_COUNT_SQL = _event_window_count("(SELECT * FROM sensor_readings WHERE ts IS NOT NULL)", "seq")

PROCESS_WINDOW_ROWS_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       list(seq ORDER BY seq) AS seqs, list(temperature ORDER BY seq) AS temperatures, count(*) AS cnt
FROM (SELECT *, {_floor_to('ts', 10)} AS ws FROM sensor_readings WHERE ts IS NOT NULL) GROUP BY id, ws
"""


SENSOR_PAUSES_SQL = """
SELECT id, to_timestamp(prev) AS pause_start, to_timestamp(ts) AS pause_end, ts - prev AS seconds FROM (
  SELECT id, ts, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev FROM sensor_readings WHERE ts IS NOT NULL)
WHERE ts - prev > 600
"""

CLOCK_FAULT_READINGS_SQL = """
SELECT seq, id, ts, received_at, ts - epoch_us(received_at) // 1000000 AS offset_seconds FROM sensor_readings
WHERE ts IS NOT NULL AND abs(ts - epoch_us(received_at) // 1000000) > 86400
"""

OVERHEAT_EPISODES_SQL = f"""
WITH r AS (SELECT id, seq, ts, temperature, {_hot()} AS hot, lead(ts) OVER w AS following,
                  count(*) FILTER (WHERE NOT {_hot()}) OVER (w ROWS UNBOUNDED PRECEDING) AS cold
           FROM {READINGS_WITH_VALUES} WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS start_ts, max(ts) AS last_ts,
       (max({{'ts': ts, 'seq': seq, 'following': following}})).following AS end_ts, max(temperature) AS peak, count(*) AS cnt
FROM r WHERE hot GROUP BY id, cold
"""

MINUTE_TEMPERATURE_SERIES_SQL = f"""
WITH m AS (SELECT id, {_floor_to('ts', 60)} AS start, last(temperature ORDER BY ts, seq) AS temperature, count(*) AS cnt
           FROM {READINGS_WITH_VALUES} WHERE NOT {_isnan('temperature')} GROUP BY id, start),
n AS (SELECT *, lead(start) OVER (PARTITION BY id ORDER BY start) AS following FROM m),
f AS (SELECT *, unnest(range(0, CASE WHEN following IS NULL THEN 1 ELSE least((following - start) // 60, 11) END)) AS carried FROM n)
SELECT id, to_timestamp(start + 60 * carried) AS minute, temperature, CASE WHEN carried = 0 THEN cnt ELSE 0 END AS cnt FROM f
"""

HOURLY_TOP_WORDS_SQL = f"""
WITH w AS (SELECT date_trunc('hour', "timestamp") AS window_start, unnest({_split(DECODED, NONWORD)}) AS word
           FROM sensor_messages WHERE topic = 'text-lines' AND value IS NOT NULL),
c AS (SELECT window_start, word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY window_start, word)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM c QUALIFY rank <= 10
"""

FILE_KEYWORDS_SQL = f"""
WITH w AS (SELECT file, lower(unnest({_split('value', NONWORD)})) AS word FROM word_lines),
c AS (SELECT file, word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY file, word),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS files, (SELECT count(DISTINCT file) FROM word_lines) AS every FROM c),
r AS (SELECT *, round(cnt * ln(every / files), 6) AS score FROM s)
SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY score DESC, cnt DESC, word) AS INTEGER) AS rank, word, cnt, files, score
FROM r QUALIFY rank <= 10
"""

DAILY_SENSOR_SUMMARY_SQL = f"""
SELECT id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS cnt, min(temperature) AS lowest, max(temperature) AS highest,
       avg(temperature) AS mean, median(temperature) AS median
FROM (SELECT DISTINCT id, ts, temperature FROM ({_trimmed_parsed('sensor_lines', 'line', 'seq')})
      WHERE ok AND NOT {_isnan('temperature')} AND NOT isinf(temperature))
GROUP BY id, day
"""

SENSOR_TEMPERATURE_HISTORY_SQL = f"""
WITH e AS (
  SELECT {BROKER_COLUMNS}, id, temperature FROM ({_upsert_good(SENSOR_VALUES, 'value', BROKER_COLUMNS)})
  UNION ALL
  SELECT {BROKER_COLUMNS}, decode(key), NULL FROM sensor_messages WHERE topic = 'sensor-csv' AND value IS NULL AND key IS NOT NULL),
p AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY {BROKER_COLUMNS}) AS earlier FROM e),
c AS (SELECT *, lead("timestamp") OVER (PARTITION BY id ORDER BY {BROKER_COLUMNS}) AS valid_to
      FROM p WHERE temperature IS DISTINCT FROM earlier)
SELECT "partition", "offset", id, temperature, "timestamp" AS valid_from, valid_to FROM c WHERE temperature IS NOT NULL
"""

WINDOW_COUNT_CORRECTIONS_SQL = f"""
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, count(*) FILTER (WHERE NOT late) AS reported, count(*) AS cnt
FROM (SELECT *, {_floor_to('ts', 10)} AS ws FROM ({_late(f"({_id_ts_good('sensor_lines', 'line', 'seq')})")}))
GROUP BY id, ws HAVING bool_or(late)
"""

WINDOW_MEDIAN_SPIKES_SQL = f"""
WITH wm AS (SELECT *, {_floor_to('ts', 600)} AS ws, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS watermark
            FROM {READINGS_WITH_VALUES} WHERE NOT {_isnan('temperature')} AND NOT isinf(temperature)),
kept AS (SELECT *, median(temperature) OVER (PARTITION BY id, ws) AS middle FROM wm WHERE watermark IS NULL OR ws + 600 > watermark)
SELECT id, to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end, count(*) AS cnt, any_value(middle) AS median,
       coalesce(list(seq ORDER BY seq) FILTER (WHERE abs(temperature - middle) > 20), []) AS spikes
FROM kept GROUP BY id, ws
"""

UPSERT_TARGET_AUDIT_SQL = f"""
WITH latest AS (SELECT id, last(temperature ORDER BY seq) AS expected FROM ({_upsert_good('sensor_lines', 'line', 'seq')}) GROUP BY id),
ids AS (SELECT id FROM latest UNION SELECT id FROM sensor_sink WHERE id IS NOT NULL)
SELECT id, any_value(expected) AS expected, count(s.held) AS target_rows,
       count(*) FILTER (WHERE s.held AND expected IS NOT NULL AND s.temperature IS DISTINCT FROM expected) AS wrong_rows
FROM ids LEFT JOIN latest USING (id) LEFT JOIN (SELECT *, true AS held FROM sensor_sink) s USING (id) GROUP BY id
"""

WINDOW_REPORT_TEXT_SQL = f"""
SELECT id, window_start, strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.0') || '~'
       || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.0') || ' 这段窗口内共有  ' || cnt || ' 个元素！' AS report
FROM ({_event_window_count(f"({_id_ts_good('sensor_lines', 'line', 'seq')})", 'seq')})
"""

_RAW_VALUES = f"""(SELECT "partition", "offset", value AS raw, {DECODED} AS value
    FROM sensor_messages WHERE topic = 'sensor-csv' AND value IS NOT NULL)"""
_PLACE = '"partition", "offset"'
TOPIC_QUARANTINE_REPAIR_SQL = f"""
SELECT "partition", "offset", raw AS value, ok AS repaired, id, ts, temperature
FROM ({_trimmed_parsed(_RAW_VALUES, 'value', f'{_PLACE}, raw')}) t
WHERE NOT EXISTS (SELECT 1 FROM ({_csv_good(SENSOR_VALUES, 'value', _PLACE)}) g WHERE g."partition" = t."partition" AND g."offset" = t."offset")
"""


def statements() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result SQL can state."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str) and name.isupper()
    }

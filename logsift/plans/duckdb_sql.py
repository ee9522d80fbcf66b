"""The same queries written in DuckDB SQL, used to check the Spark jobs.

Each constant is one complete statement over the tables registered as views
under their own names (``log_lines``, ``log_files``, ...), with default
parameters. DuckDB's regex engine (RE2) differs from Java's in what ``\\s``
and ``.`` match, so the grammar below spells those classes out to give the
Java result: ``\\s`` is space, tab, LF, VT, FF or CR, and ``.`` is anything
but LF, CR, U+0085, U+2028 and U+2029.
"""

from __future__ import annotations

# The standard line grammar with Java's character classes spelled out for RE2.
GRAMMAR_RE2 = (
    r"^(\d{2}:\d{2}:\d{2}\.\d{3})[ \t\n\x0B\f\r]\[([^\]]*)\][ \t\n\x0B\f\r](WARN|INFO|DEBUG|ERROR)"
    r"[ \t\n\x0B\f\r]+([A-Z][A-Za-z.]+)\$[ \t\n\x0B\f\r]-[ \t\n\x0B\f\r]([^\n\r\x{85}\x{2028}\x{2029}]*)"
)

VALID_TIME_RE2 = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"

# Collection lines (copies removed, hidden files dropped) and their events.
EVENTS_CTE = f"""
WITH files AS (
  SELECT file_id, path, log_date,
         regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]') AS hidden
  FROM log_files
),
coll AS (
  SELECT DISTINCT ON (l.line_id) l.line_id, l.file_id, l.host, l.line_no, l.value, l.received_at,
         f.path, f.log_date
  FROM log_lines l LEFT JOIN files f ON l.file_id = f.file_id
  WHERE NOT coalesce(f.hidden, false)
),
ev AS (
  SELECT line_id, file_id, host, line_no, received_at, path, log_date,
         regexp_extract(value, '{GRAMMAR_RE2}', 1) AS time_text,
         regexp_extract(value, '{GRAMMAR_RE2}', 2) AS thread,
         regexp_extract(value, '{GRAMMAR_RE2}', 3) AS level,
         regexp_extract(value, '{GRAMMAR_RE2}', 4) AS logger,
         regexp_extract(value, '{GRAMMAR_RE2}', 5) AS message
  FROM coll WHERE regexp_matches(value, '{GRAMMAR_RE2}')
),
vev AS (
  SELECT *, CAST(substr(time_text, 1, 2) AS INTEGER) AS hour_i
  FROM ev WHERE regexp_matches(time_text, '{VALID_TIME_RE2}')
)
"""

READ_LOGS_SQL = EVENTS_CTE + "SELECT line_id, file_id, path, line_no, value FROM coll"

PARSE_LOGS_SQL = EVENTS_CTE + "SELECT line_id, time_text, thread, level, logger, message FROM ev"

FILTER_PATTERN_SQL = (
    EVENTS_CTE
    + r"SELECT line_id, time_text, thread, level, logger, message FROM ev WHERE regexp_matches(message, '[\w]+')"
)

FILTER_TIME_OF_DAY_SQL = (
    EVENTS_CTE
    + "SELECT line_id, time_text, thread, level, logger, message FROM vev "
    + "WHERE time_text > '19:55:33.412' AND time_text < '23:50:06.281'"
)

LEVEL_REPORT_SQL = EVENTS_CTE + "SELECT level, count(*) AS n FROM ev GROUP BY level"

INTERVAL_LEVEL_REPORT_SQL = (
    EVENTS_CTE
    + r"SELECT level, count(*) AS n FROM vev WHERE regexp_matches(message, '[\w]+') "
    + "AND time_text > '19:55:33.412' AND time_text < '23:50:06.281' GROUP BY level"
)

HOURLY_REPORT_SQL = (
    EVENTS_CTE
    + r"SELECT substr(time_text, 1, 2) AS hour, count(*) AS n FROM ev WHERE regexp_matches(message, '[\w]+') GROUP BY 1"
)

RANKED_HOURLY_REPORT_SQL = (
    EVENTS_CTE
    + r", h AS (SELECT substr(time_text, 1, 2) AS hour, count(*) AS n FROM ev "
    + r"WHERE regexp_matches(message, '[\w]+') GROUP BY 1) "
    + "SELECT CAST(row_number() OVER (ORDER BY n DESC, hour) AS INTEGER) AS position, hour, n FROM h"
)

LOGGER_LENGTH_REPORT_SQL = (
    EVENTS_CTE
    + r"SELECT level, max(length(replace(logger, ' ', ''))) AS max_len FROM ev "
    + r"WHERE regexp_matches(message, '[\w]+') GROUP BY level"
)

RANK_ERROR_HOURS_SQL = (
    EVENTS_CTE
    + r", h AS (SELECT substr(time_text, 1, 2) AS hour, count(*) AS n FROM ev "
    + r"WHERE level = 'ERROR' AND regexp_matches(message, '[\w]+') GROUP BY 1) "
    + "SELECT CAST(row_number() OVER (ORDER BY n DESC, hour) AS INTEGER) AS position, hour, n FROM h"
)

MAX_MESSAGE_LENGTH_SQL = (
    EVENTS_CTE
    + r"SELECT level, max(length(replace(message, ' ', ''))) AS max_len FROM ev "
    + r"WHERE regexp_matches(message, '[\w]+') GROUP BY level"
)

LEVEL_DISTRIBUTION_SQL = (
    EVENTS_CTE
    + r""", m AS (
  SELECT level, CAST(substr(time_text, 1, 2) AS BIGINT) * 3600000 + CAST(substr(time_text, 4, 2) AS BIGINT) * 60000
         + CAST(substr(time_text, 7, 2) AS BIGINT) * 1000 + CAST(substr(time_text, 10, 3) AS BIGINT) AS ms,
         len(regexp_extract_all(message, '[\w]+')) AS k
  FROM vev WHERE regexp_matches(message, '[\w]+'))
SELECT ms - ms % 3600000 AS bucket_ms, level, count(*) AS n, CAST(sum(k) AS BIGINT) AS n_matches
FROM m GROUP BY 1, 2"""
)

LONGEST_MATCH_MESSAGES_SQL = (
    EVENTS_CTE
    + r""", s AS (
  SELECT line_id, level, time_text,
         list_max(list_transform(regexp_extract_all(message, '[\w]+'), lambda x: length(x))) AS match_len,
         length(replace(message, ' ', '')) AS message_len
  FROM ev WHERE regexp_matches(message, '[\w]+'))
SELECT line_id, level, time_text, CAST(match_len AS BIGINT) AS match_len, CAST(message_len AS BIGINT) AS message_len
FROM s WHERE match_len = (SELECT max(match_len) FROM s s2 WHERE s2.level = s.level)"""
)

ORDER_REPORT_SQL = (
    EVENTS_CTE
    + ", r AS (SELECT level, count(*) AS n FROM ev GROUP BY level) "
    + "SELECT CAST(row_number() OVER (ORDER BY level = 'INFO', level) AS INTEGER) AS position, level, n FROM r"
)

WRITE_SPLIT_REPORT_SQL = (
    EVENTS_CTE
    + "SELECT CAST(CASE WHEN level = 'INFO' THEN 1 ELSE 0 END AS INTEGER) AS bucket, level, count(*) AS n "
    + "FROM ev GROUP BY level"
)

WRITE_SINGLE_CSV_SQL = ORDER_REPORT_SQL

LEVEL_COUNTS_BY_DAY_SQL = (
    EVENTS_CTE
    + r"SELECT log_date, level, count(*) AS n, count(*) FILTER (WHERE regexp_matches(message, '[\w]+')) AS n_matching "
    + "FROM ev GROUP BY log_date, level"
)

LEVEL_COUNTS_BY_HOST_SQL = (
    EVENTS_CTE
    + ", c AS (SELECT host, level, count(*) AS n FROM ev GROUP BY host, level) "
    + "SELECT host, level, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY host) AS share FROM c"
)

LEVEL_COUNTS_BY_SERVICE_SQL = (
    EVENTS_CTE
    + ", c AS (SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^[^.]*') AS service, level, count(*) AS n "
    + "FROM ev GROUP BY ALL) "
    + "SELECT service, level, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY service) AS share FROM c"
)

HOURLY_COUNTS_BY_HOST_DAY_SQL = (
    EVENTS_CTE + "SELECT host, log_date, hour_i AS hour, level, count(*) AS n FROM vev GROUP BY ALL"
)

LOGGER_LEVEL_COUNTS_SQL = (
    EVENTS_CTE + "SELECT logger, level, count(*) AS n, max(length(message)) AS max_message_len FROM ev GROUP BY ALL"
)

THREAD_LEVEL_COUNTS_SQL = EVENTS_CTE + "SELECT thread, level, count(*) AS n FROM ev GROUP BY ALL"

TOP_ERROR_LOGGERS_SQL = (
    EVENTS_CTE
    + ", c AS (SELECT logger, count(*) AS n FROM ev WHERE level = 'ERROR' GROUP BY logger), "
    + "r AS (SELECT CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank, logger, n FROM c) "
    + "SELECT * FROM r WHERE rank <= 10"
)

HOURLY_ERROR_SHARE_SQL = (
    EVENTS_CTE
    + "SELECT substr(time_text, 1, 2) AS hour, count(*) AS n_events, count(*) FILTER (WHERE level = 'ERROR') AS n_error, "
    + "CAST(count(*) FILTER (WHERE level = 'ERROR') AS DOUBLE) / count(*) AS error_share FROM ev GROUP BY 1"
)

BUSIEST_HOUR_PER_HOST_SQL = (
    EVENTS_CTE
    + ", c AS (SELECT host, hour_i AS hour, count(*) AS n FROM vev GROUP BY ALL) "
    + "SELECT host, hour, n FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.host = c.host)"
)

ERROR_BURST_MINUTES_SQL = (
    EVENTS_CTE
    + "SELECT host, log_date, substr(time_text, 1, 5) AS minute, count(*) AS n FROM vev WHERE level = 'ERROR' "
    + "GROUP BY ALL HAVING count(*) >= 5"
)

LOGGER_PREFIX_ROLLUP_SQL = (
    EVENTS_CTE
    + r""", p AS (
  SELECT level, list_distinct(list_concat(
           [array_to_string(string_split(logger, '.')[1:i], '.') FOR i IN range(1, len(string_split(logger, '.')))],
           [logger])) AS prefixes
  FROM ev)
SELECT prefix, level, count(*) AS n FROM (SELECT level, unnest(prefixes) AS prefix FROM p) GROUP BY ALL"""
)

LEVEL_HOUR_CUBE_SQL = (
    EVENTS_CTE + "SELECT level, substr(time_text, 1, 2) AS hour, count(*) AS n FROM ev GROUP BY CUBE (level, hour)"
)

MESSAGE_LENGTH_HISTOGRAM_SQL = (
    EVENTS_CTE
    + "SELECT level, CAST(floor(length(message) / 100) * 100 AS BIGINT) AS bucket, count(*) AS n FROM ev GROUP BY ALL"
)

TOP_LONGEST_MESSAGES_SQL = (
    EVENTS_CTE
    + ", r AS (SELECT level, CAST(rank() OVER (PARTITION BY level ORDER BY length(message) DESC) AS INTEGER) AS rank, "
    + "line_id, CAST(length(message) AS BIGINT) AS message_len FROM ev) SELECT * FROM r WHERE rank <= 5"
)

DAILY_ERROR_TREND_SQL = (
    EVENTS_CTE
    + ", d AS (SELECT log_date, count(*) AS n_events, count(*) FILTER (WHERE level = 'ERROR') AS n_error "
    + "FROM ev WHERE log_date IS NOT NULL GROUP BY log_date) "
    + "SELECT log_date, n_events, n_error, lag(n_error) OVER (ORDER BY log_date) AS prev_n_error, "
    + "n_error - lag(n_error) OVER (ORDER BY log_date) AS change FROM d"
)

DUPLICATE_LINE_REPORT_SQL = (
    "SELECT line_id, any_value(file_id) AS file_id, any_value(line_no) AS line_no, count(*) AS copies "
    + "FROM log_lines GROUP BY line_id HAVING count(*) > 1"
)

FILE_INGEST_AUDIT_SQL = f"""
WITH pl AS (
  SELECT file_id, line_id, count(*) AS rows_n,
         any_value(regexp_matches(value, '{GRAMMAR_RE2}')) AS is_event,
         any_value(regexp_extract(value, '{GRAMMAR_RE2}', 1)) AS t
  FROM log_lines GROUP BY file_id, line_id),
pf AS (
  SELECT file_id, sum(rows_n) AS n_rows, count(*) AS n_lines, count(*) FILTER (WHERE is_event) AS n_events,
         count(*) FILTER (WHERE is_event AND NOT regexp_matches(t, '{VALID_TIME_RE2}')) AS n_invalid_time,
         min(t) FILTER (WHERE is_event AND regexp_matches(t, '{VALID_TIME_RE2}')) AS first_time,
         max(t) FILTER (WHERE is_event AND regexp_matches(t, '{VALID_TIME_RE2}')) AS last_time
  FROM pl GROUP BY file_id)
SELECT f.file_id, f.path, regexp_matches(regexp_extract(f.path, '[^/]*$'), '^[_.]') AS skipped,
       CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_events, 0) AS n_events, coalesce(n_invalid_time, 0) AS n_invalid_time, first_time, last_time
FROM log_files f LEFT JOIN pf ON f.file_id = pf.file_id
"""

OUT_OF_ORDER_LINES_SQL = (
    EVENTS_CTE
    + ", o AS (SELECT line_id, file_id, line_no, time_text, max(time_text) OVER (PARTITION BY file_id ORDER BY line_no "
    + "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM vev) "
    + "SELECT * FROM o WHERE time_text < prev_max"
)

LATE_ARRIVALS_SQL = (
    EVENTS_CTE
    + ", t AS (SELECT line_id, host, CAST(strptime(CAST(log_date AS VARCHAR) || ' ' || time_text, '%Y-%m-%d %H:%M:%S.%g') "
    + "AS TIMESTAMP) AS log_time, received_at FROM vev WHERE log_date IS NOT NULL AND received_at IS NOT NULL) "
    + "SELECT line_id, host, log_time, received_at, "
    + "CAST(date_diff('microsecond', log_time, received_at) AS DOUBLE) / 1000000.0 AS delay_seconds "
    + "FROM t WHERE date_diff('microsecond', log_time, received_at) > CAST(24 AS BIGINT) * 3600 * 1000000"
)

LATE_FILE_DATES_SQL = (
    "SELECT log_date, count(*) AS n_late, max(arrived_at) AS last_arrival FROM log_files "
    + "WHERE log_date IS NOT NULL AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]') "
    + "AND arrived_at > CAST(log_date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 24 HOUR GROUP BY log_date"
)

MISSING_HOURS_PER_HOST_DAY_SQL = (
    EVENTS_CTE
    + ", c AS (SELECT DISTINCT host, log_date, hour_i AS hour FROM vev WHERE log_date IS NOT NULL), "
    + "g AS (SELECT DISTINCT host, log_date, CAST(h.hour AS INTEGER) AS hour FROM c, range(24) AS h(hour)) "
    + "SELECT * FROM g EXCEPT SELECT * FROM c"
)

HOURLY_COUNT_ANOMALIES_SQL = (
    EVENTS_CTE
    + """, c AS (SELECT host, log_date, hour_i AS hour, count(*) AS n FROM vev WHERE log_date IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT host, log_date FROM c),
g AS (SELECT d.host, d.log_date, CAST(h.hour AS INTEGER) AS hour, coalesce(c.n, 0) AS n
      FROM d CROSS JOIN range(24) AS h(hour)
      LEFT JOIN c ON c.host = d.host AND c.log_date = d.log_date AND c.hour = h.hour),
s AS (SELECT *, avg(n) OVER (PARTITION BY host, hour) AS mean, stddev_pop(n) OVER (PARTITION BY host, hour) AS sd FROM g)
SELECT host, log_date, hour, n, mean, sd, (n - mean) / sd AS z FROM s WHERE sd > 0 AND abs((n - mean) / sd) >= 2.5"""
)

INVALID_TIME_EVENTS_SQL = (
    EVENTS_CTE
    + f"SELECT line_id, host, time_text, level FROM ev WHERE NOT regexp_matches(time_text, '{VALID_TIME_RE2}')"
)

UNPARSED_LINE_QUARANTINE_SQL = (
    EVENTS_CTE
    + "SELECT line_id, file_id, line_no, value, CASE WHEN regexp_matches(value, '^[ \\t\\r]*$') THEN 'blank' "
    + "WHEN regexp_matches(value, '^[ \\t]') THEN 'indented' ELSE 'other' END AS reason "
    + f"FROM coll WHERE NOT regexp_matches(value, '{GRAMMAR_RE2}')"
)

# The five reports of the suite as (report, key, n, position); GROUP_COLS is spliced per variant.
_SUITE_BODY = r""", m AS (SELECT *, regexp_matches(message, '[\w]+') AS hit,
       regexp_matches(time_text, '{valid}') AND time_text > '19:55:33.412' AND time_text < '23:50:06.281' AS inside
  FROM ev),
j1 AS (SELECT {g} 'job1' AS report, level AS key, count(*) AS n FROM m WHERE hit AND inside GROUP BY ALL),
j2 AS (SELECT {g} 'job2' AS report, substr(time_text, 1, 2) AS key, count(*) AS n FROM m WHERE hit GROUP BY ALL),
j3 AS (SELECT {g} 'job3' AS report, level AS key, count(*) AS n FROM m GROUP BY ALL),
j4 AS (SELECT {g} 'job4' AS report, level AS key, max(length(replace(logger, ' ', ''))) AS n FROM m WHERE hit GROUP BY ALL)
SELECT *, CAST(NULL AS INTEGER) AS position FROM j1
UNION ALL SELECT *, NULL FROM j2
UNION ALL SELECT *, NULL FROM j3
UNION ALL SELECT *, NULL FROM j4
UNION ALL SELECT {g} 'job2a', key, n, CAST(row_number() OVER ({p} ORDER BY n DESC, key) AS INTEGER) FROM j2"""

REPORT_SUITE_SQL = EVENTS_CTE + _SUITE_BODY.format(valid=VALID_TIME_RE2, g="", p="")

REPORT_SUITE_BY_DAY_SQL = EVENTS_CTE + _SUITE_BODY.format(valid=VALID_TIME_RE2, g="log_date,", p="PARTITION BY log_date")

# Saved report lines, parsed: text without one trailing CR, key, count and reason (null when valid).
REPORT_LINES_CTE = r"""
WITH p0 AS (
  SELECT *, regexp_replace(line, '\r$', '') AS text FROM report_lines
),
p1 AS (
  SELECT *, length(text) - length(replace(text, ',', '')) AS commas,
         CASE WHEN instr(text, ',') > 0 THEN substr(text, instr(text, ',') + 1) END AS after_first,
         split_part(text, ',', 1) AS key
  FROM p0
),
p AS (
  SELECT *, CASE WHEN commas = 1 AND regexp_full_match(after_first, '-?[0-9]+') THEN TRY_CAST(after_first AS BIGINT) END AS n,
         CASE WHEN text = '' THEN 'blank'
              WHEN instr(text, ',') = 0 OR after_first = '' THEN 'no_count'
              WHEN commas > 1 THEN 'extra_field'
              WHEN NOT regexp_full_match(after_first, '-?[0-9]+') OR TRY_CAST(after_first AS BIGINT) IS NULL THEN 'bad_count'
         END AS reason
  FROM p1
),
bad AS (SELECT DISTINCT run_id, report FROM p WHERE reason IS NOT NULL),
u AS (SELECT p.* FROM p ANTI JOIN bad USING (run_id, report))
"""

VALIDATE_SAVED_REPORTS_SQL = (
    REPORT_LINES_CTE + "SELECT entry_id, run_id, report, line, reason FROM p WHERE reason IS NOT NULL"
)

READ_SAVED_REPORTS_SQL = REPORT_LINES_CTE + "SELECT run_id, report, part_file, line_no, key, n FROM u"

RANK_SAVED_HOURLY_REPORT_SQL = (
    REPORT_LINES_CTE
    + "SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY n DESC, key) AS INTEGER) AS position, "
    + "key AS hour, n FROM u WHERE report = 'job2'"
)

MERGE_SAVED_HOURLY_REPORTS_SQL = (
    REPORT_LINES_CTE
    + "SELECT CASE WHEN length(key) < 2 THEN lpad(key, 2, '0') ELSE key END AS hour, CAST(sum(n) AS BIGINT) AS n, "
    + "count(DISTINCT run_id) AS runs FROM u WHERE report = 'job2' GROUP BY 1"
)

SAVED_REPORT_CONSISTENCY_SQL = (
    REPORT_LINES_CTE
    + r""", runs AS (SELECT DISTINCT run_id FROM report_lines),
exp AS (SELECT run_id, r AS report FROM runs, (VALUES ('job1'), ('job2'), ('job2a'), ('job3'), ('job4')) t(r)),
c AS (
  SELECT run_id, 'missing_report' AS "check", report AS detail FROM exp
  WHERE (run_id, report) NOT IN (SELECT DISTINCT run_id, report FROM report_lines)
  UNION ALL
  SELECT a.run_id, 'job1_exceeds_job3', a.key FROM (SELECT * FROM u WHERE report = 'job1') a
  LEFT JOIN (SELECT * FROM u WHERE report = 'job3') b ON a.run_id = b.run_id AND a.key = b.key
  WHERE a.n > coalesce(b.n, 0) AND a.run_id IN (SELECT run_id FROM u WHERE report = 'job3')
  UNION ALL
  SELECT run_id, 'hourly_exceeds_total', NULL FROM (
    SELECT run_id, sum(n) FILTER (WHERE report = 'job2') AS s2, sum(n) FILTER (WHERE report = 'job3') AS s3
    FROM u WHERE report IN ('job2', 'job3') GROUP BY run_id) WHERE s2 > s3
  UNION ALL
  SELECT run_id, 'ranked_differs', NULL FROM (
    SELECT run_id FROM u WHERE report IN ('job2', 'job2a') GROUP BY run_id HAVING count(DISTINCT report) = 2) both_r
  WHERE EXISTS (
    (SELECT text FROM u WHERE u.run_id = both_r.run_id AND report = 'job2'
     EXCEPT SELECT text FROM u WHERE u.run_id = both_r.run_id AND report = 'job2a')
    UNION ALL
    (SELECT text FROM u WHERE u.run_id = both_r.run_id AND report = 'job2a'
     EXCEPT SELECT text FROM u WHERE u.run_id = both_r.run_id AND report = 'job2'))
  UNION ALL
  SELECT run_id, 'negative_count', report FROM u WHERE n < 0
)
SELECT DISTINCT run_id, "check", detail FROM c"""
)

EVENT_TABLE_BUILD_SQL = (
    EVENTS_CTE + "SELECT line_id, file_id, host, log_date, line_no, time_text, thread, level, logger, message FROM ev"
)

INCREMENTAL_EVENT_INGEST_SQL = EVENT_TABLE_BUILD_SQL

DAILY_REPORT_UPSERT_SQL = REPORT_SUITE_BY_DAY_SQL

STREAM_LEVEL_COUNTS_SQL = LEVEL_REPORT_SQL

STREAM_HOURLY_COUNTS_BY_DAY_SQL = (
    EVENTS_CTE + "SELECT log_date, hour_i AS hour, level, count(*) AS n FROM vev WHERE log_date IS NOT NULL GROUP BY ALL"
)

STREAM_ERROR_ALERTS_SQL = ERROR_BURST_MINUTES_SQL

STREAM_DEDUP_LINES_SQL = "SELECT DISTINCT ON (line_id) line_id, file_id, line_no, value FROM log_lines"

STREAM_EVENT_INGEST_SQL = EVENT_TABLE_BUILD_SQL

STREAM_INGEST_HEALTH_SQL = (
    EVENTS_CTE
    + f", h AS (SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_lines, "
    + f"count(*) FILTER (WHERE NOT regexp_matches(value, '{GRAMMAR_RE2}')) AS n_unparsed FROM coll "
    + "WHERE received_at IS NOT NULL GROUP BY 1) "
    + "SELECT window_start, n_lines, n_unparsed, CAST(n_unparsed AS DOUBLE) / n_lines AS unparsed_share FROM h"
)

STREAM_HOST_LAST_SEEN_SQL = (
    "SELECT host, max(received_at) AS last_received_at, count(DISTINCT line_id) AS n_lines "
    + "FROM log_lines WHERE received_at IS NOT NULL GROUP BY host"
)

STREAM_REPORT_SUITE_SQL = REPORT_SUITE_SQL

HOST_SILENCE_GAPS_SQL = (
    EVENTS_CTE
    + """, t AS (
  SELECT host, log_date,
         CAST(substr(time_text, 1, 2) AS BIGINT) * 3600000 + CAST(substr(time_text, 4, 2) AS BIGINT) * 60000
         + CAST(substr(time_text, 7, 2) AS BIGINT) * 1000 + CAST(substr(time_text, 10, 3) AS BIGINT) AS ms
  FROM vev WHERE log_date IS NOT NULL
),
g AS (
  SELECT host, log_date, lag(ms) OVER (PARTITION BY host, log_date ORDER BY ms) AS s, ms AS e FROM t
),
r AS (
  SELECT host, log_date, e - s AS gap_ms, s, e,
         row_number() OVER (PARTITION BY host, log_date ORDER BY e - s DESC, s ASC) AS rn
  FROM g WHERE s IS NOT NULL AND e > s
)
SELECT host, log_date, gap_ms,
       printf('%02d:%02d:%02d.%03d', s // 3600000, s % 3600000 // 60000, s % 60000 // 1000, s % 1000) AS gap_start,
       printf('%02d:%02d:%02d.%03d', e // 3600000, e % 3600000 // 60000, e % 60000 // 1000, e % 1000) AS gap_end
FROM r WHERE rn = 1"""
)

WRAPPING_INTERVAL_REPORT_SQL = (
    EVENTS_CTE
    + r"SELECT level, count(*) AS n FROM vev WHERE regexp_matches(message, '[\w]+') "
    + "AND (time_text > '22:00:00.000' OR time_text < '06:00:00.000') GROUP BY level"
)

# A trace header or "Caused by:" line, with Java's \s spelled out.
EXCEPTION_RE2 = (
    r"^[ \t\n\x0B\f\r]*(?:Caused[ \t\n\x0B\f\r]by:[ \t\n\x0B\f\r])?"
    r"([A-Za-z_$][\w$]*(?:\.[A-Za-z_$][\w$]*)+)(?::|[ \t\n\x0B\f\r]*$)"
)

STACK_TRACE_SUMMARY_SQL = (
    EVENTS_CTE
    + f""", marked AS (
  SELECT c.*, e.line_id AS event_id,
         e.line_id IS NULL AND regexp_matches(c.value, '{EXCEPTION_RE2}') AS is_exception,
         regexp_extract(c.value, '{EXCEPTION_RE2}', 1) AS exception_class
  FROM coll c LEFT JOIN ev e ON c.line_id = e.line_id),
attached AS (
  SELECT exception_class, is_exception,
         last_value(event_id IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no, line_id) AS owner
  FROM marked)
SELECT e.logger, e.level, exception_class, count(*) AS n, count(DISTINCT owner) AS n_events
FROM attached LEFT JOIN ev e ON owner = e.line_id WHERE is_exception GROUP BY ALL"""
)

TIMED_CTE = EVENTS_CTE + """, timed AS (
  SELECT line_id, CAST(CAST(log_date AS VARCHAR) || ' ' || time_text AS TIMESTAMP) AS log_time FROM vev
  WHERE log_date IS NOT NULL)"""

MERGED_TIMELINE_SQL = (
    TIMED_CTE
    + """, carried AS (
  SELECT c.*, last_value(t.log_time IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no, c.line_id) AS log_time
  FROM coll c LEFT JOIN timed t ON c.line_id = t.line_id)
SELECT row_number() OVER (ORDER BY log_time NULLS LAST, host, file_id, line_no, line_id) AS position,
       log_time, host, line_id, value FROM carried"""
)

ERROR_CONTEXT_LINES_SQL = (
    EVENTS_CTE
    + r""", marked AS (
  SELECT line_id, file_id, line_no, value,
         line_id IN (SELECT line_id FROM ev WHERE level = 'ERROR' AND regexp_matches(message, '[\w]+')) AS is_hit
  FROM coll),
near AS (
  SELECT *, bool_or(is_hit) OVER (PARTITION BY file_id ORDER BY line_no, line_id
                                  ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS shown FROM marked)
SELECT line_id, file_id, line_no, value, is_hit FROM near WHERE shown"""
)

ERROR_EPISODES_SQL = (
    TIMED_CTE
    + """, errors AS (SELECT host, logger, log_time FROM timed JOIN ev USING (line_id) WHERE level = 'ERROR'),
gaps AS (
  SELECT *, coalesce(log_time - lag(log_time) OVER h > INTERVAL 5 MINUTE, true) AS opens
  FROM errors WINDOW h AS (PARTITION BY host ORDER BY log_time, logger)),
numbered AS (
  SELECT host, logger, log_time, sum(opens::INT) OVER (PARTITION BY host ORDER BY log_time) AS episode FROM gaps),
per_logger AS (
  SELECT host, episode, logger, min(log_time) AS a, max(log_time) AS b, count(*) AS k FROM numbered GROUP BY ALL)
SELECT host, min(a) AS start_time, max(b) AS end_time, CAST(sum(k) AS BIGINT) AS n,
       first(logger ORDER BY k DESC, logger) AS top_logger
FROM per_logger GROUP BY host, episode"""
)

FIRST_SEEN_ERROR_MESSAGES_SQL = (
    EVENTS_CTE
    + """, t AS (
  SELECT regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS template, log_date
  FROM ev WHERE level = 'ERROR' AND log_date IS NOT NULL),
f AS (SELECT *, min(log_date) OVER (PARTITION BY template) AS first_date FROM t)
SELECT template, first_date, count(*) FILTER (WHERE log_date = first_date) AS n_first_day, count(*) AS n
FROM f GROUP BY ALL"""
)

LOGGER_ERROR_RATE_CHANGE_SQL = (
    EVENTS_CTE
    + """, d AS (
  SELECT logger, log_date, count(*) AS n_events, count(*) FILTER (WHERE level = 'ERROR') AS n_error,
         n_error / n_events AS error_share
  FROM ev WHERE log_date IS NOT NULL GROUP BY ALL),
u AS (
  SELECT *, avg(error_share) OVER (PARTITION BY logger ORDER BY log_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    AS usual_share FROM d)
SELECT *, coalesce(error_share - 2 * usual_share > 1e-9, false) AS jumped FROM u"""
)

"""Reference SQL (DuckDB dialect) for the coverage jobs of :mod:`cohortpulse.plans.coverage`."""

from cohortpulse.plans.files_sql import CATALOG_CTE, STAMPED_CTE
from cohortpulse.plans.phone_sql import SENSOR_CTE
from cohortpulse.sources.tables import PHONE_TABLES

OFFSET_TEXT = ("printf('%s%02d%02d', CASE WHEN {m} < 0 THEN '-' ELSE '+' END, abs({m}) // 60, abs({m}) % 60)")

BIN_CLOCK_SQL = "WITH " + SENSOR_CTE.format(table="phone_motion") + """,
b AS (
    SELECT study, subject, date_trunc('hour', local_ts) AS bin_start,
           CAST(date_diff('minute', ts, local_ts) AS INTEGER) AS off, x, y, z
    FROM valid_phone_motion WHERE stream = 'accelerometer'
)
SELECT study, subject, bin_start, """ + OFFSET_TEXT.format(m="off") + """ AS UTC_offset,
       count(*) AS rows, count(x) AS x_count, count(y) AS y_count, count(z) AS z_count
FROM b GROUP BY study, subject, bin_start, off"""

BIN_WEEKS_SQL = "WITH " + SENSOR_CTE.format(table="phone_motion") + """,
b AS (
    SELECT study, subject, CAST(local_ts AS DATE) - CAST(dayofweek(CAST(local_ts AS DATE)) + 1 AS INTEGER) AS week_label, x, y, z
    FROM valid_phone_motion WHERE stream = 'accelerometer'
)
SELECT study, subject, week_label, count(*) AS rows, count(x) AS x_count, count(y) AS y_count,
       count(z) AS z_count
FROM b GROUP BY ALL"""

BIN_CALENDAR_SQL = "WITH " + SENSOR_CTE.format(table="phone_events") + """,
b AS (SELECT study, subject, CAST(local_ts AS DATE) AS d, battery FROM valid_phone_events)
SELECT study, subject, f.frequency, CAST(date_trunc(f.frequency, d) AS DATE) AS bin_start,
       count(*) AS n, count(battery) AS battery_count
FROM b, (SELECT unnest(['month', 'quarter', 'year']) AS frequency) f
GROUP BY ALL"""

RESAMPLE_DENSE_SQL = "WITH " + SENSOR_CTE.format(table="phone_calls") + """,
counts AS (
    SELECT study, subject, date_trunc('hour', ts) AS bin_utc, count(*) AS n FROM valid_phone_calls GROUP BY ALL
),
spans AS (SELECT study, subject, min(bin_utc) AS lo, max(bin_utc) AS hi FROM counts GROUP BY ALL),
spine AS (SELECT study, subject, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bin_utc FROM spans),
dense AS (
    SELECT s.study, s.subject, s.bin_utc, coalesce(c.n, 0) AS n,
           timezone('America/New_York', timezone('UTC', s.bin_utc)) AS bin_local
    FROM spine s LEFT JOIN counts c USING (study, subject, bin_utc)
)
SELECT study, subject, bin_utc, bin_local,
       """ + OFFSET_TEXT.format(m="CAST(date_diff('minute', bin_utc, bin_local) AS INTEGER)") + """ AS UTC_offset, n
FROM dense"""


def missing_percent_sql(keys: str, where: str, ctes: str = SENSOR_CTE.format(table="phone_motion"),
                        source: str = "valid_phone_motion") -> str:
    """Missing percentage per ``keys`` and frequency, exact half-even rounding."""
    return f"""WITH {ctes},
secs AS (
    SELECT DISTINCT {keys}, CAST(epoch(date_trunc('second', ts)) AS BIGINT) AS s, CAST(local_ts AS DATE) AS d
    FROM {source} WHERE {where}
),
idx AS (
    SELECT {keys}, f.frequency,
        CASE f.frequency
            WHEN 'second' THEN s WHEN 'minute' THEN s // 60 WHEN 'hour' THEN s // 3600
            WHEN 'day' THEN CAST(d - DATE '1970-01-01' AS BIGINT)
            WHEN 'week' THEN CAST((d - CAST(dayofweek(d) + 1 AS INTEGER)) - DATE '1970-01-03' AS BIGINT) // 7
            WHEN 'month' THEN year(d) * 12 + month(d) - 1
            WHEN 'quarter' THEN year(d) * 4 + (month(d) - 1) // 3
            ELSE year(d) END AS i
    FROM secs, (SELECT unnest(['second', 'minute', 'hour', 'day', 'week', 'month', 'quarter', 'year'])
                AS frequency) f
),
stats AS (
    SELECT {keys}, frequency, CAST(count(DISTINCT i) AS HUGEINT) AS occ,
           CAST(max(i) - min(i) + 1 AS HUGEINT) AS span
    FROM idx GROUP BY ALL
),
q AS (SELECT *, ((span - occ) * 100000) // span AS q, ((span - occ) * 100000) % span AS r FROM stats)
SELECT {keys}, frequency,
       CAST(q + CASE WHEN 2 * r > span THEN 1 WHEN 2 * r = span AND q % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 1000
       AS missing_pct
FROM q"""


MISSING_PERCENT_SQL = missing_percent_sql("study, subject", "stream = 'accelerometer'")

FREQUENCY_COLUMNS = ",\n".join(f"       max(missing_pct) FILTER (frequency = '{f}') AS missing_{f}"
                               for f in ("second", "minute", "hour", "day", "week", "month", "quarter", "year"))

EXPORT_COVERAGE_SQL = "WITH m AS (" + missing_percent_sql(
    "study, subject, stream", "stream IN ('accelerometer', 'gyro', 'magnetometer')") + f""")
SELECT study, subject, stream AS assessment,
{FREQUENCY_COLUMNS}
FROM m GROUP BY study, subject, stream"""

POOLED_CTES = ",".join([*(SENSOR_CTE.format(table=t) for t in PHONE_TABLES), CATALOG_CTE, STAMPED_CTE]) + """,
pooled AS (
""" + " UNION ALL ".join(f"SELECT study, subject, ts, local_ts FROM valid_{t}" for t in PHONE_TABLES) + """
    UNION ALL SELECT study, subject, ts, timezone('America/New_York', timezone('UTC', ts)) FROM stamped
)"""

COVERAGE_BY_SUBJECT_SQL = "WITH m AS (" + missing_percent_sql("study, subject", "true", POOLED_CTES, "pooled") + f""")
SELECT study, subject,
{FREQUENCY_COLUMNS}
FROM m GROUP BY study, subject"""

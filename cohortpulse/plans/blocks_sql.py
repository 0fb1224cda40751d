"""Reference SQL (DuckDB dialect) for the building-block jobs of :mod:`cohortpulse.plans.blocks`."""

from cohortpulse.plans import phone_sql
from cohortpulse.plans.phone_sql import CONSENTS_CTE, SENSOR_CTE, _gaps, _prefix

CONSENT_DATES_SQL = "WITH " + CONSENTS_CTE + "\nSELECT study, subject, consent_date FROM consents"

CONSENT_EXCLUSIONS_SQL = "WITH " + CONSENTS_CTE + r"""
SELECT f.study, f.subject, f.line_no, f.consent_raw,
       CASE WHEN f.consent_raw IS NULL OR regexp_matches(f.consent_raw, '^\s*$') THEN 'blank' ELSE 'invalid' END AS reason
FROM first_listing f
WHERE NOT EXISTS (SELECT 1 FROM consents c WHERE c.study = f.study AND c.subject = f.subject)"""

STUDY_CALENDAR_SQL = _prefix("phone_events") + """
done AS (SELECT study, subject, stream, ts, local_ts, day, weekday, timeofday, UTC_offset FROM calo)
SELECT * FROM done"""

LOCALIZE_TIME_SQL = "WITH " + SENSOR_CTE.format(table="phone_calls") + """
SELECT study, subject, device_id, ts, local_ts,
       printf('%s%02d%02d', CASE WHEN date_diff('minute', ts, local_ts) < 0 THEN '-' ELSE '+' END,
              abs(date_diff('minute', ts, local_ts)) // 60, abs(date_diff('minute', ts, local_ts)) % 60) AS UTC_offset
FROM valid_phone_calls"""

CONSENT_JOIN_SQL = "WITH " + CONSENTS_CTE + "," + SENSOR_CTE.format(table="phone_calls") + """
SELECT v.study, v.subject, v.device_id, v.ts, c.consent_date
FROM valid_phone_calls v JOIN consents c ON v.study = c.study AND v.subject = c.subject"""

COUNT_PER_SECOND_SQL = _prefix("phone_radio") + """
done AS (SELECT study, subject, stream, day, weekday, timeofday, UTC_offset, count(*) AS n FROM calo GROUP BY ALL)
SELECT * FROM done"""

DAILY_SUM_SQL = _prefix("phone_events", "WHERE v.stream = 'ios_log'") + """
done AS (
    SELECT study, subject, day, weekday, UTC_offset,
           CAST(round_even(sum(CAST(battery AS DECIMAL(38, 18))), 3) AS DOUBLE) AS battery_sum,
           CAST(round_even(sum(CAST(memory AS DECIMAL(38, 18))), 3) AS DOUBLE) AS memory_sum,
           count(*) AS rows
    FROM calo GROUP BY ALL)
SELECT * FROM done"""

DAILY_MEAN_SQL = _prefix("phone_radio", "WHERE v.stream = 'bluetooth'") + """
done AS (SELECT study, subject, day, weekday, UTC_offset, avg(rssi) AS mean_rssi FROM calo GROUP BY ALL)
SELECT * FROM done"""

CATEGORY_COUNTS_SQL = _prefix("phone_events", "WHERE v.stream IN ('proximity', 'reachability')") + """
observed AS (SELECT DISTINCT study, subject, stream, day, weekday, UTC_offset FROM calo),
required AS (
    SELECT 'proximity' AS stream, unnest(['NearUser', 'NotNearUser']) AS label
    UNION ALL SELECT 'reachability', unnest(['cellular', 'unreachable', 'wifi'])
),
counted AS (
    SELECT study, subject, stream, day, weekday, UTC_offset, event AS label, count(*) AS n
    FROM calo WHERE event IS NOT NULL GROUP BY ALL
),
zeros AS (
    SELECT o.*, r.label, 0 AS n FROM observed o JOIN required r USING (stream)
    WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.study = o.study AND c.subject = o.subject
                      AND c.stream = o.stream AND c.day = o.day AND c.UTC_offset = o.UTC_offset
                      AND c.label = r.label)
)
SELECT * FROM counted UNION ALL BY NAME SELECT * FROM zeros"""

DISTINCT_COUNTS_SQL = _prefix("phone_radio", "WHERE v.stream = 'bluetooth'") + """
per_second AS (
    SELECT study, subject, day, weekday, UTC_offset, timeofday,
           count(DISTINCT hashed_mac) AS macs, count(DISTINCT rssi) AS rssis
    FROM calo GROUP BY ALL
),
done AS (
    SELECT study, subject, day, weekday, UTC_offset, sum(macs) AS mac_second_sum, sum(rssis) AS rssi_second_sum
    FROM per_second GROUP BY ALL)
SELECT * FROM done"""

CATEGORY_STATS_SQL = _prefix("phone_calls") + """
done AS (
    SELECT study, subject, day, weekday, UTC_offset, call_type,
           count(duration_in_seconds) AS n, min(duration_in_seconds) AS min, max(duration_in_seconds) AS max,
           sum(duration_in_seconds) AS sum, avg(duration_in_seconds) AS mean,
           var_samp(duration_in_seconds) AS var_samp
    FROM calo WHERE call_type IS NOT NULL GROUP BY ALL)
SELECT * FROM done"""

POOL_DEVICES_SQL = "WITH " + SENSOR_CTE.format(table="phone_motion") + """
SELECT study, subject, stream, count(DISTINCT device_id) AS devices, count(*) AS rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid_phone_motion GROUP BY ALL"""

CUSTOM_SUMMARY_SQL = _prefix("phone_radio", "WHERE v.stream = 'wifi'") + """
daily AS (
    SELECT study, subject, 'phone' AS datatype, 'wifiScans' AS category, day, weekday, UTC_offset,
           count(*) AS scans, max(rssi) AS strongest_rssi, count(DISTINCT hashed_mac) AS networks
    FROM calo GROUP BY ALL
),""" + _gaps("study, subject, datatype, category",
              "NULL AS scans, NULL AS strongest_rssi, NULL AS networks")

DAY_RANGE_SQL = _prefix("phone_motion", "WHERE v.stream IN ('accelerometer', 'gyro', 'magnetometer')") + """
daily AS (
    SELECT study, subject, stream, day, weekday, UTC_offset, count(*) AS data_points
    FROM calo GROUP BY ALL
),""" + _gaps("study, subject, stream", "NULL::BIGINT AS data_points").replace(
    "SELECT * FROM daily UNION ALL BY NAME SELECT * FROM gaps",
    "SELECT * FROM (SELECT * FROM daily UNION ALL BY NAME SELECT * FROM gaps) WHERE day BETWEEN 1 AND 30")

# A rerun of the motion reports for days 1-10 leaves exactly those rows.
REPLACE_REPORTS_SQL = DAY_RANGE_SQL.replace("WHERE day BETWEEN 1 AND 30", "WHERE day BETWEEN 1 AND 10")

LABEL_REPORT_SQL = phone_sql.POWER_STATE_DAILY_SQL.replace(
    "SELECT * FROM daily UNION ALL BY NAME SELECT * FROM gaps", """
, report AS (SELECT * FROM daily UNION ALL BY NAME SELECT * FROM gaps)
SELECT NULL::VARCHAR AS reftime, day, NULL::VARCHAR AS timeofday, weekday, study, subject, 'phone' AS datatype,
       'powerState' AS category, UTC_offset, idle, not_idle, shutdown, power_connected, power_disconnected,
       screen_off, screen_on, charging, "full", locked, unlocked, unplugged, other_events
FROM report""")

"""Reference SQL (DuckDB dialect) for the phone reports, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names.  They restate the report rules row by row in plain
SQL; the Spark plans in :mod:`cohortpulse.plans.phone` are tested against them.
"""

# Consent dates: the first listing of each subject decides.
CONSENTS_CTE = r"""
first_listing AS (
    SELECT s.study, s.subject_id AS subject, s.line_no, s.consent AS consent_raw
    FROM consent_sheet s
    JOIN (SELECT study, subject_id, min(line_no) AS m FROM consent_sheet
          WHERE subject_id IS NOT NULL GROUP BY study, subject_id) f
      ON s.study = f.study AND s.subject_id = f.subject_id AND s.line_no = f.m
),
consents AS (
    SELECT study, subject,
           CAST(try_strptime(regexp_replace(consent_raw, '^\s+', ''), '%Y-%m-%d') AS DATE) AS consent_date
    FROM first_listing
    WHERE regexp_matches(regexp_replace(consent_raw, '^\s+', ''), '^\d{4}-\d{2}-\d{2}$')
      AND try_strptime(regexp_replace(consent_raw, '^\s+', ''), '%Y-%m-%d') IS NOT NULL
)"""

# Usable rows of a phone table with the path fields and the UTC time.
SENSOR_CTE = r"""
split_{table} AS (
    SELECT *, string_split(path, '/') AS p,
           regexp_replace(utc_time, '^\s+', '') AS lt
    FROM {table}
),
obs_{table} AS (
    SELECT *, p[4] AS study, p[5] AS subject, p[8] AS device_id, p[9] AS stream, p[10] AS file_name,
           CASE WHEN regexp_matches(lt, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?$')
                THEN TRY_CAST(regexp_replace(lt, '(\.\d{{3}})\d+$', '\1') AS TIMESTAMP) END AS ts
    FROM split_{table}
    WHERE path NOT LIKE '%/.%' AND len(p) = 10 AND p[1] = '' AND p[2] = 'data'
      AND p[6] = 'phone' AND p[7] = 'raw'
      AND regexp_matches(p[10], '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}_\d{{2}}_\d{{2}}\.(csv|csv\.gz)$')
),
valid_{table} AS (
    SELECT * EXCLUDE (p, lt),
           timezone('America/New_York', timezone('UTC', ts)) AS local_ts
    FROM obs_{table} WHERE ts IS NOT NULL
)"""

# Calendar of consented observations.
CALENDAR_CTE = r"""
cal AS (
    SELECT v.*, c.consent_date,
           CAST(CAST(v.local_ts AS DATE) - c.consent_date + 1 AS INTEGER) AS day,
           CAST(isodow(CAST(v.local_ts AS DATE)) AS INTEGER) AS weekday,
           strftime(v.local_ts, '%H:%M:%S') AS timeofday,
           CAST(date_diff('minute', v.ts, v.local_ts) AS INTEGER) AS offset_min
    FROM valid_{table} v JOIN consents c ON v.study = c.study AND v.subject = c.subject
    {where}
),
calo AS (
    SELECT *, printf('%s%02d%02d', CASE WHEN offset_min < 0 THEN '-' ELSE '+' END,
                     abs(offset_min) // 60, abs(offset_min) % 60) AS UTC_offset
    FROM cal
)"""


def _gaps(keys: str, measures: str) -> str:
    """Gap rows per report: days 1..max(day) without a daily row."""
    on = " AND ".join(f"d.{k} = g.{k}" for k in keys.split(", "))
    return f"""
spans AS (SELECT {keys}, max(day) AS m FROM daily GROUP BY {keys} HAVING max(day) >= 1),
spine AS (SELECT {keys}, CAST(unnest(generate_series(1, m)) AS INTEGER) AS day FROM spans),
gaps AS (
    SELECT g.*, NULL::INTEGER AS weekday, NULL::VARCHAR AS UTC_offset, {measures}
    FROM spine g WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE {on} AND d.day = g.day)
)
SELECT * FROM daily UNION ALL BY NAME SELECT * FROM gaps"""


def exact_var3(col: str) -> str:
    """Sample variance rounded half-even to 3 places, in exact integer arithmetic
    on values scaled to 6 decimals."""
    x = f"CAST(round({col} * 1000000) AS HUGEINT)"
    n = f"CAST(count({col}) AS HUGEINT)"
    num = f"(({n} * sum({x} * {x}) - sum({x}) * sum({x})) * 1000)"
    den = f"({n} * ({n} - 1) * CAST(1000000000000 AS HUGEINT))"
    q = f"({num} // {den})"
    r = f"({num} % {den})"
    return (f"CASE WHEN count({col}) >= 2 THEN CAST({q} + CASE WHEN 2 * {r} > {den} THEN 1 "
            f"WHEN 2 * {r} = {den} AND {q} % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 1000 END")


def _prefix(table: str, where: str = "") -> str:
    return ("WITH " + CONSENTS_CTE + "," + SENSOR_CTE.format(table=table) + ","
            + CALENDAR_CTE.format(table=table, where=where) + ",")


MOTION_DAILY_SQL = _prefix("phone_motion", "WHERE v.stream IN ('accelerometer', 'gyro', 'magnetometer')") + """
daily AS (
    SELECT study, subject, stream, day, weekday, UTC_offset, count(*) AS data_points
    FROM calo GROUP BY ALL
),""" + _gaps("study, subject, stream", "NULL::BIGINT AS data_points")

APP_LOG_DAILY_SQL = _prefix("phone_events", "WHERE v.stream = 'app_log'") + """
daily AS (
    SELECT study, subject, day, weekday, UTC_offset, count(*) AS events FROM calo GROUP BY ALL
),""" + _gaps("study, subject", "NULL::BIGINT AS events")

CALLS_DAILY_SQL = _prefix("phone_calls") + """
daily AS (
    SELECT study, subject, day, weekday, UTC_offset,
      count(*) FILTER (call_type = 'Incoming Call') AS incoming_call_counts,
      count(*) FILTER (call_type = 'Outgoing Call') AS outgoing_call_counts,
      count(*) FILTER (call_type = 'Missed Call') AS missed_call_counts,
      coalesce(min(duration_in_seconds) FILTER (call_type = 'Incoming Call'), 0) AS incoming_call_duration_in_seconds_min,
      coalesce(max(duration_in_seconds) FILTER (call_type = 'Incoming Call'), 0) AS incoming_call_duration_in_seconds_max,
      coalesce(sum(duration_in_seconds) FILTER (call_type = 'Incoming Call'), 0) AS incoming_call_duration_in_seconds_sum,
      coalesce(round_even(sum(duration_in_seconds) FILTER (call_type = 'Incoming Call')
               / count(duration_in_seconds) FILTER (call_type = 'Incoming Call'), 3), 0) AS incoming_call_duration_in_seconds_mean,
      coalesce(min(duration_in_seconds) FILTER (call_type = 'Outgoing Call'), 0) AS outgoing_call_duration_in_seconds_min,
      coalesce(max(duration_in_seconds) FILTER (call_type = 'Outgoing Call'), 0) AS outgoing_call_duration_in_seconds_max,
      coalesce(sum(duration_in_seconds) FILTER (call_type = 'Outgoing Call'), 0) AS outgoing_call_duration_in_seconds_sum,
      coalesce(round_even(sum(duration_in_seconds) FILTER (call_type = 'Outgoing Call')
               / count(duration_in_seconds) FILTER (call_type = 'Outgoing Call'), 3), 0) AS outgoing_call_duration_in_seconds_mean,
      count(DISTINCT hashed_phone_number) FILTER (call_type = 'Incoming Call') AS incoming_call_unique_numbers,
      count(DISTINCT hashed_phone_number) FILTER (call_type = 'Outgoing Call') AS outgoing_call_unique_numbers,
      count(DISTINCT hashed_phone_number) FILTER (call_type = 'Missed Call') AS missed_call_unique_numbers
    FROM calo GROUP BY study, subject, day, weekday, UTC_offset
),""" + _gaps("study, subject", ", ".join(
    f"NULL AS {c}" for c in (
        "incoming_call_counts", "outgoing_call_counts", "missed_call_counts",
        "incoming_call_duration_in_seconds_min", "incoming_call_duration_in_seconds_max",
        "incoming_call_duration_in_seconds_sum", "incoming_call_duration_in_seconds_mean",
        "outgoing_call_duration_in_seconds_min", "outgoing_call_duration_in_seconds_max",
        "outgoing_call_duration_in_seconds_sum", "outgoing_call_duration_in_seconds_mean",
        "incoming_call_unique_numbers", "outgoing_call_unique_numbers", "missed_call_unique_numbers")))

TEXTS_DAILY_SQL = _prefix("phone_texts") + r"""
lens AS (
    SELECT *, CASE WHEN regexp_matches(message_length, '^\s*\d+\s*$')
                   THEN TRY_CAST(regexp_replace(message_length, '\s', '', 'g') AS BIGINT) END AS len
    FROM calo
),
daily AS (
    SELECT study, subject, day, weekday, UTC_offset,
      count(*) FILTER (sent_vs_received = 'sent SMS') AS sent_sms_counts,
      count(*) FILTER (sent_vs_received = 'sent MMS') AS sent_mms_counts,
      count(*) FILTER (sent_vs_received IN ('sent SMS', 'sent MMS')) AS sent_total_counts,
      count(*) FILTER (sent_vs_received = 'received SMS') AS received_sms_counts,
      count(*) FILTER (sent_vs_received = 'received MMS') AS received_mms_counts,
      count(*) FILTER (sent_vs_received IN ('received SMS', 'received MMS')) AS received_total_counts,
      count(DISTINCT hashed_phone_number) FILTER (sent_vs_received IN ('sent SMS', 'sent MMS')) AS sent_total_unique_numbers,
      count(DISTINCT hashed_phone_number) FILTER (sent_vs_received IN ('received SMS', 'received MMS')) AS received_total_unique_numbers,
      coalesce(min(len) FILTER (sent_vs_received IN ('sent SMS', 'sent MMS')), 0) AS sent_total_message_length_min,
      coalesce(max(len) FILTER (sent_vs_received IN ('sent SMS', 'sent MMS')), 0) AS sent_total_message_length_max,
      coalesce(sum(len) FILTER (sent_vs_received IN ('sent SMS', 'sent MMS')), 0) AS sent_total_message_length_sum,
      coalesce(round_even(sum(len) FILTER (sent_vs_received IN ('sent SMS', 'sent MMS'))
               / count(len) FILTER (sent_vs_received IN ('sent SMS', 'sent MMS')), 3), 0) AS sent_total_message_length_mean,
      coalesce(min(len) FILTER (sent_vs_received IN ('received SMS', 'received MMS')), 0) AS received_total_message_length_min,
      coalesce(max(len) FILTER (sent_vs_received IN ('received SMS', 'received MMS')), 0) AS received_total_message_length_max,
      coalesce(sum(len) FILTER (sent_vs_received IN ('received SMS', 'received MMS')), 0) AS received_total_message_length_sum,
      coalesce(round_even(sum(len) FILTER (sent_vs_received IN ('received SMS', 'received MMS'))
               / count(len) FILTER (sent_vs_received IN ('received SMS', 'received MMS')), 3), 0) AS received_total_message_length_mean
    FROM lens GROUP BY study, subject, day, weekday, UTC_offset
),""" + _gaps("study, subject", ", ".join(
    f"NULL AS {d}_{c}" for d in ("sent", "received")
    for c in ("sms_counts", "mms_counts", "total_counts", "total_unique_numbers",
              "total_message_length_min", "total_message_length_max",
              "total_message_length_sum", "total_message_length_mean")))

BLUETOOTH_DAILY_SQL = _prefix("phone_radio", "WHERE v.stream = 'bluetooth'") + """
daily AS (
    SELECT study, subject, day, weekday, UTC_offset,
           count(DISTINCT hashed_mac) AS num_of_unique_hashed_MAC, count(DISTINCT rssi) AS num_of_unique_RSSI
    FROM calo GROUP BY ALL
),""" + _gaps("study, subject", "NULL AS num_of_unique_hashed_MAC, NULL AS num_of_unique_RSSI")

WIFI_DAILY_SQL = _prefix("phone_radio", "WHERE v.stream = 'wifi'") + """
daily AS (
    SELECT study, subject, day, weekday, UTC_offset,
           count(DISTINCT hashed_mac) AS num_of_unique_hashed_MAC, count(DISTINCT rssi) AS num_of_unique_RSSI,
           count(DISTINCT frequency) AS num_of_unique_frequency
    FROM calo GROUP BY ALL
),""" + _gaps("study, subject", "NULL AS num_of_unique_hashed_MAC, NULL AS num_of_unique_RSSI, "
              "NULL AS num_of_unique_frequency")

PROXIMITY_DAILY_SQL = _prefix("phone_events", "WHERE v.stream = 'proximity'") + """
daily AS (
    SELECT study, subject, day, weekday, UTC_offset,
           count(*) FILTER (event = 'NearUser') AS NearUser, count(*) FILTER (event = 'NotNearUser') AS NotNearUser
    FROM calo GROUP BY ALL
),""" + _gaps("study, subject", "NULL AS NearUser, NULL AS NotNearUser")

REACHABILITY_DAILY_SQL = _prefix("phone_events", "WHERE v.stream = 'reachability'") + """
daily AS (
    SELECT study, subject, day, weekday, UTC_offset,
           count(*) FILTER (event = 'cellular') AS cellular, count(*) FILTER (event = 'unreachable') AS unreachable,
           count(*) FILTER (event = 'wifi') AS wifi
    FROM calo GROUP BY ALL
),""" + _gaps("study, subject", "NULL AS cellular, NULL AS unreachable, NULL AS wifi")

POWER_STATE_DAILY_SQL = _prefix("phone_events", "WHERE v.stream = 'power_state'") + """
others AS (
    SELECT study, subject, day, UTC_offset, map_from_entries(list(struct_pack(k := event, v := n))) AS other_events
    FROM (SELECT study, subject, day, UTC_offset, event, count(*) AS n FROM calo
          WHERE event IS NOT NULL AND event NOT IN (
            'Device Idle (Doze) state change signal received; device in idle state.',
            'Device Idle (Doze) state change signal received; device not in idle state.',
            'Device shut down signal received', 'Power connected', 'Power disconnected',
            'Screen turned off', 'Screen turned on', 'Charging', 'Full', 'Locked', 'Unlocked', 'Unplugged')
          GROUP BY ALL)
    GROUP BY ALL
),
counts AS (
    SELECT study, subject, day, weekday, UTC_offset,
      count(*) FILTER (event = 'Device Idle (Doze) state change signal received; device in idle state.') AS idle,
      count(*) FILTER (event = 'Device Idle (Doze) state change signal received; device not in idle state.') AS not_idle,
      count(*) FILTER (event = 'Device shut down signal received') AS shutdown,
      count(*) FILTER (event = 'Power connected') AS power_connected,
      count(*) FILTER (event = 'Power disconnected') AS power_disconnected,
      count(*) FILTER (event = 'Screen turned off') AS screen_off,
      count(*) FILTER (event = 'Screen turned on') AS screen_on,
      count(*) FILTER (event = 'Charging') AS charging,
      count(*) FILTER (event = 'Full') AS full,
      count(*) FILTER (event = 'Locked') AS locked,
      count(*) FILTER (event = 'Unlocked') AS unlocked,
      count(*) FILTER (event = 'Unplugged') AS unplugged
    FROM calo GROUP BY ALL
),
daily AS (
    SELECT c.*, coalesce(o.other_events, MAP {}::MAP(VARCHAR, BIGINT)) AS other_events
    FROM counts c LEFT JOIN others o USING (study, subject, day, UTC_offset)
),""" + _gaps("study, subject", ", ".join(
    f"NULL AS {c}" for c in ("idle", "not_idle", "shutdown", "power_connected", "power_disconnected",
                             "screen_off", "screen_on", "charging", "full", "locked", "unlocked",
                             "unplugged", "other_events")))

SURVEY_TIMINGS_DAILY_SQL = _prefix(
    "phone_events", "WHERE v.stream = 'survey_timings' AND v.file_name LIKE '%.csv'") + """
labelled AS (
    SELECT *, CASE WHEN event IS NOT NULL THEN event
                   WHEN question_id IN ('Survey first rendered and displayed to user', 'User hit submit')
                   THEN question_id END AS label
    FROM calo
),
others AS (
    SELECT study, subject, day, UTC_offset, map_from_entries(list(struct_pack(k := label, v := n))) AS event_counts
    FROM (SELECT study, subject, day, UTC_offset, label, count(*) AS n FROM labelled
          WHERE label IS NOT NULL
            AND label NOT IN ('Survey first rendered and displayed to user', 'User hit submit')
          GROUP BY ALL)
    GROUP BY ALL
),
counts AS (
    SELECT study, subject, day, weekday, UTC_offset,
      count(*) FILTER (label = 'Survey first rendered and displayed to user') AS notified,
      count(*) FILTER (label = 'User hit submit') AS submitted
    FROM labelled GROUP BY ALL
),
daily AS (
    SELECT c.*, coalesce(o.event_counts, MAP {}::MAP(VARCHAR, BIGINT)) AS event_counts
    FROM counts c LEFT JOIN others o USING (study, subject, day, UTC_offset)
),""" + _gaps("study, subject", "NULL AS notified, NULL AS submitted, NULL AS event_counts")

IOS_LOG_DAILY_SQL = _prefix("phone_events", "WHERE v.stream = 'ios_log'") + """
others AS (
    SELECT study, subject, day, UTC_offset, map_from_entries(list(struct_pack(k := event, v := n))) AS event_counts
    FROM (SELECT study, subject, day, UTC_offset, event, count(*) AS n FROM calo
          WHERE event IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
stats AS (
    SELECT study, subject, day, weekday, UTC_offset,
      round_even(min(battery), 3) AS battery_min, round_even(max(battery), 3) AS battery_max,
      {battery_var} AS battery_variance,
      round_even(min(memory), 3) AS memory_min, round_even(max(memory), 3) AS memory_max,
      {memory_var} AS memory_variance
    FROM calo GROUP BY ALL
),
daily AS (
    SELECT s.study, s.subject, s.day, s.weekday, s.UTC_offset,
           coalesce(o.event_counts, MAP {}::MAP(VARCHAR, BIGINT)) AS event_counts,
           s.battery_min, s.battery_max, s.battery_variance, s.memory_min, s.memory_max, s.memory_variance
    FROM stats s LEFT JOIN others o USING (study, subject, day, UTC_offset)
),""".replace("{battery_var}", exact_var3("battery")).replace("{memory_var}", exact_var3("memory")) + _gaps(
    "study, subject", "NULL AS event_counts, NULL AS battery_min, NULL AS battery_max, "
              "NULL AS battery_variance, NULL AS memory_min, NULL AS memory_max, NULL AS memory_variance")

MOTION_SECONDS_SQL = _prefix("phone_motion", "WHERE v.stream IN ('accelerometer', 'gyro', 'magnetometer')") + """
daily AS (
    SELECT study, subject, stream, day, weekday, timeofday, UTC_offset, count(*) AS data_points
    FROM calo GROUP BY ALL
),
spans AS (SELECT study, subject, stream, max(day) AS m FROM daily GROUP BY ALL HAVING max(day) >= 1),
spine AS (SELECT study, subject, stream, CAST(unnest(generate_series(1, m)) AS INTEGER) AS day FROM spans),
gaps AS (
    SELECT g.*, NULL::INTEGER AS weekday, NULL::VARCHAR AS timeofday, NULL::VARCHAR AS UTC_offset,
           NULL::BIGINT AS data_points
    FROM spine g WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.study = g.study AND d.subject = g.subject
                                   AND d.stream = g.stream AND d.day = g.day)
)
SELECT * FROM daily UNION ALL BY NAME SELECT * FROM gaps"""

IOS_LOG_SECONDS_SQL = _prefix("phone_events", "WHERE v.stream = 'ios_log'") + """
seconds AS (SELECT DISTINCT study, subject, day, weekday, timeofday, UTC_offset FROM calo),
maps AS (
    SELECT study, subject, day, timeofday, UTC_offset,
           map_from_entries(list(struct_pack(k := event, v := n))) AS event_counts
    FROM (SELECT study, subject, day, timeofday, UTC_offset, event, count(*) AS n FROM calo
          WHERE event IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
stats AS (
    SELECT study, subject, day,
      round_even(min(battery), 3) AS battery_min, round_even(max(battery), 3) AS battery_max,
      {battery_var} AS battery_variance,
      round_even(min(memory), 3) AS memory_min, round_even(max(memory), 3) AS memory_max,
      {memory_var} AS memory_variance
    FROM calo GROUP BY ALL
)
SELECT s.study, s.subject, s.day, s.weekday, s.timeofday, s.UTC_offset,
       coalesce(m.event_counts, MAP {}::MAP(VARCHAR, BIGINT)) AS event_counts,
       t.battery_min, t.battery_max, t.battery_variance, t.memory_min, t.memory_max, t.memory_variance
FROM seconds s LEFT JOIN maps m USING (study, subject, day, timeofday, UTC_offset)
JOIN stats t USING (study, subject, day)""".replace("{battery_var}", exact_var3("battery")).replace(
    "{memory_var}", exact_var3("memory"))

BLUETOOTH_PER_SECOND_DAILY_SQL = _prefix("phone_radio", "WHERE v.stream = 'bluetooth'") + """
per_second AS (
    SELECT study, subject, day, weekday, UTC_offset, timeofday,
           count(DISTINCT hashed_mac) AS macs, count(DISTINCT rssi) AS rssis
    FROM calo GROUP BY ALL
),
daily AS (
    SELECT study, subject, day, weekday, UTC_offset, sum(macs) AS num_of_unique_hashed_MAC,
           sum(rssis) AS num_of_unique_RSSI
    FROM per_second GROUP BY ALL
),""" + _gaps("study, subject", "NULL AS num_of_unique_hashed_MAC, NULL AS num_of_unique_RSSI")

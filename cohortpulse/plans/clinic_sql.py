"""Reference SQL (DuckDB dialect) for the wearable and imaging jobs of :mod:`cohortpulse.plans.clinic`."""

from cohortpulse.plans.files_sql import CATALOG_CTE, INTERVIEW_CTE, SESSION_CTE
from cohortpulse.plans.phone_sql import CONSENTS_CTE, SENSOR_CTE, _gaps

WEARABLE_CTE = r"""
wl AS (SELECT path, line_no, line, string_split(path, '/') AS p FROM wearable_lines),
wf AS (
    SELECT path, p[4] AS study, p[5] AS subject, p[8] AS name, line_no, line, string_split(line, ',') AS f
    FROM wl
    WHERE p[1] = '' AND p[2] = 'data' AND len(p) = 8 AND p[6] = 'actigraphy' AND p[7] = 'raw'
      AND path NOT LIKE '%/.%'
      AND regexp_matches(p[8], '^(\w+_\w+ \w+_\w+_\d{4}-\d{2}-\d{2} \d{2}-\d{2}-\d{2}|\w+__\w+_\d{4}-\d{2}-\d{2} \d{2}-\d{2}-\d{2})\.(csv|csv\.gz)$')
),
ws AS (
    SELECT *, CASE WHEN regexp_matches(f[1], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{3}$')
                   THEN TRY_CAST(substr(f[1], 1, 19) || '.' || substr(f[1], 21, 3) AS TIMESTAMP) END AS local_ts
    FROM wf WHERE line_no > 100
),
samples AS (SELECT * FROM ws WHERE local_ts IS NOT NULL)"""

NUMBER = r"'^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$'"


def _num(i: int, to: str) -> str:
    return f"CASE WHEN regexp_matches(f[{i}], {NUMBER}) THEN TRY_CAST(trim(f[{i}]) AS {to}) END"


SCAN_WEARABLE_CSV_SQL = "WITH " + WEARABLE_CTE + f"""
SELECT path, study, subject, string_split(name, '_')[len(string_split(name, '_')) - 1] AS serial,
       CAST(line_no AS INTEGER) AS line_no, local_ts,
       {_num(2, 'DOUBLE')} AS x, {_num(3, 'DOUBLE')} AS y, {_num(4, 'DOUBLE')} AS z,
       {_num(5, 'DOUBLE')} AS lux, {_num(6, 'INTEGER')} AS button, {_num(7, 'DOUBLE')} AS temp
FROM samples"""

ACTIGRAPHY_DAILY_SQL = "WITH " + CONSENTS_CTE + "," + WEARABLE_CTE + """,
loc AS (
    SELECT s.study, s.subject, 'GENEActiv' AS category, s.local_ts, c.consent_date,
           timezone('UTC', timezone('America/New_York', s.local_ts)) AS utc
    FROM samples s JOIN consents c ON s.study = c.study AND s.subject = c.subject
),
cal AS (
    SELECT *, CAST(CAST(local_ts AS DATE) - consent_date + 1 AS INTEGER) AS day,
           CAST(isodow(CAST(local_ts AS DATE)) AS INTEGER) AS weekday,
           CAST(date_diff('minute', utc, timezone('America/New_York', timezone('UTC', utc))) AS INTEGER) AS m
    FROM loc
),
daily AS (
    SELECT study, subject, category, day, weekday,
           printf('%s%02d%02d', CASE WHEN m < 0 THEN '-' ELSE '+' END, abs(m) // 60, abs(m) % 60) AS UTC_offset,
           count(*) AS data_points
    FROM cal GROUP BY ALL
),""" + _gaps("study, subject, category", "NULL::BIGINT AS data_points")

HEADERS_CTE = r"""
h AS (SELECT DISTINCT ON (path) * FROM imaging_headers ORDER BY path),
firsts AS (
    SELECT study, subject, session_dir, SeriesNumber,
           arg_min(h, path) AS f, max(InstanceNumber) AS frameNum,
           max(RepetitionTime * InstanceNumber / 1000) AS seriesDurationSec
    FROM h WHERE SeriesNumber IS NOT NULL GROUP BY study, subject, session_dir, SeriesNumber
),
typed AS (
    SELECT *, coalesce(f.SeriesDescription, f.ProtocolName) AS seriesDesc,
           CASE WHEN ends_with(coalesce(f.SeriesDescription, f.ProtocolName), 'SBRef') THEN NULL
                WHEN starts_with(coalesce(f.SeriesDescription, f.ProtocolName), 'SMS') THEN 'bold'
                WHEN starts_with(coalesce(f.SeriesDescription, f.ProtocolName), 'ASL') THEN 'asl'
                WHEN starts_with(coalesce(f.SeriesDescription, f.ProtocolName), 'T1')
                     AND ends_with(coalesce(f.SeriesDescription, f.ProtocolName), 'RMS') THEN 't1' END AS seriesType
    FROM firsts
)"""

CLASSIFY_SERIES_SQL = "WITH " + HEADERS_CTE + """
SELECT study, subject, session_dir, SeriesNumber, seriesDesc, seriesType,
       CASE WHEN seriesType = 'bold' THEN
            CASE WHEN starts_with(string_split(seriesDesc, '_')[-1], 'REST') THEN 'REST'
                 ELSE string_split(seriesDesc, '_')[-1] END END AS boldType
FROM typed WHERE seriesType IS NOT NULL"""

VISIT_INVENTORY_SQL = "WITH " + ",".join([HEADERS_CTE, CATALOG_CTE, SESSION_CTE, INTERVIEW_CTE]) + r""",
found AS (
    SELECT study, subject, session_date AS visit_date, data_type AS kind, session_id FROM sessions
    UNION ALL SELECT study, subject, session_date, 'interview', NULL FROM iv_files
    UNION ALL SELECT study, subject, CAST(try_strptime(f.StudyDate, '%Y%m%d') AS DATE), 'scan', NULL
    FROM typed WHERE seriesType IS NOT NULL AND regexp_matches(f.StudyDate, '^\d{8}$')
)
SELECT study, subject, visit_date, count(*) FILTER (kind = 'scan') AS scan_series,
       count(*) FILTER (kind = 'mri_behav') AS task_runs, count(*) FILTER (kind = 'mri_eye') AS eye_files,
       count(*) FILTER (kind = 'physio') AS physio_files, count(*) FILTER (kind = 'interview') AS interview_files,
       string_agg(DISTINCT session_id, ',' ORDER BY session_id) AS session_ids
FROM found WHERE visit_date IS NOT NULL GROUP BY ALL"""

IMAGING_ATTRIBUTES_SQL = r"""
SELECT path, coalesce(AccessionNumber, PatientID, PatientName) AS XNAT_sessionID,
       coalesce(SeriesDescription, ProtocolName) AS seriesDesc,
       CASE WHEN regexp_replace(PatientAge, '[^0-9]', '', 'g') <> ''
            THEN TRY_CAST(regexp_replace(PatientAge, '[^0-9]', '', 'g') AS INTEGER) END AS age,
       round_even(PatientWeight, 3) AS weight, round_even(SliceThickness, 3) AS sliceThickness,
       CASE WHEN PixelSpacing IS NOT NULL AND len(PixelSpacing) >= 2 AND "Rows" IS NOT NULL
            THEN CAST(CAST(floor(PixelSpacing[1] * "Rows") AS BIGINT) AS VARCHAR) || ' * ' ||
                 CAST(CAST(floor(PixelSpacing[2] * "Rows") AS BIGINT) AS VARCHAR) END AS fov
FROM imaging_headers"""

SERIES_CTE = "WITH " + CONSENTS_CTE + "," + HEADERS_CTE + r""",
timed AS (
    SELECT *, CASE WHEN regexp_matches(f.StudyDate, '^\d{8}$') AND regexp_matches(f.StudyTime, '^\d{6}(\.\d+)?$')
                   THEN TRY_CAST(substr(f.StudyDate, 1, 4) || '-' || substr(f.StudyDate, 5, 2) || '-' ||
                                 substr(f.StudyDate, 7, 2) || ' ' || substr(f.StudyTime, 1, 2) || ':' ||
                                 substr(f.StudyTime, 3, 2) || ':' || substr(f.StudyTime, 5) AS TIMESTAMP) END AS ts
    FROM typed WHERE seriesType IS NOT NULL
),
series AS (
    SELECT t.study, t.subject,
           CAST(CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) - c.consent_date + 1 AS INTEGER) AS day,
           CAST(dayofweek(CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE)) AS INTEGER) AS weekday,
           CAST(date_diff('minute', ts, timezone('America/New_York', timezone('UTC', ts))) AS INTEGER) AS m,
           t.session_dir, coalesce(f.AccessionNumber, f.PatientID, f.PatientName) AS XNAT_sessionID,
           t.SeriesNumber AS seriesNum, t.seriesDesc, t.seriesType, f.RepetitionTime AS tr, f.EchoTime AS te,
           round_even(f.SliceThickness, 3) AS sliceThickness, f.FlipAngle AS flipAngle, t.frameNum,
           t.seriesDurationSec, f.SoftwareVersions AS software, round_even(f.PatientWeight, 3) AS weight,
           CASE WHEN regexp_replace(f.PatientAge, '[^0-9]', '', 'g') <> ''
                THEN TRY_CAST(regexp_replace(f.PatientAge, '[^0-9]', '', 'g') AS INTEGER) END AS age,
           f.Manufacturer AS manufacturer, f.ManufacturerModelName AS manufacturerModel,
           f.DeviceSerialNumber AS device, f.MagneticFieldStrength AS fieldStrength
    FROM timed t JOIN consents c ON t.study = c.study AND t.subject = c.subject
    WHERE ts IS NOT NULL
),
series_o AS (
    SELECT * EXCLUDE (m), printf('%s%02d%02d', CASE WHEN m < 0 THEN '-' ELSE '+' END, abs(m) // 60, abs(m) % 60)
           AS UTC_offset FROM series
)"""


def _image_gaps(select: str, nulls: str) -> str:
    return SERIES_CTE + f""",
daily AS ({select}),""" + _gaps("study, subject", nulls)


IMAGING_SERIES_SQL = _image_gaps(
    "SELECT study, subject, day, weekday, UTC_offset, session_dir, XNAT_sessionID, seriesNum, seriesDesc, "
    "seriesType, tr, te, sliceThickness, flipAngle, frameNum, seriesDurationSec FROM series_o",
    "NULL AS session_dir, NULL AS XNAT_sessionID, NULL AS seriesNum, NULL AS seriesDesc, NULL AS seriesType, "
    "NULL AS tr, NULL AS te, NULL AS sliceThickness, NULL AS flipAngle, NULL AS frameNum, "
    "NULL AS seriesDurationSec")

IMAGING_DEVICES_SQL = _image_gaps(
    "SELECT DISTINCT study, subject, day, weekday, UTC_offset, XNAT_sessionID, software, weight, age, "
    "manufacturer, manufacturerModel, device, fieldStrength FROM series_o",
    "NULL AS XNAT_sessionID, NULL AS software, NULL AS weight, NULL AS age, NULL AS manufacturer, "
    "NULL AS manufacturerModel, NULL AS device, NULL AS fieldStrength")

IMAGING_BOLD_SQL = _image_gaps(
    "SELECT study, subject, day, weekday, UTC_offset, XNAT_sessionID, seriesNum, seriesType, seriesDesc, "
    "frameNum, seriesDurationSec FROM series_o WHERE seriesType = 'bold'",
    "NULL AS XNAT_sessionID, NULL AS seriesNum, NULL AS seriesType, NULL AS seriesDesc, NULL AS frameNum, "
    "NULL AS seriesDurationSec")

SCAN_IMAGING_HEADERS_SQL = "SELECT DISTINCT * FROM imaging_headers"

PHONE_TABLES = ("phone_motion", "phone_calls", "phone_texts", "phone_radio", "phone_events")


def _sensor_scan(table: str) -> str:
    return f"""
SELECT '{table}' AS source, string_split(path, '/')[3] AS area, study, subject, device_id, stream, file_name, ts,
       TRY_CAST(replace(substr(file_name, 1, 19), '_', ':') AS TIMESTAMP) AS file_stamp
FROM valid_{table}"""


def _sensor_rejects(table: str) -> str:
    return rf"""
SELECT '{table}' AS source, path, utc_time, CASE
    WHEN path LIKE '%/.%' THEN 'hidden'
    WHEN NOT (p[1] = '' AND p[2] = 'data' AND len(p) = 10 AND p[6] = 'phone' AND p[7] = 'raw') THEN 'layout'
    WHEN NOT regexp_matches(p[10], '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}_\d{{2}}_\d{{2}}\.') THEN 'name'
    WHEN substr(p[10], 20) NOT IN ('.csv', '.csv.gz') THEN 'extension'
    WHEN NOT coalesce(regexp_matches(lt, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?$'), false)
         OR TRY_CAST(regexp_replace(lt, '(\.\d{{3}})\d+$', '\1') AS TIMESTAMP) IS NULL THEN 'time' END AS reason
FROM split_{table}"""


SCAN_SENSOR_CSV_SQL = ("WITH " + ",".join(SENSOR_CTE.format(table=t) for t in PHONE_TABLES) + "\n"
                       + "\nUNION ALL\n".join(_sensor_scan(t) for t in PHONE_TABLES))

SENSOR_REJECTS_SQL = ("WITH " + ",".join(SENSOR_CTE.format(table=t) for t in PHONE_TABLES) + ",\nrejects AS ("
                      + "\nUNION ALL\n".join(_sensor_rejects(t) for t in PHONE_TABLES)
                      + ")\nSELECT * FROM rejects WHERE reason IS NOT NULL")

FORMS_CTE = r"""
fs AS (SELECT path, body, string_split(path, '/') AS p FROM watch_forms),
inplace AS (
    SELECT path, p[4] AS study, p[5] AS subject, string_split(p[8], '.')[2] AS assessment, body
    FROM fs WHERE p[1] = '' AND p[2] = 'data' AND len(p) = 8 AND p[6] = 'surveys' AND p[7] = 'raw'
                  AND path NOT LIKE '%/.%' AND ends_with(p[8], '.json')
),
readable AS (
    SELECT *, CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
                   THEN coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                              lambda x: json_type(x) = 'OBJECT')), true)
                   ELSE false END AS ok
    FROM inplace
),
keyed AS (
    SELECT *, CASE WHEN ok THEN list_distinct(flatten(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                             lambda x: json_keys(x)))) END AS keys
    FROM readable
),
files AS (
    SELECT *, ok AND list_has_all(coalesce(keys, []), ['date_watch', 'time_watch_new', 'watch_sampling_new',
                                                       'watch_sampling_old', 'hand_watch_new']) AS qualifies
    FROM keyed
),
records AS (
    SELECT path, study, subject, assessment,
           unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS rec,
           unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS record_no
    FROM files WHERE qualifies
),
fields AS (
    SELECT path, study, subject, assessment, CAST(record_no AS INTEGER) AS record_no, rec,
           rec->>'date_watch' AS date_watch, rec->>'time_watch_new' AS time_watch_new,
           rec->>'watch_sampling_new' AS watch_sampling_new, rec->>'watch_sampling_old' AS watch_sampling_old,
           rec->>'hand_watch_new' AS hand_watch_new
    FROM records
),
checked AS (
    SELECT *, CASE WHEN time_watch_new IS NULL OR regexp_matches(time_watch_new, '^\s*$') THEN '00:00'
                   ELSE trim(time_watch_new) END AS t, trim(date_watch) AS d
    FROM fields
),
timed AS (
    SELECT *, CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') AND regexp_matches(t, '^\d{1,2}:\d{2}$')
                   THEN TRY_CAST(d || ' ' || lpad(string_split(t, ':')[1], 2, '0') || ':' || string_split(t, ':')[2]
                                 || ':00' AS TIMESTAMP) END AS local_ts,
           CASE WHEN regexp_matches(watch_sampling_new, '^\s*[-+]?\d+\s*$') THEN TRY_CAST(trim(watch_sampling_new) AS INTEGER) END AS fi,
           CASE WHEN regexp_matches(hand_watch_new, '^\s*[-+]?\d+\s*$') THEN TRY_CAST(trim(hand_watch_new) AS INTEGER) END AS hi
    FROM checked
),
judged AS (
    SELECT *, CASE
        WHEN NOT list_has_all(json_keys(rec), ['date_watch', 'time_watch_new', 'watch_sampling_new',
                                               'watch_sampling_old', 'hand_watch_new']) THEN 'missing_key'
        WHEN date_watch IS NULL OR regexp_matches(date_watch, '^\s*$') THEN 'no_date'
        WHEN local_ts IS NULL THEN 'bad_datetime'
        WHEN (NOT (watch_sampling_new IS NULL OR regexp_matches(watch_sampling_new, '^\s*$')) AND fi IS NULL)
          OR (NOT (hand_watch_new IS NULL OR regexp_matches(hand_watch_new, '^\s*$')) AND hi IS NULL)
        THEN 'bad_number' END AS reason
    FROM timed
)"""

SCAN_FORM_JSON_SQL = "WITH " + FORMS_CTE + """
SELECT path, study, subject, assessment, record_no, date_watch, time_watch_new, watch_sampling_new,
       watch_sampling_old, hand_watch_new FROM judged"""

FORM_REJECTS_SQL = "WITH " + FORMS_CTE + """
SELECT path, NULL::INTEGER AS record_no, CASE WHEN NOT ok THEN 'unreadable' ELSE 'missing_field' END AS reason
FROM files WHERE NOT qualifies
UNION ALL
SELECT path, record_no, reason FROM judged WHERE reason IS NOT NULL"""

WATCH_SWAP_DAILY_SQL = "WITH " + CONSENTS_CTE + "," + FORMS_CTE + """,
loc AS (
    SELECT j.study, j.subject, 'watchSwap' AS category, j.local_ts, c.consent_date,
           coalesce(j.fi, 0) AS frequency, coalesce(j.hi, 0) AS hand,
           timezone('UTC', timezone('America/New_York', j.local_ts)) AS utc
    FROM judged j JOIN consents c ON j.study = c.study AND j.subject = c.subject
    WHERE j.reason IS NULL
),
cal AS (
    SELECT *, CAST(CAST(local_ts AS DATE) - consent_date + 1 AS INTEGER) AS day,
           CAST(isodow(CAST(local_ts AS DATE)) AS INTEGER) AS weekday,
           CAST(date_diff('minute', utc, timezone('America/New_York', timezone('UTC', utc))) AS INTEGER) AS m
    FROM loc
),
daily AS (
    SELECT study, subject, category, day, weekday,
           printf('%s%02d%02d', CASE WHEN m < 0 THEN '-' ELSE '+' END, abs(m) // 60, abs(m) % 60) AS UTC_offset,
           avg(frequency) AS frequency, avg(hand) AS hand
    FROM cal GROUP BY ALL
),""" + _gaps("study, subject, category", "NULL::DOUBLE AS frequency, NULL::DOUBLE AS hand")


WEARABLE_REJECTS_SQL = r"""
WITH wl AS (SELECT path, line_no, line, string_split(path, '/') AS p FROM wearable_lines),
judged AS (
    SELECT path, line_no,
        CASE WHEN NOT (p[1] = '' AND p[2] = 'data' AND len(p) = 8 AND p[6] = 'actigraphy' AND p[7] = 'raw'
                       AND path NOT LIKE '%/.%'
                       AND regexp_matches(p[8], '^(\w+_\w+ \w+_\w+_\d{4}-\d{2}-\d{2} \d{2}-\d{2}-\d{2}|\w+__\w+_\d{4}-\d{2}-\d{2} \d{2}-\d{2}-\d{2})\.(csv|csv\.gz)$'))
             THEN 'file'
             WHEN line_no <= 100 THEN 'preamble'
             WHEN NOT regexp_matches(coalesce(string_split(line, ',')[1], ''), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{3}$')
                  OR TRY_CAST(substr(string_split(line, ',')[1], 1, 19) || '.' || substr(string_split(line, ',')[1], 21, 3)
                              AS TIMESTAMP) IS NULL THEN 'time' END AS reason
    FROM wl
)
SELECT path, line_no, reason FROM judged WHERE reason IS NOT NULL AND reason <> 'preamble'"""

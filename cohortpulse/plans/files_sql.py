"""Reference SQL (DuckDB dialect) for the file-tree sources and their daily reports."""

from cohortpulse.plans.phone_sql import CALENDAR_CTE, CONSENTS_CTE, _gaps


def yymmdd_sql(token: str) -> str:
    """Six-digit ``yymmdd`` to a date, 00-68 as 20yy and 69-99 as 19yy."""
    return (rf"CASE WHEN regexp_matches({token}, '^\d{{6}}$') THEN CAST(try_strptime("
            rf"(CASE WHEN CAST(substr({token}, 1, 2) AS INTEGER) <= 68 THEN '20' ELSE '19' END) || {token}, "
            rf"'%Y%m%d') AS DATE) END")


def month_day_year_sql(token: str) -> str:
    """``mar82024`` / ``Mar082024`` to a date."""
    pattern = r"'^([A-Za-z]{3})(\d{1,2})(\d{4})$'"
    month = (f"list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
             f"lower(regexp_extract({token}, {pattern}, 1)))")
    text = (f"printf('%s-%02d-%s', regexp_extract({token}, {pattern}, 3), {month}, "
            f"lpad(regexp_extract({token}, {pattern}, 2), 2, '0'))")
    return (f"CASE WHEN regexp_matches({token}, {pattern}) AND {month} > 0 "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END")


# Catalog of the tree: path fields of every non-hidden file below <study>/<subject>/<type>/raw/.
CATALOG_CTE = r"""
split_manifest AS (SELECT *, string_split(path, '/') AS p FROM file_manifest),
cat AS (
    SELECT path, p[3] AS area, p[4] AS study, p[5] AS subject, p[6] AS data_type,
           p[8:] AS rest, len(p) - 7 AS nrest,
           CASE WHEN p[6] = 'phone' AND len(p) - 7 >= 3 THEN p[8] END AS device_id,
           CASE WHEN p[6] = 'phone' AND len(p) - 7 >= 3 THEN p[9] END AS stream,
           p[len(p)] AS file_name, size_bytes, modified_at
    FROM split_manifest
    WHERE p[1] = '' AND p[2] = 'data' AND len(p) >= 8 AND p[7] = 'raw' AND path NOT LIKE '%/.%'
)"""

STAMPED_CTE = r"""
stamped_all AS (
    SELECT path, study, subject, device_id, stream, substr(file_name, 20) AS extension,
           CASE WHEN regexp_matches(file_name, '^\d{4}-\d{2}-\d{2} \d{2}_\d{2}_\d{2}\.')
                THEN TRY_CAST(replace(substr(file_name, 1, 19), '_', ':') AS TIMESTAMP) END AS ts
    FROM cat
    WHERE data_type = 'phone'
      AND ((stream IN ('gps', 'devicemotion') AND nrest = 3 AND substr(file_name, 20) IN ('.csv', '.csv.lock'))
        OR (stream = 'audio_recordings' AND nrest >= 3
            AND substr(file_name, 20) IN ('.wav', '.mp4', '.wav.lock', '.mp4.lock'))
        OR (stream = 'survey_answers' AND nrest >= 3 AND substr(file_name, 20) = '.csv'))
),
stamped AS (SELECT * FROM stamped_all WHERE ts IS NOT NULL)"""

SESSION_CTE = r"""
sess AS (
    SELECT path, study, subject, data_type, file_name, rest, nrest, string_split(file_name, '_') AS tok
    FROM cat WHERE data_type IN ('mri_behav', 'mri_eye', 'physio')
),
sess_kind AS (
    SELECT *, CASE
        WHEN data_type = 'mri_behav' AND len(tok) = 5 AND file_name LIKE '%.mat' THEN 'behav'
        WHEN data_type = 'mri_eye' AND nrest = 2 AND rest[1] = 'eyeTracking' AND len(tok) = 3
             AND file_name LIKE '%.mov' THEN 'mov'
        WHEN data_type = 'mri_eye' AND nrest = 2 AND rest[1] = 'eyeTracking' AND len(tok) = 6
             AND (file_name LIKE '%.mov' OR file_name LIKE '%.edf') THEN 'edf'
        WHEN data_type = 'physio' AND file_name LIKE '%acq' AND len(tok) >= 3 THEN 'acq' END AS kind
    FROM sess
),
sessf AS (
    SELECT path, study, subject, data_type, """ + yymmdd_sql("tok[2]") + r""" AS session_date,
        CASE kind WHEN 'behav' THEN tok[3] WHEN 'edf' THEN tok[3]
                  WHEN 'mov' THEN CASE WHEN length(tok[3]) > 4 THEN substr(tok[3], 1, length(tok[3]) - 4) ELSE '' END
                  WHEN 'acq' THEN CASE WHEN tok[3] LIKE '%acq'
                                       THEN CASE WHEN length(tok[3]) > 4 THEN substr(tok[3], 1, length(tok[3]) - 4) ELSE '' END
                                       ELSE tok[3] END END AS session_id,
        CASE kind WHEN 'behav' THEN regexp_replace(tok[5], '\.mat$', '') WHEN 'mov' THEN 'mov'
                  WHEN 'edf' THEN 'edf' WHEN 'acq' THEN 'acq' END AS category,
        CASE kind WHEN 'behav' THEN 'nSeries' WHEN 'mov' THEN 'movEYE' WHEN 'edf' THEN 'edf' || tok[5]
                  WHEN 'acq' THEN 'nFiles' END AS measure
    FROM sess_kind WHERE kind IS NOT NULL
),
sessions AS (SELECT * FROM sessf WHERE session_date IS NOT NULL)"""

INTERVIEW_CTE = r"""
iv AS (
    SELECT path, study, subject, rest[1] AS folder, nrest, file_name, string_split(rest[1], '_') AS tok
    FROM cat WHERE data_type = 'onsite_interview' AND nrest >= 2 AND rest[1] <> subject
),
iv_rule AS (
    SELECT *, CASE WHEN len(tok) >= 2 AND tok[1] = subject THEN 'subject'
                   WHEN len(tok) >= 2 AND starts_with(tok[len(tok)], 'MS') THEN 'ms'
                   WHEN len(tok) >= 2 AND ends_with(folder, '_clinical_session') THEN 'clinical' END AS rule
    FROM iv
),
iv_dated AS (
    SELECT *, CASE rule WHEN 'subject' THEN """ + yymmdd_sql("tok[2]") + """
                        WHEN 'ms' THEN """ + yymmdd_sql("tok[1]") + """
                        WHEN 'clinical' THEN """ + month_day_year_sql("tok[2]") + """ END AS session_date
    FROM iv_rule
),
folders AS (SELECT * FROM iv_dated WHERE session_date IS NOT NULL),
iv_files AS (
    SELECT path, study, subject, folder, session_date,
           lower(string_split(file_name, '.')[len(string_split(file_name, '.')) - 1]) AS category
    FROM folders
    WHERE nrest = 2 AND len(string_split(file_name, '.')) >= 3
      AND string_split(file_name, '.')[len(string_split(file_name, '.'))] = 'lock'
)"""

FILE_CATALOG_SQL = "WITH " + CATALOG_CTE + """
SELECT path, area, study, subject, data_type, device_id, stream, file_name, size_bytes, modified_at FROM cat"""

SELECT_COHORT_SQL = "WITH " + CATALOG_CTE + """
SELECT path, study, subject, data_type, stream FROM cat
WHERE study IN ('ORCA', 'PINE') AND data_type IN ('phone') AND stream IN ('gps', 'audio_recordings')"""

SCAN_STAMPED_FILES_SQL = "WITH " + CATALOG_CTE + "," + STAMPED_CTE + """
SELECT path, study, subject, device_id, stream, extension, ts FROM stamped"""

SCAN_SESSION_FILES_SQL = "WITH " + CATALOG_CTE + "," + SESSION_CTE + """
SELECT path, study, subject, data_type, session_date, session_id, category, measure FROM sessions"""

SCAN_SESSION_FOLDERS_SQL = "WITH " + CATALOG_CTE + "," + INTERVIEW_CTE + """
SELECT DISTINCT study, subject, folder, rule, session_date FROM folders"""

UNMATCHED_FILES_SQL = "WITH " + CATALOG_CTE + "," + STAMPED_CTE + "," + SESSION_CTE + "," + INTERVIEW_CTE + """
SELECT path, string_split(path, '/')[6] AS data_type, path LIKE '%/.%' AS hidden
FROM file_manifest m
WHERE path NOT IN (SELECT path FROM stamped UNION ALL SELECT path FROM sessions UNION ALL SELECT path FROM iv_files)"""


def _stamped_daily(streams: str, measure: str) -> str:
    valid = f"""
valid_files AS (
    SELECT *, timezone('America/New_York', timezone('UTC', ts)) AS local_ts
    FROM stamped WHERE stream IN ({streams})
)"""
    return ("WITH " + CONSENTS_CTE + "," + CATALOG_CTE + "," + STAMPED_CTE + "," + valid + ","
            + CALENDAR_CTE.format(table="files", where="") + f""",
daily AS (
    SELECT study, subject, stream, day, weekday, UTC_offset, count(*) AS {measure} FROM calo GROUP BY ALL
),""" + _gaps("study, subject, stream", f"NULL::BIGINT AS {measure}"))


HOURLY_FILES_DAILY_SQL = _stamped_daily("'gps', 'devicemotion'", "hours")
RECORDINGS_DAILY_SQL = _stamped_daily("'audio_recordings'", "recordings")
SURVEY_ANSWERS_DAILY_SQL = _stamped_daily("'survey_answers'", "surveys")

FILL_MISSING_DAYS_SQL = SURVEY_ANSWERS_DAILY_SQL.replace(
    "SELECT * FROM daily UNION ALL BY NAME SELECT * FROM gaps", "SELECT study, subject, day FROM gaps")

# Calendar of observations at New York midnight of a date column.
MIDNIGHT_CALENDAR_CTE = r"""
cal AS (
    SELECT v.*, c.consent_date,
           CAST(v.local_date - c.consent_date + 1 AS INTEGER) AS day,
           CAST(isodow(v.local_date) AS INTEGER) AS weekday,
           CAST(date_diff('minute', timezone('UTC', timezone('America/New_York', CAST(v.local_date AS TIMESTAMP))),
                          CAST(v.local_date AS TIMESTAMP)) AS INTEGER) AS offset_min
    FROM {source} v JOIN consents c ON v.study = c.study AND v.subject = c.subject
),
calo AS (
    SELECT *, printf('%s%02d%02d', CASE WHEN offset_min < 0 THEN '-' ELSE '+' END,
                     abs(offset_min) // 60, abs(offset_min) % 60) AS UTC_offset
    FROM cal
)"""


def _sessions_daily(data_type: str, body: str, keys: str, nulls: str) -> str:
    source = f"""
src AS (SELECT *, session_date AS local_date FROM sessions WHERE data_type = '{data_type}')"""
    return ("WITH " + CONSENTS_CTE + "," + CATALOG_CTE + "," + SESSION_CTE + "," + source + ","
            + MIDNIGHT_CALENDAR_CTE.format(source="src") + ",\n" + body + "," + _gaps(keys, nulls))


SESSION_IDS = "array_to_string(list_sort(list_distinct(list(session_id))), ',') AS session_id"

TASK_RUNS_DAILY_SQL = _sessions_daily("mri_behav", f"""
daily AS (
    SELECT study, subject, category, day, weekday, UTC_offset, count(*) AS nSeries, {SESSION_IDS}
    FROM calo GROUP BY study, subject, category, day, weekday, UTC_offset
)""", "study, subject, category", "NULL::BIGINT AS nSeries, NULL::VARCHAR AS session_id")

PHYSIO_DAILY_SQL = _sessions_daily("physio", f"""
daily AS (
    SELECT study, subject, category, day, weekday, UTC_offset, count(*) AS nFiles, {SESSION_IDS}
    FROM calo GROUP BY study, subject, category, day, weekday, UTC_offset
)""", "study, subject, category", "NULL::BIGINT AS nFiles, NULL::VARCHAR AS session_id")

EYE_TRACKING_DAILY_SQL = _sessions_daily("mri_eye", f"""
daily AS (
    SELECT study, subject, category, day, weekday, UTC_offset, measure, count(*) AS n, {SESSION_IDS}
    FROM calo GROUP BY study, subject, category, measure, day, weekday, UTC_offset
)""", "study, subject, category", "NULL::VARCHAR AS measure, NULL::BIGINT AS n, NULL::VARCHAR AS session_id")

INTERVIEW_FILES_DAILY_SQL = ("WITH " + CONSENTS_CTE + "," + CATALOG_CTE + "," + INTERVIEW_CTE + """,
src AS (SELECT *, session_date AS local_date FROM iv_files),""" + MIDNIGHT_CALENDAR_CTE.format(source="src") + """,
daily AS (
    SELECT study, subject, category, day, weekday, UTC_offset, count(*) AS nFiles FROM calo
    GROUP BY study, subject, category, day, weekday, UTC_offset
),""" + _gaps("study, subject, category", "NULL::BIGINT AS nFiles"))

"""Phone reports against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from cohortpulse.plans import phone, phone_sql
from tests.oracle import assert_same_rows, duck_query

CASES = [
    ("motion_daily", phone.motion_daily_job, phone_sql.MOTION_DAILY_SQL),
    ("motion_seconds", phone.motion_seconds_job, phone_sql.MOTION_SECONDS_SQL),
    ("app_log_daily", phone.app_log_daily_job, phone_sql.APP_LOG_DAILY_SQL),
    ("calls_daily", phone.calls_daily_job, phone_sql.CALLS_DAILY_SQL),
    ("texts_daily", phone.texts_daily_job, phone_sql.TEXTS_DAILY_SQL),
    ("bluetooth_daily", phone.bluetooth_daily_job, phone_sql.BLUETOOTH_DAILY_SQL),
    ("wifi_daily", phone.wifi_daily_job, phone_sql.WIFI_DAILY_SQL),
    ("power_state_daily", phone.power_state_daily_job, phone_sql.POWER_STATE_DAILY_SQL),
    ("proximity_daily", phone.proximity_daily_job, phone_sql.PROXIMITY_DAILY_SQL),
    ("reachability_daily", phone.reachability_daily_job, phone_sql.REACHABILITY_DAILY_SQL),
    ("ios_log_daily", phone.ios_log_daily_job, phone_sql.IOS_LOG_DAILY_SQL),
    ("survey_timings_daily", phone.survey_timings_daily_job, phone_sql.SURVEY_TIMINGS_DAILY_SQL),
    ("ios_log_seconds", phone.ios_log_seconds_job, phone_sql.IOS_LOG_SECONDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    rows = assert_same_rows(job(spark, tables), duck_query(tables, sql))
    assert rows > 0

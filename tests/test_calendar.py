"""Hand-computed cases of the study calendar, consent rules and gap rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from pyspark.sql import functions as F

from cohortpulse.operators.measures import summarize
from cohortpulse.operators.timeline import fill_missing_days, localize_time, missing_days
from cohortpulse.sources.consent import consent_dates, consent_exclusions

T = dt.datetime


def _obs(spark, rows):
    return spark.createDataFrame(rows, "study string, subject string, ts timestamp_ntz")


def _consent(spark, rows):
    return spark.createDataFrame(rows, "study string, subject string, consent_date date")


def test_worked_case_with_clock_change(spark):
    # Consent 2024-03-08; New York springs forward on 2024-03-10.
    obs = _obs(spark, [("S", "P1", T(2024, 3, 8, 3)), ("S", "P1", T(2024, 3, 8, 15)),
                       ("S", "P1", T(2024, 3, 10, 6, 30)), ("S", "P1", T(2024, 3, 10, 7, 30)),
                       ("S", "P1", T(2024, 3, 10, 20))])
    report = summarize(obs, _consent(spark, [("S", "P1", dt.date(2024, 3, 8))]),
                       [F.count("*").alias("n")])
    got = sorted((r.day, r.weekday, r.UTC_offset, r.n) for r in report.collect())
    assert got == [(0, 4, "-0500", 1), (1, 5, "-0500", 1), (2, None, None, None),
                   (3, 7, "-0400", 2), (3, 7, "-0500", 1)]


def test_repeated_autumn_hour_gives_two_offsets(spark):
    obs = _obs(spark, [("S", "P1", T(2024, 11, 3, 5, 30)), ("S", "P1", T(2024, 11, 3, 6, 30))])
    rows = localize_time(obs).collect()
    assert {r.local_ts for r in rows} == {T(2024, 11, 3, 1, 30)}
    assert sorted(r.UTC_offset for r in rows) == ["-0400", "-0500"]


def test_half_hour_zone_offset(spark):
    obs = _obs(spark, [("S", "P1", T(2024, 1, 5, 12, 0))])
    row = localize_time(obs, out_zone="Asia/Kolkata").collect()[0]
    assert row.local_ts == T(2024, 1, 5, 17, 30) and row.UTC_offset == "+0530"


def test_only_pre_consent_data_gets_no_gap_rows(spark):
    obs = _obs(spark, [("S", "P1", T(2024, 1, 1, 15)), ("S", "P1", T(2024, 1, 3, 15))])
    report = summarize(obs, _consent(spark, [("S", "P1", dt.date(2024, 1, 10))]),
                       [F.count("*").alias("n")])
    assert sorted(r.day for r in report.collect()) == [-8, -6]


def test_consent_first_listing_decides(spark):
    sheet = spark.createDataFrame(
        [("A", 2, "000004", "2024-01-05"), ("A", 3, "4", " 2024-01-06"), ("A", 4, "000004", "2024-02-01"),
         ("A", 5, "P2", None), ("A", 6, "P2", "2024-01-01"), ("A", 7, "P3", "2024-02-30"),
         ("A", 8, "P4", "TBD"), ("A", 9, None, None), ("B", 2, "000004", "2024-03-01"),
         ("A", 10, "P5", "2024-1-5"), ("A", 11, "P6", "   ")],
        "study string, line_no bigint, subject_id string, consent string")
    got = {(r.study, r.subject): r.consent_date for r in consent_dates(sheet).collect()}
    assert got == {("A", "000004"): dt.date(2024, 1, 5), ("A", "4"): dt.date(2024, 1, 6),
                   ("B", "000004"): dt.date(2024, 3, 1)}
    excluded = {(r.subject, r.reason) for r in consent_exclusions(sheet).collect()}
    assert excluded == {("P2", "blank"), ("P3", "invalid"), ("P4", "invalid"), ("P5", "invalid"),
                        ("P6", "blank")}


def test_gap_filling_is_idempotent_and_leaves_no_holes(spark):
    daily = spark.createDataFrame(
        [("S", "P", -2, 1), ("S", "P", 1, 1), ("S", "P", 4, 2), ("S", "P", 4, 3), ("S", "P", 9, 1),
         ("S", "Q", 0, 5)], "study string, subject string, day int, n int")
    once = fill_missing_days(daily, ("study", "subject"))
    twice = fill_missing_days(once, ("study", "subject"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    p_days = {r.day for r in once.where("subject = 'P'").collect()}
    assert set(range(1, 10)) <= p_days and -2 in p_days
    assert {r.day for r in once.where("subject = 'Q'").collect()} == {0}
    gaps = {r.day for r in missing_days(daily, ("study", "subject")).collect()}
    assert gaps == {2, 3, 5, 6, 7, 8}


def test_repeated_hour_can_be_dropped(spark):
    obs = _obs(spark, [("S", "P1", T(2024, 11, 3, 5, 30)), ("S", "P1", T(2024, 11, 3, 6, 30)),
                       ("S", "P1", T(2024, 11, 3, 4, 30)), ("S", "P1", T(2024, 11, 3, 7, 30))])
    consents = _consent(spark, [("S", "P1", dt.date(2024, 11, 1))])
    kept = summarize(obs, consents, [F.count("*").alias("n")], fill_gaps=False)
    dropped = summarize(obs, consents, [F.count("*").alias("n")], fill_gaps=False, repeated_hour="drop")
    assert sorted((r.UTC_offset, r.n) for r in kept.collect()) == [("-0400", 2), ("-0500", 2)]
    assert sorted((r.UTC_offset, r.n) for r in dropped.collect()) == [("-0400", 1), ("-0500", 1)]


def test_first_day_of_a_period_in_right_closed_bins(spark):
    from cohortpulse.operators.coverage import bin_calendar
    obs = _obs(spark, [("S", "P1", T(2024, 4, 1, 12)), ("S", "P1", T(2024, 4, 2, 12))]).withColumn("b", F.lit(1.0))
    left = {(r.frequency, r.bin_start, r.n) for r in bin_calendar(obs, ["b"]).collect()}
    right = {(r.frequency, r.bin_start, r.n) for r in bin_calendar(obs, ["b"], closed="right").collect()}
    assert ("month", dt.date(2024, 4, 1), 2) in left and ("quarter", dt.date(2024, 4, 1), 2) in left
    assert ("month", dt.date(2024, 3, 1), 1) in right and ("quarter", dt.date(2024, 1, 1), 1) in right


def test_per_second_distinct_option_sums_second_counts(spark):
    from cohortpulse.plans.phone import bluetooth_daily
    obs = spark.createDataFrame(
        [("S", "P1", T(2024, 1, 5, 12, 0, 0), "a", -50), ("S", "P1", T(2024, 1, 5, 12, 0, 0), "b", -50),
         ("S", "P1", T(2024, 1, 5, 12, 0, 1), "a", -50)],
        "study string, subject string, ts timestamp_ntz, hashed_mac string, rssi int")
    consents = _consent(spark, [("S", "P1", dt.date(2024, 1, 1))])
    day = bluetooth_daily(obs, consents).where("weekday is not null").collect()[0]
    sec = bluetooth_daily(obs, consents, distinct_grain="second").where("weekday is not null").collect()[0]
    assert (day.num_of_unique_hashed_MAC, day.num_of_unique_RSSI) == (2, 1)
    assert (sec.num_of_unique_hashed_MAC, sec.num_of_unique_RSSI) == (3, 2)


def test_custom_summary_takes_pandas_aggregates(spark):
    from cohortpulse.plans.blocks import custom_summary

    @F.pandas_udf("double")
    def median(v: pd.Series) -> float:
        return float(v.median())

    obs = spark.createDataFrame([("S", "P1", T(2024, 1, 5, 12), -40), ("S", "P1", T(2024, 1, 5, 13), -60),
                                 ("S", "P1", T(2024, 1, 5, 14), -90)],
                                "study string, subject string, ts timestamp_ntz, rssi int")
    report = custom_summary(obs, _consent(spark, [("S", "P1", dt.date(2024, 1, 5))]),
                            [median(F.col("rssi").cast("double")).alias("median_rssi")], "phone", "wifiScans")
    row = report.collect()[0]
    assert (row.day, row.median_rssi, row.category) == (1, -60.0, "wifiScans")


def test_calendar_does_not_depend_on_the_session_zone(spark):
    obs = _obs(spark, [("S", "P1", T(2024, 3, 10, 6, 30)), ("S", "P1", T(2024, 3, 10, 7, 30)),
                       ("S", "P1", T(2024, 11, 3, 5, 30)), ("S", "P1", T(2024, 11, 3, 6, 30))])
    consents = _consent(spark, [("S", "P1", dt.date(2024, 3, 1))])
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        report = summarize(obs, consents, [F.count("*").alias("n")], grain="second", fill_gaps=False)
        results.append(sorted((r.day, r.timeofday, r.UTC_offset, r.n) for r in report.collect()))
    spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == (10, "01:30:00", "-0500", 1)

"""Phone reports of a few made-up rows, with the expected rows written out by hand.

One participant consents on 5 January 2024.  Times are UTC, so 03:00 belongs to the day before in New York.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortpulse.plans import clinic, phone

WHERE = "study string, subject string, file_name string, ts timestamp_ntz, "


@pytest.fixture()
def report(spark):
    """Rows of a report by study day, without the participant."""
    consents = spark.createDataFrame([("S", "P", dt.date(2024, 1, 5))], "study string, subject string, consent_date date")

    def run(summary, columns: str, rows: list[tuple]) -> dict[int, dict]:
        # Each row starts with its day of January and hour.
        placed = [(study, "P", "f.csv", dt.datetime(2024, 1, day, hour), *values) for study in ("S", "other") for day, hour, *values in rows]
        found = summary(spark.createDataFrame(placed, WHERE + columns), consents).collect()
        assert all((row.study, row.subject) == ("S", "P") for row in found) and len({row.day for row in found}) == len(found)
        return {row.day: {name: value for name, value in row.asDict().items() if name not in ("study", "subject", "day")} for row in found}
    return run


def test_calls(report):
    found = report(phone.calls_daily, "call_type string, duration_in_seconds bigint, hashed_phone_number string", [
        (5, 12, "Incoming Call", 10, "a"), (5, 13, "Incoming Call", 21, "a"), (6, 3, "Incoming Call", None, None), (5, 14, "Outgoing Call", 7, "b"),
        (5, 15, "Missed Call", 0, "c"), (5, 15, "Missed Call", 0, "d"), (5, 16, "Rejected Call", 99, "e"), (7, 12, "Rejected Call", 5, "e")])
    assert found[1] == {
        "weekday": 5, "UTC_offset": "-0500", "incoming_call_counts": 3, "outgoing_call_counts": 1, "missed_call_counts": 2,
        "incoming_call_duration_in_seconds_min": 10, "incoming_call_duration_in_seconds_max": 21, "incoming_call_duration_in_seconds_sum": 31,
        "incoming_call_duration_in_seconds_mean": 15.5, "outgoing_call_duration_in_seconds_min": 7, "outgoing_call_duration_in_seconds_max": 7,
        "outgoing_call_duration_in_seconds_sum": 7, "outgoing_call_duration_in_seconds_mean": 7.0,
        "incoming_call_unique_numbers": 1, "outgoing_call_unique_numbers": 1, "missed_call_unique_numbers": 2}
    assert set(found[2].values()) == {None}
    assert (found[3]["weekday"], found[3]["UTC_offset"]) == (7, "-0500") and {v for k, v in found[3].items() if "call" in k} == {0}
    assert set(found) == {1, 2, 3}


def test_texts(report):
    found = report(phone.texts_daily, "sent_vs_received string, message_length string, hashed_phone_number string", [
        (5, 12, "sent SMS", " 10", "a"), (5, 12, "sent MMS", "MMS", "b"), (5, 13, "sent SMS", "5", "a"), (5, 13, "received MMS", "n/a", "c"), (4, 12, "draft", "3", "d")])
    sent = {k: v for k, v in found[1].items() if k.startswith("sent")}
    assert sent == {
        "sent_sms_counts": 2, "sent_mms_counts": 1, "sent_total_counts": 3, "sent_total_unique_numbers": 2, "sent_total_message_length_min": 5,
        "sent_total_message_length_max": 10, "sent_total_message_length_sum": 15, "sent_total_message_length_mean": 7.5}
    received = {k.removeprefix("received_"): v for k, v in found[1].items() if k.startswith("received") and v}
    assert received == {"mms_counts": 1, "total_counts": 1, "total_unique_numbers": 1}
    assert set(found) == {0, 1} and {v for k, v in found[0].items() if "_total_" in k} == {0}


def test_power_state(report):
    found = report(phone.power_state_daily, "event string", [
        (5, 12, "Screen turned on"), (5, 13, "Screen turned on"), (5, 13, "Locked"), (5, 14, "Battery swapped"), (5, 14, None)])[1]
    assert {k: v for k, v in found.items() if v} == {
        "weekday": 5, "UTC_offset": "-0500", "screen_on": 2, "locked": 1, "other_events": {"Battery swapped": 1}}
    assert sum(v == 0 for v in found.values()) == 10


def test_ios_log(report):
    found = report(phone.ios_log_daily, "event string, battery double, memory double", [
        (5, 12, "start", 0.5, None), (5, 13, "start", 0.9, 0.25), (5, 14, None, 0.1, None), (5, 15, "stop", None, None)])[1]
    assert found == {"weekday": 5, "UTC_offset": "-0500", "event_counts": {"start": 2, "stop": 1}, "battery_min": 0.1, "battery_max": 0.9,
                     "battery_variance": 0.16, "memory_min": 0.25, "memory_max": 0.25, "memory_variance": None}


def test_survey_timings(report):
    notified, submitted = phone.SURVEY_NOTIFIED, phone.SURVEY_SUBMITTED
    found = report(phone.survey_timings_daily, "event string, question_id string", [
        (5, 12, notified, "q1"), (5, 12, submitted, None), (5, 13, None, submitted), (5, 13, None, "q2"), (5, 14, "changed answer", submitted)])[1]
    assert found == {"weekday": 5, "UTC_offset": "-0500", "notified": 1, "submitted": 2, "event_counts": {"changed answer": 1}}


def test_imaging_series(spark):
    """Two files of a series, the first by path without an accession number, and a series that isn't reported."""
    fields = ("study string, subject string, session_dir string, path string, StudyDate string, StudyTime string, SeriesDescription string, "
              "ProtocolName string, AccessionNumber string, PatientID string, PatientName string, PatientAge string, SoftwareVersions string, "
              "Manufacturer string, ManufacturerModelName string, DeviceSerialNumber string, SeriesNumber int, InstanceNumber int, Rows int, "
              "RepetitionTime double, EchoTime double, SliceThickness double, FlipAngle double, PatientWeight double, MagneticFieldStrength double, "
              "PixelSpacing array<double>")

    def file(name: str, description: str | None, accession: str | None, series: int, instance: int) -> tuple:
        return ("S", "P", "/s", name, "20240106", "030000.5", description, "ASL_3D", accession, "ID", "N", "034Y", "v1", "m", "mm", "7", series, instance,
                64, 800.0, 30.0, 2.00049, 50.0, 70.0, 3.0, None)
    headers = spark.createDataFrame([file("b", "T1_RMS", "E1", 4, 9), file("a", None, None, 4, 3), file("c", "Localizer", "E1", 5, 1)], fields)
    consents = spark.createDataFrame([("S", "P", dt.date(2024, 1, 4))], "study string, subject string, consent_date date")
    found = {row.day: row for row in clinic.series_report(clinic.imaging_series(headers, consents)).collect()}
    assert set(found) == {1, 2} and found[1].seriesNum is None
    assert tuple(found[2])[3:] == (5, "-0500", "/s", "ID", 4, "ASL_3D", "asl", 800.0, 30.0, 2.0, 50.0, 9, 7.2)

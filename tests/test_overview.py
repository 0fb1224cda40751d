"""Silent spells and participant lines on a small made-up report."""

from __future__ import annotations

import datetime as dt

from cohortpulse.operators.overview import collection_gaps, participant_overview

CONSENTS = [("ORCA", "01", dt.date(2024, 3, 1)), ("ORCA", "1", dt.date(2024, 3, 1)), ("PINE", "02", dt.date(2024, 3, 1))]
# Source, day and weekday; a silent day has no weekday.
REPORT = [
    ("ORCA", "01", "phone", "calls", -2, 2), ("ORCA", "01", "phone", "calls", 1, None), ("ORCA", "01", "phone", "calls", 2, None),
    ("ORCA", "01", "phone", "calls", 3, 7), ("ORCA", "01", "phone", "calls", 3, 7), ("ORCA", "01", "phone", "calls", 4, None),
    ("ORCA", "01", "phone", "calls", 5, 2), ("ORCA", "01", "phone", "gyro", 1, None), ("ORCA", "01", "phone", "gyro", 2, 6),
    ("PINE", "02", "physio", "acq", 0, 4),
]


def _frames(spark):
    return (spark.createDataFrame(REPORT, "study string, subject string, datatype string, category string, day int, weekday int"),
            spark.createDataFrame(CONSENTS, "study string, subject string, consent_date date"))


def test_collection_gaps(spark):
    got = {tuple(row)[3:] for row in collection_gaps(*_frames(spark)).collect()}
    march = [dt.date(2024, 3, day) for day in range(1, 6)]
    assert got == {("calls", 1, 2, 2, march[0], march[1]), ("calls", 4, 4, 1, march[3], march[3]),
                   ("gyro", 1, 1, 1, march[0], march[0])}


def test_participant_overview(spark):
    got = {tuple(row)[:2]: tuple(row)[3:] for row in participant_overview(*_frames(spark)).collect()}
    assert got == {("ORCA", "01"): (-2, 5, 3, 2, 2), ("ORCA", "1"): (None, None, 0, 0, 0), ("PINE", "02"): (0, 0, 0, 0, 1)}

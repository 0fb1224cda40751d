"""Device histories of made-up phones, against a walk through their rows in time."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortpulse.operators.devices import ATTRIBUTES, device_history
from cohortpulse.plans import phone

KEYS = "study string, subject string, device_id string, ts timestamp_ntz"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)


def test_history_equals_a_walk_in_time(spark):
    choose = random.Random(9)
    sent, seen, wanted = [], [], set()
    for number in range(40):
        device = ("S", "P", f"d{number}")
        rows = [(choose.randrange(20), [choose.choice([None, "a", "b", "Ä"]) for _ in ATTRIBUTES]) for _ in range(choose.randrange(6))]
        times = [choose.randrange(25) for _ in range(choose.randrange(9))]
        sent += [(*device, at(minute), *values) for minute, values in rows] * 2
        seen += [(*device, at(minute)) for minute in times]

        spans, state = [(None, [None] * len(ATTRIBUTES))], [None] * len(ATTRIBUTES)
        for minute in sorted({minute for minute, _ in rows}):
            now = [max((values[i] for m, values in rows if m == minute and values[i]), default=state[i]) for i in range(len(ATTRIBUTES))]
            if now != state:
                spans.append((minute, now))
                state = now
        for place, (since, values) in enumerate(spans):
            until = spans[place + 1][0] if place + 1 < len(spans) else None
            inside = [at(m) for m in times if (since is None or m >= since) and (until is None or m < until)]
            if inside or since is not None:
                wanted.add((*device, since if since is None else at(since), until if until is None else at(until), *values,
                            len(inside), min(inside, default=None), max(inside, default=None)))
    identifiers = spark.createDataFrame(sent, KEYS + "".join(f", {name} string" for name in ATTRIBUTES))
    found = device_history(spark.createDataFrame(seen, KEYS), identifiers).collect()
    assert {tuple(row) for row in found} == wanted and len(found) == len(wanted)


def test_history_covers_all_observations(spark, odd):
    from cohortpulse.sources.sensor import scan_sensor_csv
    assert phone.device_history_job(spark, odd).agg(F.sum("observations")).first()[0] == scan_sensor_csv(spark, odd).count()


def test_identifiers_on_the_study_calendar(spark):
    """Made-up registrations: one on the day of consent in New York, one of a participant without consent."""
    rows = [("G", "S", "P1", "d1", "identifiers", "f.csv", dt.datetime(2024, 1, 6, 3, 30, 5), None, "iOS"),
            ("G", "S", "P2", "d2", "identifiers", "f.csv", dt.datetime(2024, 1, 6, 3, 30), None, "iOS")]
    table = spark.createDataFrame(rows, "area string, study string, subject string, device_id string, stream string, file_name string, "
                                        "ts timestamp_ntz, file_stamp timestamp_ntz, device_os string")
    consents = spark.createDataFrame([("S", "P1", dt.date(2024, 1, 5))], "study string, subject string, consent_date date")
    row, = phone.device_identifiers(table, consents).collect()
    assert (row.subject, row.device_os, row.day, row.weekday, row.timeofday, row.UTC_offset) == ("P1", "iOS", 1, 5, "22:30:05", "-0500")
    assert not {"ts", "local_ts", "file_stamp"} & set(row.asDict())

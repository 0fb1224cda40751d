"""Study days of all sources, retention and freshness."""

from __future__ import annotations

import datetime as dt
import random
from functools import partial

from cohortpulse.operators.overview import cohort_retention, source_freshness
from cohortpulse.plans import phone, presence, study
from cohortpulse.sources.tables import read_table

REPORT = "study string, subject string, datatype string, category string, day int, weekday int"
CONSENTS = "study string, subject string, consent_date date"


def test_source_days_equal_those_of_the_study_report(spark, odd):
    columns = ["study", "subject", "datatype", "category", "day", "weekday", "UTC_offset"]
    days = presence.source_days(partial(read_table, spark, odd), phone.consents_of(spark, odd)).select(columns)
    wanted = study.study_report_job(spark, odd).select(columns).distinct()
    assert sorted(map(str, days.collect())) == sorted(map(str, wanted.collect()))


def made_up_study(spark, seed: int):
    """Observed days of a few participants, and those as a report with some gap rows."""
    choose = random.Random(seed)
    consents = [(s, f"P{i}", dt.date(2024, 1, 1) + dt.timedelta(choose.randrange(30))) for s in ("A", "B") for i in range(6)]
    observed = [(s, p, "phone", c, day) for s, p, _ in consents[:-2] for c in ("gps", "calls") if choose.random() < 0.8
                for day in sorted({choose.randint(-3, 60) for _ in range(12)})]
    rows = [(*row, 1) for row in observed] * 2 + [(*row[:4], 61, None) for row in observed[::9]]
    return consents, observed, spark.createDataFrame(rows, REPORT), spark.createDataFrame(consents, CONSENTS)


def test_freshness_and_retention_equal_plain_counts(spark):
    consents, observed, reports, sheet = made_up_study(spark, 4)
    start = {(s, p): date for s, p, date in consents}
    dates = [(s, p, d, c, start[s, p] + dt.timedelta(day - 1)) for s, p, d, c, day in observed]

    def latest(*key: str) -> dt.date:
        return max(row[-1] for row in dates if row[:len(key)] == key)
    wanted = {(*source, latest(*source), (latest(*source[:2]) - latest(*source)).days, (latest(source[0]) - latest(*source)).days)
              for source in {row[:4] for row in dates}}
    assert {tuple(row) for row in source_freshness(reports, sheet).collect()} == wanted

    wanted = set()
    for s in ("A", "B"):
        ended = {p: [w for w in range(1, 30) if start[s, p] + dt.timedelta(7 * w - 1) <= latest(s)] for t, p, _ in consents if t == s}
        for c in {row[3] for row in dates if row[0] == s}:
            for week in sorted(set().union(*ended.values())):
                completed = [p for p, weeks in ended.items() if week in weeks]
                delivering = {p for t, p, _, k, day in observed if (t, k) == (s, c) and p in completed and 7 * week - 6 <= day <= 7 * week}
                wanted.add((s, "phone", c, week, len(completed), len(delivering), len(delivering) / len(completed)))
    found = cohort_retention(reports, sheet).collect()
    assert {tuple(row) for row in found} == wanted and len(found) == len(wanted)


def test_study_without_data(spark):
    reports, sheet = spark.createDataFrame([], REPORT), spark.createDataFrame([("A", "P", dt.date(2024, 1, 1))], CONSENTS)
    assert source_freshness(reports, sheet).isEmpty() and cohort_retention(reports, sheet).isEmpty()

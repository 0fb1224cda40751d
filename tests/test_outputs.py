"""Written outputs: named CSV files, report replacement, ordered reports, incremental counts."""

from __future__ import annotations

import csv
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortpulse.plans import outputs, phone
from cohortpulse.sinks import report_table
from cohortpulse.sinks.report_table import clear_other_runs, read_report_table, write_report_table
from cohortpulse.streaming.incremental import run_incremental
from tests.oracle import rows_of


def _daily(spark):
    rows = [("S1", "P1", 1, 5, "-0500", 3), ("S1", "P1", 2, None, None, None), ("S1", "P1", 3, 7, "-0400", 1),
            ("S1", "P1", 3, 7, "-0500", 2), ("S1", "P 2", -1, 1, "-0500", 4)]
    return spark.createDataFrame(rows, "study string, subject string, day int, weekday int, "
                                       "UTC_offset string, n bigint")


def test_export_daily_names_content_and_replacement(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    listing = {r.file_name: r for r in outputs.export_daily(_daily(spark), out, "phone", "calls").collect()}
    assert set(listing) == {"S1-P1-phone_calls_report_daily-day1to3.csv", "S1-P 2-phone_calls_report_daily-day-1to-1.csv"}
    assert listing["S1-P1-phone_calls_report_daily-day1to3.csv"].rows == 4
    files = {os.path.basename(p): p for p in glob.glob(os.path.join(out, "**", "*.csv"), recursive=True)}
    assert set(files) == set(listing)
    with open(files["S1-P1-phone_calls_report_daily-day1to3.csv"]) as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["reftime", "day", "timeofday", "weekday", "study", "subject", "datatype", "category",
                        "UTC_offset", "n"]
    assert [(r[1], r[8]) for r in lines[1:]] == [("1", "-0500"), ("2", ""), ("3", "-0400"), ("3", "-0500")]
    assert lines[2][3] == "" and lines[1][6:8] == ["phone", "calls"]
    # A rerun with bounds replaces the participant's earlier file, whatever its name.
    outputs.export_daily(_daily(spark), out, "phone", "calls", day_from=2, day_to=5)
    names = {os.path.basename(p) for p in glob.glob(os.path.join(out, "**", "*.csv"), recursive=True)}
    assert names == {"S1-P1-phone_calls_report_daily-day2to5.csv"}  # the other participant has no rows left


def test_replaced_report_keeps_only_rerun_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    daily = _daily(spark).withColumns({"datatype": F.lit("phone"), "category": F.lit("calls")})
    write_report_table(daily, path)
    covered = daily.select("study", "subject", "datatype", "category").distinct()
    write_report_table(daily.where("day between 2 and 3"), path, covered=covered)
    got = rows_of(read_report_table(spark, path, daily.schema).toPandas(), daily.columns)
    want = rows_of(daily.where("day between 2 and 3").toPandas(), daily.columns)
    assert got == want


def test_ordered_report_files_ascend_by_day_then_offset(spark, sf001):
    result = outputs.ordered_report_job(spark, sf001)
    assert result.count() == phone.motion_daily_job(spark, sf001).count()
    folder = outputs.output_dir(spark, "ordered_report", sf001)
    for path in glob.glob(os.path.join(folder, "study=*", "subject=*", "stream=*", "*.parquet")):
        table = pq.read_table(path).to_pydict()
        keys = [(d, "" if o is None else o) for d, o in zip(table["day"], table["UTC_offset"])]
        assert keys == sorted(keys)


def test_incremental_counts_absorb_late_files_and_resume(spark, sf001, scratch_dir):
    motion = spark.read.parquet(os.path.join(sf001, "phone_motion.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    consent = spark.read.parquet(os.path.join(sf001, "consent_sheet.parquet"))
    # Newer files arrive first; files of earlier days arrive later.
    recent = F.col("utc_time") >= "2024-09"
    motion.where(recent).repartition(3).write.mode("append").parquet(landing)
    first = run_incremental(spark, landing, consent, state, max_files_per_trigger=1).count()
    motion.where(~recent | F.col("utc_time").isNull()).repartition(4).write.mode("append").parquet(landing)
    run_incremental(spark, landing, consent, state, max_files_per_trigger=2)
    final = run_incremental(spark, landing, consent, state)  # nothing new: resumes, changes nothing
    expected = phone.motion_daily_job(spark, sf001)
    assert first > 0
    assert rows_of(final.toPandas(), expected.columns) == rows_of(expected.toPandas(), expected.columns)


def test_many_small_reports_are_written_by_several_tasks(spark, scratch_dir):
    reports = spark.range(60).selectExpr("'S' as study", "concat('P', id) as subject", "'phone' as datatype", "'gyro' as category", "1 as day")
    path = f"{scratch_dir}/many_reports"
    write_report_table(reports, path)
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert len(files) == 60
    assert len({os.path.basename(file).split("-")[1] for file in files}) > 4


def test_only_a_rerun_looks_for_reports_to_clear(spark, scratch_dir, monkeypatch):
    cleared = []
    monkeypatch.setattr(report_table, "clear_other_runs", lambda *given: cleared.append(given) or clear_other_runs(*given))
    reports = spark.createDataFrame([("S", "P1", "phone", "gyro", 1), ("S", "P2", "phone", "gyro", 2)],
                                    "study string, subject string, datatype string, category string, day int")
    path = f"{scratch_dir}/runs"
    assert report_table.replace_all(reports, path).count() == 2
    assert not cleared
    assert [row.subject for row in report_table.replace_all(reports.where("day = 1"), path).collect()] == ["P1"]
    assert len(cleared) == 1

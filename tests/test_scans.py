"""Reports read each input once, on later runs too, and leave their unusable rows beside them."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortpulse.plans import blocks, coverage, outputs, phone, reports
from cohortpulse.sinks.report_table import replace_all
from cohortpulse.sources.sensor import sensor_rejects
from cohortpulse.sources.tables import read_table
from cohortpulse.streaming import incremental
from tests.oracle import rows_of


@pytest.mark.parametrize("job,table", [
    (phone.motion_seconds_job, "x"), (blocks.category_counts_job, "event"), (coverage.resample_dense_job, "call_type"), (phone.motion_daily_job, "x")])
def test_one_scan_for_each_table(spark, sf001, job, table):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    tables = re.findall(r"Location: InMemoryFileIndex.*?/(\w+)\.parquet", plan)
    assert len(tables) == len(set(tables)) == 2 or job is coverage.resample_dense_job and len(tables) == 1, tables


def test_rejects_lie_beside_the_report(spark, odd):
    first = reports.calls_daily(spark, odd)
    wanted = rows_of(first.toPandas(), first.columns)
    again = reports.calls_daily(spark, odd)
    assert rows_of(again.toPandas(), again.columns) == wanted
    written = spark.read.parquet(outputs.output_dir(spark, "calls_daily_rejects", odd)).collect()
    assert sorted(written) == sorted(sensor_rejects(read_table(spark, odd, "phone_calls"), "phone_calls").collect()) and written


def test_incremental_counts_take_a_single_file(spark, sf001, scratch_dir):
    """The table is one file here, and a folder of part files in the tests of later runs."""
    assert os.path.isfile(f"{sf001}/phone_motion.parquet")
    found = incremental.run_incremental(spark, f"{sf001}/phone_motion.parquet", read_table(spark, sf001, "consent_sheet"), scratch_dir)
    wanted = phone.motion_daily_job(spark, sf001)
    assert rows_of(found.toPandas(), wanted.columns) == rows_of(wanted.toPandas(), wanted.columns)


def test_a_large_ordered_report_spreads_over_files(spark, scratch_dir):
    """Files of a report, read by name, hold its rows in ascending order, and none holds most of a large report."""
    seconds = spark.range(40_000).select(
        F.lit("S").alias("study"), F.when(F.col("id") % 100 == 0, "P2").otherwise("P1").alias("subject"), F.lit("phone").alias("datatype"),
        F.lit("gyro").alias("category"), (F.col("id") % 7).cast("int").alias("day"), F.hash("id").cast("string").alias("timeofday"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        replace_all(seconds, f"{scratch_dir}/reports", order=("day", "timeofday"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(f"{scratch_dir}/reports/study=S/subject=P1/datatype=phone/category=gyro/*.parquet"))
    rows = [pq.read_table(file, partitioning=None).select(["day", "timeofday"]).to_pylist() for file in files]
    together = [tuple(row.values()) for part in rows for row in part]
    assert len(together) == 39_600 and together == sorted(together)
    assert max(map(len, rows)) < 20_000


def test_exact_daily_sums(spark):
    """Made-up readings of twelve decimals whose sum is just below half of the last place; the split doesn't matter."""
    values = [0.000499999999, 0.1, 0.2, 0.3] * 25 + [-0.011999999975 + 0.000000000000]
    rows = [("S", "P", dt.datetime(2024, 1, 5, 12), value) for value in values]
    consents = spark.createDataFrame([("S", "P", dt.date(2024, 1, 5))], "study string, subject string, consent_date date")
    wanted = float(round(sum(map(Decimal, map(repr, values))), 3))
    for parts in (1, 7):
        table = spark.createDataFrame(rows, "study string, subject string, ts timestamp_ntz, battery double").repartition(parts)
        assert blocks.daily_sum(table, consents, ["battery"]).first().battery_sum == wanted

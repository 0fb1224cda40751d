"""Later runs over changed inputs leave nothing of participants who withdrew; tables may be folders of part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortpulse.plans import outputs, phone, reports, study
from cohortpulse.streaming import incremental
from tests.oracle import rows_of

TABLES = ("phone_motion", "phone_calls", "phone_texts", "phone_radio", "phone_events", "file_manifest", "wearable_lines", "watch_forms")


@pytest.fixture()
def study_folder(spark, sf001, scratch_dir):
    """A copy of the study with the motion table and the consent sheet as folders of part files."""
    for name in TABLES:
        if name != "phone_motion":
            os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    spark.read.parquet(f"{sf001}/phone_motion.parquet").repartition(3).write.parquet(f"{scratch_dir}/phone_motion.parquet")
    spark.read.parquet(f"{sf001}/consent_sheet.parquet").write.parquet(f"{scratch_dir}/consent_sheet.parquet")
    return scratch_dir


def test_withdrawn_participant_leaves_every_output(spark, sf001, study_folder):
    jobs = (reports.motion_daily, outputs.ordered_report_job, incremental.incremental_daily_counts_job, study.study_report_job)
    expected = phone.motion_daily_job(spark, study_folder)
    wanted = rows_of(expected.toPandas(), expected.columns)
    for job in jobs[:3]:
        assert rows_of(job(spark, study_folder).toPandas(), expected.columns) == wanted
    jobs[3](spark, study_folder)
    gone = expected.select("subject").first().subject

    sheet = spark.read.parquet(f"{sf001}/consent_sheet.parquet")
    sheet.withColumn("consent", F.when(F.col("subject_id") != gone, F.col("consent"))).write.mode("overwrite").parquet(
        f"{study_folder}/consent_sheet.parquet")
    spark.catalog.clearCache()
    left = phone.motion_daily_job(spark, study_folder)
    for job in jobs:
        after = job(spark, study_folder)
        assert after.where(F.col("subject") == gone).isEmpty(), job.__name__
        if job is not study.study_report_job:
            assert after.count() == left.count()

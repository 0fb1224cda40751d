"""Coverage jobs: clock, week and calendar bins, dense series and missing percentages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.operators import coverage
from cohortpulse.operators.timeline import PARTICIPANT
from cohortpulse.sources.catalog import read_listing, scan_stamped_files
from cohortpulse.sources.sensor import read_observations, scan_sensor_csv

MOTION_AXES = ("x", "y", "z")


def _accelerometer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observations(spark, tables_dir, "phone_motion", keep=MOTION_AXES, streams=("accelerometer",))


def bin_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.bin_clock(_accelerometer(spark, tables_dir), MOTION_AXES, unit="hour")


def bin_weeks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.bin_weeks(_accelerometer(spark, tables_dir), MOTION_AXES)


def bin_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_observations(spark, tables_dir, "phone_events", keep=("battery",))
    return coverage.bin_calendar(events, ("battery",))


def resample_dense_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.resample_dense(read_observations(spark, tables_dir, "phone_calls"), unit="hour")


def missing_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.missing_percent(_accelerometer(spark, tables_dir))


def coverage_by_stream(spark: SparkSession, tables_dir: str,
                       frequencies: tuple[str, ...] = coverage.FREQUENCIES) -> DataFrame:
    """Coverage record per participant and motion stream (``assessment``)."""
    motion = (read_observations(spark, tables_dir, "phone_motion")
              .withColumn("assessment", F.col("stream")))
    keys = ("study", "subject", "assessment")
    missing = coverage.missing_percent(motion, keys=keys, frequencies=frequencies)
    return coverage.coverage_record(missing, keys, frequencies)


def coverage_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage record per participant over all phone streams and devices together."""
    seen = [rows.select(*PARTICIPANT, "ts") for rows in
            (scan_sensor_csv(spark, tables_dir), scan_stamped_files(read_listing(spark, tables_dir)))]
    return coverage.coverage_record(coverage.missing_percent(seen[0].unionByName(seen[1])), PARTICIPANT)

"""Daily reports of sources counted by file name.

Phone files named by their hour stamp (gps, device motion, audio recordings,
survey answers) are observations at that UTC instant.  Session files of the
behavioural task, eye-tracking and physiology sources, and interview files,
are observations at New York midnight of the date in their name or folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import NEW_YORK
from cohortpulse.operators.measures import recorded_in_new_york, summarize
from cohortpulse.operators.timeline import missing_days
from cohortpulse.plans.phone import STREAM_KEYS, consents_of
from cohortpulse.sources.catalog import (
    file_catalog, interview_files, read_listing, scan_session_files, scan_stamped_files,
)
from cohortpulse.sources.raw_files import file_intake
from cohortpulse.sources.tables import read_table
from cohortpulse.sources.tree import read_tree, tree_inventory

CATEGORY_KEYS = ("study", "subject", "category")


def _stamped(listing: DataFrame, streams: tuple[str, ...], extensions: tuple[str, ...] | None = None) -> DataFrame:
    files = scan_stamped_files(listing).where(F.col("stream").isin(*streams))
    if extensions is not None:
        files = files.where(F.col("extension").isin(*extensions))
    return files


def hourly_files_daily(listing: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """``hours``: gps and device-motion files per participant, stream and day."""
    return summarize(_stamped(listing, ("gps", "devicemotion")), consents,
                     [F.count("*").alias("hours")], keys=STREAM_KEYS, **zones)


def recordings_daily(listing: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """``recordings``: audio recording files per participant and day."""
    return summarize(_stamped(listing, ("audio_recordings",)), consents,
                     [F.count("*").alias("recordings")], keys=STREAM_KEYS, **zones)


def survey_answers_daily(listing: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """``surveys``: survey answer ``.csv`` files per participant and day."""
    return summarize(_stamped(listing, ("survey_answers",)), consents,
                     [F.count("*").alias("surveys")], keys=STREAM_KEYS, **zones)


def survey_answer_missing_days(listing: DataFrame, consents: DataFrame) -> DataFrame:
    """Study days in ``1..last day`` without a survey answer file: ``study, subject, day``."""
    observed = survey_answers_daily(listing, consents).where(F.col("surveys").isNotNull())
    return missing_days(observed, ("study", "subject"))


def _session_obs(listing: DataFrame, data_type: str) -> DataFrame:
    files = scan_session_files(listing).where(F.col("data_type") == data_type)
    return files.withColumn("ts", F.col("session_date").cast("timestamp_ntz"))


def _session_ids() -> F.Column:
    """Sorted distinct session ids of a report row, comma-joined (a handful per day)."""
    return F.array_join(F.array_sort(F.collect_set("session_id")), ",").alias("session_id")


def task_runs_daily(listing: DataFrame, consents: DataFrame, out_zone: str = NEW_YORK) -> DataFrame:
    """``nSeries`` per participant, task and day, with the day's session ids."""
    return summarize(_session_obs(listing, "mri_behav"), consents,
                     [F.count("*").alias("nSeries"), _session_ids()],
                     keys=CATEGORY_KEYS, **recorded_in_new_york(out_zone))


def eye_tracking_daily(listing: DataFrame, consents: DataFrame, out_zone: str = NEW_YORK) -> DataFrame:
    """Long form: ``n`` files per participant, kind (``mov``/``edf``), measure and day."""
    report = summarize(_session_obs(listing, "mri_eye"), consents,
                       [F.count("*").alias("n"), _session_ids()],
                       keys=(*CATEGORY_KEYS, "measure"), **recorded_in_new_york(out_zone), gap_keys=CATEGORY_KEYS)
    return report.select("study", "subject", "category", "day", "weekday", "UTC_offset",
                         "measure", "n", "session_id")


def physio_daily(listing: DataFrame, consents: DataFrame, out_zone: str = NEW_YORK) -> DataFrame:
    """``nFiles`` physiology recordings per participant and day, category ``acq``."""
    return summarize(_session_obs(listing, "physio"), consents,
                     [F.count("*").alias("nFiles"), _session_ids()],
                     keys=CATEGORY_KEYS, **recorded_in_new_york(out_zone))


def interview_files_daily(listing: DataFrame, consents: DataFrame, out_zone: str = NEW_YORK) -> DataFrame:
    """``nFiles`` interview media files per participant, file type and day."""
    files = interview_files(listing).withColumn("ts", F.col("session_date").cast("timestamp_ntz"))
    return summarize(files, consents, [F.count("*").alias("nFiles")], keys=CATEGORY_KEYS,
                     **recorded_in_new_york(out_zone))


def tree_inventory_of(spark: SparkSession, root: str) -> DataFrame:
    """Files, empty files and bytes per participant and data type, counted in the folders below ``root``."""
    return tree_inventory(file_catalog(read_tree(spark, root), root))


def raw_file_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every raw phone file: its status, lines, observations and time span."""
    return file_intake(read_table(spark, tables_dir, "study_files"))


def hourly_files_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_files_daily(read_listing(spark, tables_dir), consents_of(spark, tables_dir))


def recordings_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recordings_daily(read_listing(spark, tables_dir), consents_of(spark, tables_dir))


def survey_answers_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_answers_daily(read_listing(spark, tables_dir), consents_of(spark, tables_dir))


def fill_missing_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_answer_missing_days(read_listing(spark, tables_dir), consents_of(spark, tables_dir))


def task_runs_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_runs_daily(read_listing(spark, tables_dir), consents_of(spark, tables_dir))


def eye_tracking_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eye_tracking_daily(read_listing(spark, tables_dir), consents_of(spark, tables_dir))


def physio_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return physio_daily(read_listing(spark, tables_dir), consents_of(spark, tables_dir))


def interview_files_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interview_files_daily(read_listing(spark, tables_dir), consents_of(spark, tables_dir))

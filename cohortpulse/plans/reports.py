"""Report jobs: each works out a report, writes it to its report table and returns what the table holds.

A table is partitioned by study, participant, data type and category.  A later
run replaces all of its reports; those without rows by then end empty.  Input
rows that a report can't use are written beside it, each with the reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.operators.imaging import imaging_reports
from cohortpulse.plans import clinic, files, phone
from cohortpulse.plans.outputs import output_dir
from cohortpulse.sinks.report_table import replace_all
from cohortpulse.sources import raw_files
from cohortpulse.sources.imaging import image_headers
from cohortpulse.sources.sensor import sensor_observations, sensor_rejects
from cohortpulse.sources.tables import read_table

Job = Callable[[SparkSession, str], DataFrame]


def _unusable_rows(table: str) -> Job:
    """The rows of a phone table that are no observations."""
    return lambda spark, tables_dir: sensor_rejects(read_table(spark, tables_dir, table), table)


def write_report(report: DataFrame, path: str, datatype: str, category: str | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Replace all reports at ``path`` and return the new ones; without a ``category``, the stream names it."""
    labels = {"datatype": F.lit(datatype), "category": F.lit(category) if category else F.col("stream")}
    labelled = report.withColumns({name: value for name, value in labels.items() if name not in report.columns})
    return replace_all(labelled, path, order=order).select(*report.columns)


def _written(job: Job, datatype: str, category: str | None = None, rejects: Job | None = None, order: Sequence[str] = ()) -> Job:
    """``job`` with its report written, in ``order`` if given, and its ``rejects`` at the same time."""
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        name = job.__name__.removeprefix("_").removesuffix("_job")
        with ThreadPoolExecutor(1) as beside:
            if rejects:
                unusable = beside.submit(lambda: rejects(spark, tables_dir).write.mode("overwrite").parquet(
                    output_dir(spark, f"{name}_rejects", tables_dir)))
            found = write_report(job(spark, tables_dir), output_dir(spark, name, tables_dir), datatype, category, order)
            if rejects:
                unusable.result()
        return found

    run.__name__, run.__doc__ = job.__name__, job.__doc__
    return run


def _motion_daily_from_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily motion samples counted in the phone CSV files themselves; unusable files and lines are kept apart."""
    files = read_table(spark, tables_dir, "study_files").where(raw_files.table_of_file() == "phone_motion")
    rows = raw_files.write_file_rows(files, output_dir(spark, "motion_file_rows", tables_dir))
    obs = sensor_observations(raw_files.study_table(rows, "phone_motion"), "phone_motion", keep=(), streams=phone.MOTION_STREAMS)
    return phone.motion_daily(obs, phone.consents_of(spark, tables_dir))


motion_daily = _written(phone.motion_daily_job, "phone", rejects=_unusable_rows("phone_motion"))
motion_daily_from_files = _written(_motion_daily_from_files_job, "phone")
motion_seconds = _written(phone.motion_seconds_job, "phone", order=("day", "timeofday", "UTC_offset"))
app_log_daily = _written(phone.app_log_daily_job, "phone", "app_log", rejects=_unusable_rows("phone_events"))
calls_daily = _written(phone.calls_daily_job, "phone", "calls", rejects=_unusable_rows("phone_calls"))
texts_daily = _written(phone.texts_daily_job, "phone", "texts", rejects=_unusable_rows("phone_texts"))
bluetooth_daily = _written(phone.bluetooth_daily_job, "phone", "bluetooth", rejects=_unusable_rows("phone_radio"))
wifi_daily = _written(phone.wifi_daily_job, "phone", "wifi", rejects=_unusable_rows("phone_radio"))
power_state_daily = _written(phone.power_state_daily_job, "phone", "power_state", rejects=_unusable_rows("phone_events"))
proximity_daily = _written(phone.proximity_daily_job, "phone", "proximity", rejects=_unusable_rows("phone_events"))
reachability_daily = _written(phone.reachability_daily_job, "phone", "reachability", rejects=_unusable_rows("phone_events"))
ios_log_daily = _written(phone.ios_log_daily_job, "phone", "ios_log", rejects=_unusable_rows("phone_events"))
survey_timings_daily = _written(phone.survey_timings_daily_job, "phone", "survey_timings", rejects=_unusable_rows("phone_events"))
hourly_files_daily = _written(files.hourly_files_daily_job, "phone")
recordings_daily = _written(files.recordings_daily_job, "phone", "audio_recordings")
survey_answers_daily = _written(files.survey_answers_daily_job, "phone", "survey_answers")
task_runs_daily = _written(files.task_runs_daily_job, "mri_behav", "task_runs")
eye_tracking_daily = _written(files.eye_tracking_daily_job, "mri_eye", "eye_tracking")
physio_daily = _written(files.physio_daily_job, "physio", "physio")
interview_files_daily = _written(files.interview_files_daily_job, "onsite_interview", "interview_files")
actigraphy_daily = _written(clinic.actigraphy_daily_job, "actigraphy", "actigraphy", clinic.wearable_rejects_job)
watch_swap_daily = _written(clinic.watch_swap_daily_job, "surveys", "watch_swap", clinic.form_rejects_job)
imaging_series = _written(clinic.imaging_series_job, "mri", "series")
imaging_devices = _written(clinic.imaging_devices_job, "mri", "devices")
imaging_bold = _written(clinic.imaging_bold_job, "mri", "bold")


def imaging_report_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series, device and BOLD reports from the image files themselves; returns the series.

    The headers are read once, to a table that keeps unreadable files apart by reason.
    """
    out_dir = output_dir(spark, "imaging_report_from_files", tables_dir)
    headers = image_headers(read_table(spark, tables_dir, "image_files"))
    headers.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("problem").parquet(f"{out_dir}/headers")
    readable = spark.read.schema(headers.schema).parquet(f"{out_dir}/headers").where("problem is null")
    reports, series = imaging_reports(readable, phone.consents_of(spark, tables_dir))
    try:
        written = {name: write_report(report, f"{out_dir}/{name}", "mri", name) for name, report in reports.items()}
    finally:
        series.unpersist()
    return written["series"]

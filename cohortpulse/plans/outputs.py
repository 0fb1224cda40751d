"""Written outputs: report table, named CSV reports, coverage records, ordered reports.

Outputs go below the cluster's shared folder (``spark.checkpoint.dir``) in
``cohortpulse-output/<output>/<dataset key>``, one place per input folder, so
rerunning over the same study replaces its earlier reports.
"""

from __future__ import annotations

import hashlib
import uuid
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.operators.reports import label_report
from cohortpulse.operators.timeline import day_range
from cohortpulse.plans import coverage, phone
from cohortpulse.session import saved, shared_work_dir
from cohortpulse.sinks.named_csv import export_named_csv
from cohortpulse.sinks.report_table import read_report_table, replace_all, write_report_table

DEFAULT_TAG = "report"


def output_dir(spark: SparkSession, output: str, tables_dir: str) -> str:
    """``<shared folder>/cohortpulse-output/<output>/<key of the input folder>``."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_work_dir(spark)}/cohortpulse-output/{output}/{key}"


def _bounds_name(prefix: Column, grain: str, tag: str, day_from: int | None, day_to: int | None) -> Column:
    lo = F.lit(day_from) if day_from is not None else F.col("day_min")
    hi = F.lit(day_to) if day_to is not None else F.col("day_max")
    return F.concat(prefix, F.lit(f"_{tag}_{grain}-day"), lo.cast("string"), F.lit("to"), hi.cast("string"),
                    F.lit(".csv"))


def export_daily(report: DataFrame, out_dir: str, datatype: str, category: str, tag: str = DEFAULT_TAG,
                 day_from: int | None = None, day_to: int | None = None) -> DataFrame:
    """One CSV per participant: ``<study>-<subject>-<datatype>_<category>_<tag>_daily-day<from>to<to>.csv``.

    Bounds are the requested ones, else the report's smallest and largest day
    (gap rows included).  Rows outside the bounds are left out; a report
    without rows writes no file.  Columns in report order, nulls empty.
    """
    labelled = label_report(day_range(report, day_from, day_to), datatype, category)
    prefix = F.concat_ws("-", F.col("study"), F.col("subject"), F.lit(f"{datatype}_{category}"))
    return export_named_csv(labelled, out_dir, ("study", "subject", "datatype", "category"),
                            _bounds_name(prefix, "daily", tag, day_from, day_to),
                            labelled.columns, ("day", "UTC_offset"), listing_keys=("study", "subject"))


def export_seconds(report: DataFrame, out_dir: str, datatype: str, tag: str = DEFAULT_TAG,
                   day_from: int | None = None, day_to: int | None = None) -> DataFrame:
    """One CSV per participant and stream:
    ``<study>-<subject>-<datatype>_<stream>_<tag>_seconds-day<from>to<to>.csv``, rows by day,
    time of day and offset."""
    bounded = day_range(report, day_from, day_to)
    staged = label_report(bounded, datatype, F.col("stream"), keep=("stream",))
    content = [c for c in staged.columns if c != "stream"]
    prefix = F.concat_ws("-", F.col("study"), F.col("subject"), F.concat(F.lit(f"{datatype}_"), F.col("stream")))
    return export_named_csv(staged, out_dir, ("study", "subject", "stream"),
                            _bounds_name(prefix, "seconds", tag, day_from, day_to),
                            content, ("day", "timeofday", "UTC_offset"),
                            listing_keys=("study", "subject", "stream"))


def export_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily call reports as named CSV files, listed."""
    return export_daily(phone.calls_daily_job(spark, tables_dir), output_dir(spark, "export_daily", tables_dir),
                        "phone", "calls")


def export_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second motion reports as named CSV files, one per stream, listed."""
    return export_seconds(phone.motion_seconds_job(spark, tables_dir),
                          output_dir(spark, "export_seconds", tables_dir), "phone")


def write_daily_reports(report: DataFrame, path: str, datatype: str, category: str | Column,
                        covered: DataFrame | None = None) -> None:
    """Write a daily report into the report table, replacing those participants' reports."""
    cat = F.lit(category) if isinstance(category, str) else category
    write_report_table(report.withColumns({"datatype": F.lit(datatype), "category": cat}), path, covered)


def replace_reports(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the motion reports in full, then rerun them for study days 1-10.

    The rerun covers the same participants and streams, so each of their
    reports ends holding exactly the rerun's rows (a report with none in the
    window ends empty).  Returns the table's final content.
    """
    full = saved(phone.motion_daily_job(spark, tables_dir))
    write_daily_reports(full, path, "phone", F.col("stream"))
    covered = (full.select("study", "subject", "stream").distinct()
               .withColumns({"datatype": F.lit("phone"), "category": F.col("stream")}))
    write_daily_reports(day_range(full, 1, 10), path, "phone", F.col("stream"), covered=covered)
    schema = full.withColumns({"datatype": F.lit("phone"), "category": F.col("stream")}).schema
    table = read_report_table(spark, path, schema)
    return table.select(*full.columns)


def replace_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = uuid.uuid4().hex
    return replace_reports(spark, tables_dir, f"{output_dir(spark, 'replace_reports', tables_dir)}/{run}")


def ordered_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion daily reports written one file per report, rows by day then offset."""
    return replace_all(phone.motion_daily_job(spark, tables_dir), output_dir(spark, "ordered_report", tables_dir),
                       ("study", "subject", "stream"), ("day", "UTC_offset"))


def export_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage records per participant and motion stream, written as a table."""
    return replace_all(coverage.coverage_by_stream(spark, tables_dir), output_dir(spark, "export_coverage", tables_dir),
                       ("study", "subject"))


def coverage_by_subject_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage records per participant over all phone streams, written as a table."""
    return replace_all(coverage.coverage_by_subject(spark, tables_dir), output_dir(spark, "coverage_by_subject", tables_dir),
                       ("study",))

"""Whole-study run: every daily summary of every consented participant in one long table.

Each summary's numeric measures are unpivoted to ``measure, value`` rows (a
map column gives one row per key, ``<column>.<key>``); a gap row gives one
row with both null.  The reports are written to the report table by
participant, data type and category (replacing earlier reports of the same
participant and category), and rejected rows and files to a rejects table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, MapType, NumericType, StringType, StructField, StructType,
)

from cohortpulse.functions.calendar import NEW_YORK, UTC
from cohortpulse.functions.text import camel_case, camel_case_text
from cohortpulse.operators.timeline import day_range
from cohortpulse.plans import clinic, files, outputs, phone
from cohortpulse.sinks.report_table import RUN, clear_other_runs, has_reports, read_report_table, write_report_table
from cohortpulse.sources import catalog, forms, raw_files, wearable
from cohortpulse.sources.catalog import select_values
from cohortpulse.sources.consent import consent_dates
from cohortpulse.sources.sensor import sensor_observations, sensor_rejects
from cohortpulse.sources.tables import PHONE_TABLES, read_table

LONG_SCHEMA = (("study", StringType()), ("subject", StringType()), ("datatype", StringType()),
               ("category", StringType()), ("day", IntegerType()), ("weekday", IntegerType()),
               ("UTC_offset", StringType()), ("measure", StringType()), ("value", DoubleType()))
LONG_COLUMNS = tuple(c for c, _ in LONG_SCHEMA)

Tables = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Selection:
    """What a study run covers.  An absent list means all; values match exactly.

    ``streams`` and ``in_zone`` concern phone sources only.  The day bounds are
    study days, inclusive, and apply last: gap days come from the full data.
    """
    studies: Sequence[str] | None = None
    subjects: Sequence[str] | None = None
    data_types: Sequence[str] | None = None
    streams: Sequence[str] | None = None
    day_from: int | None = None
    day_to: int | None = None
    in_zone: str = UTC
    out_zone: str = NEW_YORK

    def takes(self, datatype: str, category: str | None) -> bool:
        """Whether a summary of ``category`` (None: several) has anything to report."""
        by_stream = datatype == "phone" and category is not None and self.streams is not None
        return (self.data_types is None or datatype in self.data_types) and (not by_stream or category in self.streams)

    def apply(self, report: DataFrame, datatype: str) -> DataFrame:
        """The selected rows of a summary; all but the day bounds are pushed down to its scan."""
        chosen = select_values(report, study=self.studies, subject=self.subjects,
                               stream=self.streams if datatype == "phone" and "stream" in report.columns else None)
        return day_range(chosen, self.day_from, self.day_to)

    def covered(self, reports: DataFrame) -> DataFrame:
        """The rows of a report table that lie within the selected reports, whatever their days."""
        def labels(names: Sequence[str] | None) -> list[str] | None:
            return None if names is None else [camel_case_text(name) for name in names]
        chosen = select_values(reports, study=self.studies, subject=self.subjects, datatype=labels(self.data_types))
        if self.streams is None:
            return chosen
        return chosen.where((F.col("datatype") != "phone") | F.col("category").isin(*labels(self.streams)))


class StudyInputs:
    """The inputs of a study run: its tables, consent dates and zones.

    Each summary scans only the columns and streams that it needs; nothing but
    the consent dates, one row per participant, is kept between summaries.
    """

    def __init__(self, table: Tables, selection: Selection):
        self.table = table
        self.consents = consent_dates(table("consent_sheet")).persist(StorageLevel.MEMORY_AND_DISK)
        self.listing = table("file_manifest")
        self.out_zone = selection.out_zone
        self.zones = {"in_zone": selection.in_zone, "out_zone": selection.out_zone}

    def observations(self, table: str, streams: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
        return sensor_observations(self.table(table), table, keep=tuple(keep), streams=streams and tuple(streams))


Build = Callable[[StudyInputs], DataFrame]


def _phone(summary: Callable[..., DataFrame], table: str, streams: Sequence[str] | None = None, keep: Sequence[str] = ()) -> Build:
    return lambda i: summary(i.observations(table, streams, keep), i.consents, **i.zones)


def _stamped(summary: Callable[..., DataFrame]) -> Build:
    return lambda i: summary(i.listing, i.consents, **i.zones)


def _dated(summary: Callable[..., DataFrame], table: str = "file_manifest") -> Build:
    return lambda i: summary(i.table(table), i.consents, out_zone=i.out_zone)


# Summary name, data type, category (a literal, or None to use the report's
# own ``stream``/``category`` column) and how to build it, in report order.
SUMMARIES: tuple[tuple[str, str, str | None, Build], ...] = (
    ("motion_daily", "phone", None, _phone(phone.motion_daily, "phone_motion", phone.MOTION_STREAMS)),
    ("app_log_daily", "phone", "app_log", _phone(phone.app_log_daily, "phone_events", ["app_log"])),
    ("hourly_files_daily", "phone", None, _stamped(files.hourly_files_daily)),
    ("recordings_daily", "phone", None, _stamped(files.recordings_daily)),
    ("survey_answers_daily", "phone", None, _stamped(files.survey_answers_daily)),
    ("calls_daily", "phone", "calls",
     _phone(phone.calls_daily, "phone_calls", keep=["call_type", "duration_in_seconds", "hashed_phone_number"])),
    ("texts_daily", "phone", "texts",
     _phone(phone.texts_daily, "phone_texts", keep=["sent_vs_received", "message_length", "hashed_phone_number"])),
    ("bluetooth_daily", "phone", "bluetooth",
     _phone(phone.bluetooth_daily, "phone_radio", ["bluetooth"], ["hashed_mac", "rssi"])),
    ("wifi_daily", "phone", "wifi", _phone(phone.wifi_daily, "phone_radio", ["wifi"], ["hashed_mac", "rssi", "frequency"])),
    ("power_state_daily", "phone", "power_state",
     _phone(phone.power_state_daily, "phone_events", ["power_state"], ["event"])),
    ("proximity_daily", "phone", "proximity", _phone(phone.proximity_daily, "phone_events", ["proximity"], ["event"])),
    ("reachability_daily", "phone", "reachability",
     _phone(phone.reachability_daily, "phone_events", ["reachability"], ["event"])),
    ("ios_log_daily", "phone", "ios_log",
     _phone(phone.ios_log_daily, "phone_events", ["ios_log"], ["event", "battery", "memory"])),
    ("survey_timings_daily", "phone", "survey_timings",
     _phone(phone.survey_timings_daily, "phone_events", ["survey_timings"], ["event", "question_id"])),
    ("actigraphy_daily", "actigraphy", None, _dated(clinic.actigraphy_daily, "wearable_lines")),
    ("task_runs_daily", "mri_behav", None, _dated(files.task_runs_daily)),
    ("physio_daily", "physio", None, _dated(files.physio_daily)),
    ("interview_files_daily", "onsite_interview", None, _dated(files.interview_files_daily)),
    ("watch_swap_daily", "surveys", None, _dated(clinic.watch_swap_daily, "watch_forms")),
)


def _map_entry(name: str):
    return lambda e: F.struct(F.concat(F.lit(f"{name}."), e["key"]).alias("measure"),
                              e["value"].cast("double").alias("value"))


def long_form(report: DataFrame, datatype: str, category: str | None) -> DataFrame:
    """Unpivot a daily report to ``LONG_COLUMNS``."""
    if category is not None:
        cat: Column = F.lit(category)
    elif "stream" in report.columns:
        cat = F.col("stream")
    else:
        cat = F.col("category")
    skip = {"study", "subject", "stream", "category", "day", "weekday", "UTC_offset", "session_id"}
    entries = []
    for field in report.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, MapType):
            entries.append(F.transform(F.map_entries(F.col(field.name)), _map_entry(field.name)))
        elif isinstance(field.dataType, NumericType):
            entries.append(F.array(F.struct(F.lit(field.name).alias("measure"),
                                            F.col(field.name).cast("double").alias("value"))))
    gap = F.array(F.struct(F.lit(None).cast("string").alias("measure"), F.lit(None).cast("double").alias("value")))
    all_entries = F.when(F.col("weekday").isNull(), gap).otherwise(F.concat(*entries))
    return report.select(
        "study", "subject", F.lit(datatype).alias("_dt"), cat.alias("_cat"), "day", "weekday", "UTC_offset",
        F.explode(all_entries).alias("e"),
    ).select("study", "subject", camel_case(F.col("_dt")).alias("datatype"),
             camel_case(F.col("_cat")).alias("category"), "day", "weekday", "UTC_offset",
             F.col("e.measure").alias("measure"), F.col("e.value").alias("value"))


def study_rejects(table: Tables) -> DataFrame:
    """Rejected rows and files of every source: ``source, path, detail, reason``."""
    sensor = reduce(DataFrame.unionByName, [sensor_rejects(table(name), name) for name in PHONE_TABLES]).select(
        "source", "path", F.col("utc_time").alias("detail"), "reason")
    lines = wearable.wearable_rejects(table("wearable_lines")).where(
        F.col("reason") != "preamble").select(
        F.lit("wearable_lines").alias("source"), "path", F.col("line_no").cast("string").alias("detail"), "reason")
    form = forms.form_rejects(table("watch_forms")).select(
        F.lit("watch_forms").alias("source"), "path", F.col("record_no").cast("string").alias("detail"), "reason")
    unmatched = catalog.unmatched_files(table("file_manifest")).select(
        F.lit("file_manifest").alias("source"), "path", F.col("data_type").alias("detail"),
        F.when(F.col("hidden"), F.lit("hidden")).otherwise(F.lit("unmatched")).alias("reason"))
    return sensor.unionByName(lines).unionByName(form).unionByName(unmatched)


def run_study(spark: SparkSession, table: Tables, out_dir: str, selection: Selection = Selection(),
              parallel_jobs: int = 8) -> DataFrame:
    """Write every selected summary's reports below ``out_dir`` and return them.

    ``table`` gives a study table by its name.  Each summary is its own Spark
    job writing its own (data type, category) partitions of the report table;
    the jobs are submitted from a few driver threads so that small summaries
    share the cluster instead of queueing.  Their partition sets are disjoint,
    so concurrent dynamic overwrites do not touch each other's reports.

    Earlier reports within the selection are replaced, and no others.  A run of
    everything also writes the rejected rows and files.
    """
    reports, run = f"{out_dir}/reports", uuid.uuid4().hex
    inputs, rerun = StudyInputs(table, selection), has_reports(spark, reports)

    def write(datatype: str, category: str | None, build: Build) -> None:
        report = long_form(selection.apply(build(inputs), datatype), datatype, category)
        write_report_table(report.withColumn(RUN, F.lit(run)), reports)

    def write_rejects() -> None:
        # Every partition is replaced, also that of a source without rejects by now.
        (study_rejects(table).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("source").parquet(f"{out_dir}/rejects"))

    try:
        inputs.consents.count()
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            futures = [pool.submit(write, datatype, category, build)
                       for _, datatype, category, build in SUMMARIES if selection.takes(datatype, category)]
            if selection == Selection():
                futures.append(pool.submit(write_rejects))
            for future in futures:
                future.result()
    finally:
        inputs.consents.unpersist()
    schema = StructType([*(StructField(c, t) for c, t in LONG_SCHEMA), StructField(RUN, StringType())])
    if rerun:
        clear_other_runs(spark, reports, schema, run, within=selection.covered)
    return selection.covered(read_report_table(spark, reports, schema)).drop(RUN)


def study_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected row, line, record and unmatched file of the study, with its reason."""
    return study_rejects(partial(read_table, spark, tables_dir))


def _run_on_tables(spark: SparkSession, tables_dir: str, output: str, selection: Selection = Selection()) -> DataFrame:
    return run_study(spark, partial(read_table, spark, tables_dir), outputs.output_dir(spark, output, tables_dir), selection)


def study_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole study: write reports and rejects, return the report table."""
    return _run_on_tables(spark, tables_dir, "study_report")


def selected_study_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sixty study days of two studies' motion, calls, power, location, wrist-recorder and physiology data, in Los Angeles time."""
    return _run_on_tables(spark, tables_dir, "selected_study_report", Selection(
        studies=["ORCA", "PINE"], data_types=["phone", "actigraphy", "physio"],
        streams=["accelerometer", "calls", "power_state", "gps"], day_from=1, day_to=60, out_zone="America/Los_Angeles"))


def study_report_from_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole study on its raw files: their rows are written to a table first, unusable ones apart."""
    out_dir = outputs.output_dir(spark, "study_report_from_files", tables_dir)
    rows = raw_files.write_file_rows(read_table(spark, tables_dir, "study_files"), f"{out_dir}/file_rows")

    def table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name) if name == "file_manifest" else raw_files.study_table(rows, name)
    return run_study(spark, table, out_dir)

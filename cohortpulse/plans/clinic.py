"""Reports of the wrist recorder, watch-swap forms and imaging sessions, and
the scan jobs of the file-tree sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import NEW_YORK
from cohortpulse.operators.imaging import (
    bold_report, classify_series, devices_report, imaging_attributes, imaging_series, series_dates, series_report,
)
from cohortpulse.operators.measures import recorded_in_new_york, summarize
from cohortpulse.operators.timeline import PARTICIPANT
from cohortpulse.plans.files import CATEGORY_KEYS
from cohortpulse.plans.phone import consents_of
from cohortpulse.sources import catalog, forms, sensor, wearable
from cohortpulse.sources.tables import read_table

WEARABLE_CATEGORY = "GENEActiv"
WATCH_SWAP_CATEGORY = "watchSwap"


def actigraphy_daily(lines: DataFrame, consents: DataFrame, out_zone: str = NEW_YORK) -> DataFrame:
    """``data_points``: wrist-recorder samples per participant and day (New York wall time)."""
    samples = (wearable.scan_wearable_csv(lines).select("study", "subject", F.col("local_ts").alias("ts"))
               .withColumn("category", F.lit(WEARABLE_CATEGORY)))
    return summarize(samples, consents, [F.count("*").alias("data_points")], keys=CATEGORY_KEYS,
                     **recorded_in_new_york(out_zone))


def watch_swap_daily(form_table: DataFrame, consents: DataFrame, out_zone: str = NEW_YORK) -> DataFrame:
    """Daily mean watch sampling rate and wearing hand (blank values count as 0)."""
    records = forms.watch_swap_records(form_table).withColumn("category", F.lit(WATCH_SWAP_CATEGORY))
    return summarize(records, consents, [F.avg("frequency").alias("frequency"), F.avg("hand").alias("hand")],
                     keys=CATEGORY_KEYS, **recorded_in_new_york(out_zone))


def visit_inventory(listing: DataFrame, headers: DataFrame) -> DataFrame:
    """What each on-site visit produced: scans, task runs, eye-tracking, physiology and interview files per date.

    Dates are taken as written; consent plays no part.  ``session_ids`` lists
    the sessions of the counted task, eye-tracking and physiology files.
    """
    visit = [*PARTICIPANT, "session_date"]
    none = F.lit(None).cast("string").alias("session_id")
    found = (catalog.scan_session_files(listing).select(*visit, F.col("data_type").alias("_kind"), "session_id")
             .unionByName(catalog.interview_files(listing).select(*visit, F.lit("interview").alias("_kind"), none))
             .unionByName(series_dates(headers).select(*visit, F.lit("scan").alias("_kind"), none)))
    counts = {"scan_series": "scan", "task_runs": "mri_behav", "eye_files": "mri_eye", "physio_files": "physio",
              "interview_files": "interview"}
    sessions = F.array_sort(F.collect_set("session_id"))
    return (found.withColumnRenamed("session_date", "visit_date").groupBy(*PARTICIPANT, "visit_date")
            .agg(*[F.count_if(F.col("_kind") == kind).alias(name) for name, kind in counts.items()],
                 F.when(F.size(sessions) > 0, F.array_join(sessions, ",")).alias("session_ids")))


def _headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "imaging_headers")


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imaging_series(_headers(spark, tables_dir), consents_of(spark, tables_dir))


# Jobs over a study folder -------------------------------------------------

def actigraphy_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actigraphy_daily(read_table(spark, tables_dir, "wearable_lines"), consents_of(spark, tables_dir))


def watch_swap_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watch_swap_daily(read_table(spark, tables_dir, "watch_forms"), consents_of(spark, tables_dir))


def scan_wearable_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wearable.scan_wearable_csv(read_table(spark, tables_dir, "wearable_lines"))


def wearable_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrist-recorder lines past the preamble that give no sample, and lines of exports that do not qualify."""
    rejects = wearable.wearable_rejects(read_table(spark, tables_dir, "wearable_lines"))
    return rejects.where(F.col("reason") != "preamble")


def scan_form_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forms.scan_form_json(read_table(spark, tables_dir, "watch_forms"))


def form_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forms.form_rejects(read_table(spark, tables_dir, "watch_forms"))


def scan_imaging_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of every image file, as the imaging reports read them."""
    return _headers(spark, tables_dir)


def classify_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_series(_headers(spark, tables_dir))


def imaging_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imaging_attributes(_headers(spark, tables_dir))


def imaging_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_report(_series(spark, tables_dir))


def imaging_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices_report(_series(spark, tables_dir))


def imaging_bold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bold_report(_series(spark, tables_dir))


def visit_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_inventory(catalog.read_listing(spark, tables_dir), _headers(spark, tables_dir))


def file_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.file_catalog(catalog.read_listing(spark, tables_dir))


def select_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = catalog.file_catalog(catalog.read_listing(spark, tables_dir))
    chosen = catalog.select_cohort(cat, studies=["ORCA", "PINE"], data_types=["phone"],
                                   streams=["gps", "audio_recordings"])
    return chosen.select("path", "study", "subject", "data_type", "stream")


def scan_stamped_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.scan_stamped_files(catalog.read_listing(spark, tables_dir))


def scan_session_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.scan_session_files(catalog.read_listing(spark, tables_dir))


def scan_session_folders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.scan_session_folders(catalog.read_listing(spark, tables_dir))


def unmatched_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.unmatched_files(catalog.read_listing(spark, tables_dir))


def scan_sensor_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor.scan_sensor_csv(spark, tables_dir)


def sensor_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor.scan_sensor_rejects(spark, tables_dir)

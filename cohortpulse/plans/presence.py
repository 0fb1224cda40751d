"""On which study days each source of a participant has data, and reports that need no more than that.

All sources are reduced to their distinct dates before anything else, so raw rows
are read once, with few columns, and never shuffled as such.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.functions.text import camel_case
from cohortpulse.operators.measures import DAY, calendar_keys, finish_report, recorded_in_new_york, with_calendar_keys
from cohortpulse.operators.overview import SOURCE, cohort_retention, collection_gaps, participant_overview, source_freshness
from cohortpulse.operators.timeline import PARTICIPANT
from cohortpulse.plans import clinic, phone
from cohortpulse.plans.study import Tables
from cohortpulse.session import saved
from cohortpulse.sources import catalog, forms, wearable
from cohortpulse.sources.sensor import sensor_observations
from cohortpulse.sources.tables import read_table

# Streams of each phone table that have a daily report; None stands for the whole table as one stream.
REPORTED_STREAMS = {
    "phone_motion": phone.MOTION_STREAMS, "phone_calls": None, "phone_texts": None, "phone_radio": ("bluetooth", "wifi"),
    "phone_events": ("app_log", "power_state", "proximity", "reachability", "ios_log", "survey_timings"),
}


def source_days(table: Tables, consents: DataFrame) -> DataFrame:
    """Observed and silent study days of every source: study, subject, datatype, category, day, weekday, UTC_offset.

    A source is a data type and category of a participant, as in the whole-study report, and has the same
    days there.  Silent days have no weekday.
    """
    def dates(rows: DataFrame, datatype: str, category: str, **zones: object) -> DataFrame:
        labelled = rows.withColumns({"datatype": F.lit(datatype), "category": F.col(category)})
        return with_calendar_keys(labelled, **zones).select(*SOURCE, *calendar_keys(DAY)).distinct()

    found = []
    for name, streams in REPORTED_STREAMS.items():
        rows = sensor_observations(table(name), name, keep=(), streams=streams)
        if streams is None:
            rows = rows.withColumn("stream", F.lit(name.removeprefix("phone_")))
        # Survey timings come from plain files only.
        found.append(dates(rows.where((F.col("stream") != "survey_timings") | F.col("file_name").endswith(".csv")), "phone", "stream"))
    listing = table("file_manifest")
    found.append(dates(catalog.scan_stamped_files(listing), "phone", "stream"))

    local = recorded_in_new_york(phone.NEW_YORK)
    midnight = F.col("session_date").cast("timestamp_ntz")
    sessions = catalog.scan_session_files(listing).withColumn("ts", midnight)
    found += [dates(sessions.where(F.col("data_type") == kind), kind, "category", **local) for kind in ("mri_behav", "physio")]
    found.append(dates(catalog.interview_files(listing).withColumn("ts", midnight), "onsite_interview", "category", **local))
    samples = wearable.scan_wearable_csv(table("wearable_lines")).select(*PARTICIPANT, F.col("local_ts").alias("ts"))
    found.append(dates(samples.withColumn("category", F.lit(clinic.WEARABLE_CATEGORY)), "actigraphy", "category", **local))
    swaps = forms.watch_swap_records(table("watch_forms")).withColumn("category", F.lit(clinic.WATCH_SWAP_CATEGORY))
    found.append(dates(swaps, "surveys", "category", **local))

    days = reduce(DataFrame.unionByName, found).distinct()
    labels = {name: camel_case(F.col(name)) for name in ("datatype", "category")}
    return finish_report(days, consents, SOURCE, []).withColumns(labels)


def _days_and_consents(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    consents = phone.consents_of(spark, tables_dir)
    return saved(source_days(partial(read_table, spark, tables_dir), consents)), consents


def collection_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of silent days per participant and source."""
    return collection_gaps(*_days_and_consents(spark, tables_dir))


def participant_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per consented participant over all sources."""
    return participant_overview(*_days_and_consents(spark, tables_dir))


def source_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each source has been silent, against its participant's and its study's latest data."""
    return source_freshness(*_days_and_consents(spark, tables_dir))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of participants who still deliver data, per source and study week."""
    return cohort_retention(*_days_and_consents(spark, tables_dir))

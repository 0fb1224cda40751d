"""Jobs of the reusable operators: consent, calendar, joins and measures.

These run the building blocks of the reports on the raw tables of a study
folder, one operator each, so every block can be checked on its own:

* consent dates and exclusions from the study sheets;
* the study calendar, time-zone conversion and the consent join;
* per-second counts, daily sums and means, label counts in long form,
  per-second distinct counts, per-label statistics and device pooling;
* a custom summary of user-chosen measures, and report labelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import NEW_YORK, UTC
from cohortpulse.functions.text import round3
from cohortpulse.operators.measures import (
    DAY, SECOND, calendar_keys, finish_report, summarize, with_calendar_keys,
)
from cohortpulse.operators.reports import label_report
from cohortpulse.operators.timeline import (
    PARTICIPANT, consent_join, day_range, localize_time, study_calendar,
)
from cohortpulse.plans import phone
from cohortpulse.plans.phone import PROXIMITY_LABELS, REACHABILITY_LABELS, consents_of
from cohortpulse.sources.consent import consent_dates, consent_exclusions
from cohortpulse.sources.sensor import read_observations
from cohortpulse.sources.tables import read_table

# Labels that always get a row (0 when absent) in the long label counts.
REQUIRED_LABELS = {"proximity": PROXIMITY_LABELS, "reachability": REACHABILITY_LABELS}


# ---------------------------------------------------------------------------
# Operators over DataFrames
# ---------------------------------------------------------------------------

def count_per_second(obs: DataFrame, consents: DataFrame, keys: Sequence[str] = phone.STREAM_KEYS) -> DataFrame:
    """Observations per local second (offset tells the autumn hour apart), no gap rows."""
    return summarize(obs, consents, [F.count("*").alias("n")], keys=keys, grain=SECOND,
                     fill_gaps=False)


def daily_sum(obs: DataFrame, consents: DataFrame, columns: Sequence[str],
              keys: Sequence[str] = PARTICIPANT) -> DataFrame:
    """``<column>_sum`` per day, rounded half-even to 3 places, and ``rows``.

    Sums are taken in decimal so that the rounded digit does not depend on the
    order rows are added in.
    """
    sums = [round3(F.sum(F.col(c).cast("decimal(38,18)"))).cast("double").alias(f"{c}_sum")
            for c in columns]
    return summarize(obs, consents, [*sums, F.count("*").alias("rows")], keys=keys, fill_gaps=False)


def daily_mean(obs: DataFrame, consents: DataFrame, column: str, name: str,
               keys: Sequence[str] = PARTICIPANT) -> DataFrame:
    """Mean of the non-null values per day, unrounded, no gap rows."""
    return summarize(obs, consents, [F.avg(column).alias(name)], keys=keys, fill_gaps=False)


def category_counts(obs: DataFrame, consents: DataFrame, label: str = "event",
                    required: dict[str, Sequence[str]] | None = None,
                    keys: Sequence[str] = phone.STREAM_KEYS) -> DataFrame:
    """Long form ``label, n`` per observed day, zero rows for required labels.

    Raw rows are reduced to one per (report, day, offset, label).  The labels of a
    day then come together, and those required but absent are added.
    """
    required = REQUIRED_LABELS if required is None else required
    g = [*keys, *calendar_keys(DAY)]
    cal = with_calendar_keys(obs)
    per_label = cal.groupBy(*g, F.col(label).alias("label")).agg(F.count("*").alias("n"))
    wanted = F.lit(None).cast("array<string>")
    for stream, labels in required.items():
        wanted = F.when(F.col("stream") == stream, F.array(*[F.lit(x) for x in labels])).otherwise(wanted)
    entry = F.struct("label", "n")
    days = per_label.groupBy(*g).agg(F.collect_list(F.when(F.col("label").isNotNull(), entry)).alias("found"))
    absent = F.array_except(F.coalesce(wanted, F.array().cast("array<string>")), F.transform("found", lambda x: x.label))
    zeros = F.transform(absent, lambda label: F.struct(label.alias("label"), F.lit(0).cast("long").alias("n")))
    merged = days.select(*g, F.inline(F.concat("found", zeros)))
    report = finish_report(merged, consents, [*keys, "label"], ["n"], fill_gaps=False)
    return report.select(*keys, "day", "weekday", "UTC_offset", "label", "n")


def distinct_counts_per_second(obs: DataFrame, consents: DataFrame, columns: dict[str, str],
                               keys: Sequence[str] = PARTICIPANT) -> DataFrame:
    """Distinct values per local second, then summed per day (a device seen in
    two seconds counts twice).  ``columns`` maps a value column to its output name."""
    group = [*keys, *calendar_keys(SECOND)]
    seen = with_calendar_keys(obs, grain=SECOND).select(*group, *columns).distinct()
    per_second = seen.groupBy(*group).agg(
        *[F.count_distinct(c).alias(name) for c, name in columns.items()])
    per_day = per_second.groupBy(*keys, *calendar_keys(DAY)).agg(
        *[F.sum(name).alias(name) for name in columns.values()])
    return finish_report(per_day, consents, keys, list(columns.values()), fill_gaps=False)


def category_stats(obs: DataFrame, consents: DataFrame, label: str, value: str,
                   keys: Sequence[str] = PARTICIPANT) -> DataFrame:
    """Per day and non-null label: ``n, min, max, sum, mean, var_samp`` of the
    non-null values, unrounded (``var_samp`` null below two values)."""
    obs = obs.where(F.col(label).isNotNull())
    measures = [F.count(value).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
                F.sum(value).alias("sum"), F.avg(value).alias("mean"),
                F.var_samp(value).alias("var_samp")]
    return summarize(obs, consents, measures, keys=(*keys, label), fill_gaps=False)


def pool_devices(obs: DataFrame, keys: Sequence[str] = phone.STREAM_KEYS) -> DataFrame:
    """Devices, rows and time span per participant and stream, all devices pooled as a bag."""
    return obs.groupBy(*keys).agg(F.count_distinct("device_id").alias("devices"),
                                  F.count("*").alias("rows"),
                                  F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def custom_summary(obs: DataFrame, consents: DataFrame, measures: Sequence[Column],
                   datatype: str, category: str, keys: Sequence[str] = PARTICIPANT,
                   in_zone: str = UTC, out_zone: str = NEW_YORK) -> DataFrame:
    """The calendar, gap filling and labels of the daily reports over any table.

    ``obs`` needs ``study, subject, ts``; ``measures`` are named aggregate
    columns (built-in or pandas aggregate functions).
    """
    labelled = obs.withColumns({"datatype": F.lit(datatype), "category": F.lit(category)})
    return summarize(labelled, consents, measures, keys=(*keys, "datatype", "category"),
                     in_zone=in_zone, out_zone=out_zone)


# ---------------------------------------------------------------------------
# Jobs over a study folder
# ---------------------------------------------------------------------------

def consent_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent_dates(read_table(spark, tables_dir, "consent_sheet"))


def consent_exclusions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent_exclusions(read_table(spark, tables_dir, "consent_sheet"))


def study_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_events")
    cal = study_calendar(obs, consents_of(spark, tables_dir))
    return cal.select("study", "subject", "stream", "ts", "local_ts", "day", "weekday",
                      "timeofday", "UTC_offset")


def localize_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_calls")
    return localize_time(obs).select("study", "subject", "device_id", "ts", "local_ts", "UTC_offset")


def consent_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_calls")
    return (consent_join(obs, consents_of(spark, tables_dir))
            .select("study", "subject", "device_id", "ts", "consent_date"))


def day_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_range(phone.motion_daily_job(spark, tables_dir), 1, 30)


def label_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_report(phone.power_state_daily_job(spark, tables_dir), "phone", "power_state")


def count_per_second_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_per_second(read_observations(spark, tables_dir, "phone_radio"),
                            consents_of(spark, tables_dir))


def daily_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_events", keep=("battery", "memory"),
                            streams=("ios_log",))
    return daily_sum(obs, consents_of(spark, tables_dir), ("battery", "memory"))


def daily_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_radio", keep=("rssi",), streams=("bluetooth",))
    return daily_mean(obs, consents_of(spark, tables_dir), "rssi", "mean_rssi")


def category_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_events", keep=("event",),
                            streams=("proximity", "reachability"))
    return category_counts(obs, consents_of(spark, tables_dir))


def distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_radio", keep=("hashed_mac", "rssi"),
                            streams=("bluetooth",))
    return distinct_counts_per_second(obs, consents_of(spark, tables_dir),
                                      {"hashed_mac": "mac_second_sum", "rssi": "rssi_second_sum"})


def bluetooth_per_second_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bluetooth daily report with distinct counts taken per second and summed over the day."""
    obs = read_observations(spark, tables_dir, "phone_radio", keep=("hashed_mac", "rssi"),
                            streams=("bluetooth",))
    return phone.bluetooth_daily(obs, consents_of(spark, tables_dir), distinct_grain="second")


def category_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_calls", keep=("call_type", "duration_in_seconds"))
    return category_stats(obs, consents_of(spark, tables_dir), "call_type", "duration_in_seconds")


def pool_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pool_devices(read_observations(spark, tables_dir, "phone_motion"))


def custom_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_radio", keep=("hashed_mac", "rssi"),
                            streams=("wifi",))
    measures = [F.count("*").alias("scans"), F.max("rssi").alias("strongest_rssi"),
                F.count_distinct("hashed_mac").alias("networks")]
    report = custom_summary(obs, consents_of(spark, tables_dir), measures, "phone", "wifiScans")
    return report.select("study", "subject", "datatype", "category", "day", "weekday", "UTC_offset",
                         "scans", "strongest_rssi", "networks")

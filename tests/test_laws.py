"""Laws that tie the reports together, on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortpulse.operators import coverage
from cohortpulse.plans import blocks, phone
from cohortpulse.sources.sensor import read_observations, sensor_observations
from cohortpulse.sources.tables import read_table
from tests.oracle import rows_of


def test_seconds_sum_to_daily_counts(spark, sf001):
    seconds = phone.motion_seconds_job(spark, sf001).where("data_points is not null")
    summed = seconds.groupBy("study", "subject", "stream", "day", "UTC_offset").agg(
        F.sum("data_points").alias("data_points"))
    daily = phone.motion_daily_job(spark, sf001).where("data_points is not null").select(*summed.columns)
    assert rows_of(summed.toPandas(), summed.columns) == rows_of(daily.toPandas(), summed.columns)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "phone_calls")
    consents = phone.consents_of(spark, sf001)
    keep = ("call_type", "duration_in_seconds", "hashed_phone_number")
    one = phone.calls_daily(sensor_observations(raw.coalesce(1), "phone_calls", keep=keep), consents)
    many = phone.calls_daily(sensor_observations(raw.repartition(7), "phone_calls", keep=keep), consents)
    assert rows_of(one.toPandas(), one.columns) == rows_of(many.toPandas(), one.columns)


def test_per_second_sums_are_at_least_daily_distinct_counts(spark, sf001):
    per_second = blocks.distinct_counts_job(spark, sf001)
    daily = phone.bluetooth_daily_job(spark, sf001).where("weekday is not null")
    joined = per_second.join(daily, ["study", "subject", "day", "UTC_offset"])
    assert joined.count() == per_second.count()
    assert joined.where("mac_second_sum < num_of_unique_hashed_MAC or rssi_second_sum < num_of_unique_RSSI").count() == 0


def test_hourly_coverage_is_the_share_of_empty_dense_hours(spark, sf001):
    calls = read_observations(spark, sf001, "phone_calls")
    dense = coverage.resample_dense(calls, unit="hour")
    share = dense.groupBy("study", "subject").agg(
        F.bround(F.avg((F.col("n") == 0).cast("double")) * 100, 3).alias("pct"))
    missing = coverage.missing_percent(calls, frequencies=("hour",)).select("study", "subject", "missing_pct")
    both = share.join(missing, ["study", "subject"]).collect()
    assert both and all(abs(r.pct - r.missing_pct) < 1e-6 for r in both)


def test_study_rejects_gather_every_source_of_rejects(spark, odd):
    from cohortpulse.plans import clinic, study
    combined = study.study_rejects_job(spark, odd)
    counts = {r["source"]: r["count"] for r in combined.groupBy("source").count().collect()}
    sensor = clinic.sensor_rejects_job(spark, odd)
    for row in sensor.groupBy("source").count().collect():
        assert counts.pop(row["source"]) == row["count"]
    assert counts.pop("wearable_lines", 0) == clinic.wearable_rejects_job(spark, odd).count()
    assert counts.pop("watch_forms", 0) == clinic.form_rejects_job(spark, odd).count()
    assert counts.pop("file_manifest", 0) == clinic.unmatched_files_job(spark, odd).count()
    assert counts == {}

"""Motion daily counts kept current as sensor files arrive (Structured Streaming).

Arriving files are read with a file stream source; every micro-batch is
handled in ``foreachBatch``:

1. Rejected rows are stored under ``rejects/batch_id=<id>``.
2. The batch's rows are counted per participant, stream, local date and UTC
   offset - a consent-independent partial - and stored under
   ``partials/study=/subject=/batch_id=``.  Writing that partition set with
   dynamic overwrite makes a replayed batch (after a failure) replace its own
   output: nothing is counted twice.
3. The reports of the participants touched by the batch are recomputed from
   all their partials (the join on the partition columns prunes to their
   folders), with consent, calendar and gap rows, and replace their earlier
   reports in the report table.  Late files simply add partials to old days.

The stream's checkpoint records which files were consumed, so a stopped run
resumes where it left off.  No watermark is used: files may arrive days late
and must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.operators.measures import DAY, calendar_keys, finish_report, with_calendar_keys
from cohortpulse.plans.outputs import output_dir
from cohortpulse.plans.phone import MOTION_STREAMS, STREAM_KEYS
from cohortpulse.session import saved
from cohortpulse.sinks.report_table import held_reports, read_report_table, write_report_table
from cohortpulse.sources.consent import consent_dates
from cohortpulse.sources.sensor import sensor_observations, sensor_rejects
from cohortpulse.sources.tables import read_table

MOTION_SCHEMA = ("path string, timestamp bigint, utc_time string, accuracy string, "
                 "x double, y double, z double")
REPORT_SCHEMA = ("study string, subject string, stream string, day int, weekday int, "
                 "UTC_offset string, data_points bigint, datatype string, category string")


def _daily_from_partials(partials: DataFrame, consents: DataFrame) -> DataFrame:
    counts = (partials.groupBy(*STREAM_KEYS, *calendar_keys(DAY))
              .agg(F.sum("n").alias("data_points")))
    return finish_report(counts, consents, STREAM_KEYS, ["data_points"])


class MotionCountsUpdater:
    """The ``foreachBatch`` handler: store partials and rejects, refresh touched reports."""

    def __init__(self, state_dir: str, consent_sheet: DataFrame):
        self.state_dir = state_dir.rstrip("/")
        self.consent_sheet = consent_sheet

    @property
    def report_path(self) -> str:
        return f"{self.state_dir}/reports"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (sensor_rejects(batch, "phone_motion").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.state_dir}/rejects"))
        obs = sensor_observations(batch, "phone_motion", keep=()).where(F.col("stream").isin(*MOTION_STREAMS))
        partial = (with_calendar_keys(obs).groupBy(*STREAM_KEYS, *calendar_keys(DAY))
                   .agg(F.count("*").alias("n")).withColumn("batch_id", F.lit(batch_id)))
        (partial.repartition("study", "subject").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("study", "subject", "batch_id").parquet(f"{self.state_dir}/partials"))
        self.refresh(partial.select("study", "subject").distinct())

    def refresh(self, touched: DataFrame) -> None:
        """Replace the reports of some participants by what all their partials and the consents now say."""
        spark = touched.sparkSession
        touched = saved(touched)
        if touched.isEmpty():
            return
        all_partials = self.partials(spark).join(touched, ["study", "subject"], "left_semi")
        report = _daily_from_partials(all_partials, consent_dates(self.consent_sheet))
        covered = (all_partials.select(*STREAM_KEYS).distinct()
                   .withColumns({"datatype": F.lit("phone"), "category": F.col("stream")}))
        write_report_table(report.withColumns({"datatype": F.lit("phone"), "category": F.col("stream")}),
                           self.report_path, covered=covered)

    def follow_consents(self, spark: SparkSession) -> None:
        """Refresh the reports of participants whose consent has changed since the last run."""
        now = consent_dates(self.consent_sheet).select("study", "subject", F.col("consent_date").cast("string"))
        path = f"{self.state_dir}/consents"
        before = held_reports(spark, path, now.columns)
        if before is not None:
            changed = now.exceptAll(before).union(before.exceptAll(now)).select("study", "subject").distinct()
            self.refresh(changed)
        now.write.mode("overwrite").parquet(path)

    def partials(self, spark: SparkSession) -> DataFrame:
        schema = ("study string, subject string, stream string, local_date date, offset_min int, "
                  "n bigint, batch_id bigint")
        return spark.read.schema(schema).parquet(f"{self.state_dir}/partials")


def run_incremental(spark: SparkSession, source_dir: str, consent_sheet: DataFrame, state_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every file that has arrived in ``source_dir`` (a folder, or a single file) and return the report table.

    Runs with ``availableNow``: all files present are processed in one or
    more micro-batches, then the query stops; call again as files arrive.
    """
    reader = spark.readStream.schema(MOTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updater = MotionCountsUpdater(state_dir, consent_sheet)
    # A file stream takes a single file only as a pattern; this one fits the path itself.
    source = source_dir.rstrip("/")
    query = (reader.parquet(f"{source[:-1]}[{source[-1]}]").writeStream
             .foreachBatch(updater)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    updater.follow_consents(spark)
    return motion_reports(spark, state_dir)


def motion_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current motion daily reports kept by :func:`run_incremental`."""
    table = read_report_table(spark, f"{state_dir.rstrip('/')}/reports", _schema(spark))
    return table.select("study", "subject", "stream", "day", "weekday", "UTC_offset", "data_points")


def _schema(spark: SparkSession):
    return spark.createDataFrame([], REPORT_SCHEMA).schema


def incremental_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental counts over the study's motion table as arriving data."""
    state = f"{output_dir(spark, 'incremental_daily_counts', tables_dir)}/v1"
    return run_incremental(spark, f"{tables_dir}/phone_motion.parquet", read_table(spark, tables_dir, "consent_sheet"), state)

"""Where collection broke off: silent spells and one line per participant, from the whole-study report.

The report has a row without weekday for each silent study day of a source
(a participant's data type and category) and other rows for observed days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortpulse.operators.timeline import PARTICIPANT, consent_join

SOURCE = (*PARTICIPANT, "datatype", "category")


def collection_gaps(reports: DataFrame, consents: DataFrame) -> DataFrame:
    """Each longest run of silent days of a source: its study days, length and calendar dates.

    Consecutive days keep the same distance to their place among a source's
    silent days, so that distance names the run.
    """
    silent = reports.where(F.col("weekday").isNull()).select(*SOURCE, "day").distinct()
    place = F.row_number().over(Window.partitionBy(*SOURCE).orderBy("day"))
    runs = (silent.withColumn("_run", F.col("day") - place).groupBy(*SOURCE, "_run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days")))

    def date(day: str) -> F.Column:
        return F.date_add("consent_date", F.col(day) - 1)
    return consent_join(runs, consents).select(*SOURCE, "first_day", "last_day", "days",
                                               date("first_day").alias("first_date"), date("last_day").alias("last_date"))


def participant_overview(reports: DataFrame, consents: DataFrame) -> DataFrame:
    """Per consented participant: consent date, first and last observed day, days with and without data, number of sources.

    A day is observed when any source has data; days before consent count only
    for the first and last day.  Participants without data have null days and zeros.
    """
    observed = reports.where(F.col("weekday").isNotNull()).select(*SOURCE, "day").distinct()
    totals = observed.groupBy(*PARTICIPANT).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct(F.when(F.col("day") >= 1, F.col("day"))).alias("_observed"),
        F.count_distinct(F.struct("datatype", "category")).alias("_sources"))
    seen = F.coalesce("_observed", F.lit(0))
    silent = F.greatest(F.coalesce("last_day", F.lit(0)), F.lit(0)) - seen
    return consents.join(totals, list(PARTICIPANT), "left").select(
        *PARTICIPANT, "consent_date", "first_day", "last_day", seen.cast("int").alias("observed_days"),
        silent.cast("int").alias("silent_days"), F.coalesce("_sources", F.lit(0)).cast("int").alias("sources"))


def _observed_dates(reports: DataFrame, consents: DataFrame) -> DataFrame:
    """The observed days of each source with their dates."""
    observed = consent_join(reports.where(F.col("weekday").isNotNull()), consents)
    return observed.withColumn("date", F.date_add("consent_date", F.col("day") - 1))


def source_freshness(reports: DataFrame, consents: DataFrame) -> DataFrame:
    """``last_date`` of each source with data, and the days from then to the latest data of its participant and of its study."""
    last = _observed_dates(reports, consents).groupBy(*SOURCE).agg(F.max("date").alias("last_date"))
    own = last.groupBy(*PARTICIPANT).agg(F.max("last_date").alias("_own"))
    of_study = own.groupBy("study").agg(F.max("_own").alias("_study"))
    return last.join(own, list(PARTICIPANT)).join(of_study, "study").select(
        *SOURCE, "last_date", F.datediff("_own", "last_date").alias("own_silent_days"),
        F.datediff("_study", "last_date").alias("study_silent_days"))


def cohort_retention(reports: DataFrame, consents: DataFrame) -> DataFrame:
    """Per study, source and study week: who has ``completed`` the week, who of them was ``delivering`` data in it, and their ``share``.

    Week 1 starts on the day of consent.  A week is completed if it ends no later than
    the study's latest data; participants without any data count too.  A source has every
    week that someone completed.
    """
    dates = _observed_dates(reports, consents)
    ends = dates.groupBy("study").agg(F.max("date").alias("_end"))
    weeks = (consents.join(ends, "study")
             .select(*PARTICIPANT, F.floor((F.datediff("_end", "consent_date") + 1) / 7).cast("int").alias("_weeks")).where("_weeks >= 1"))
    completed = (weeks.select("study", F.explode(F.sequence(F.lit(1), "_weeks")).alias("week"))
                 .groupBy("study", "week").agg(F.count("*").alias("completed")))
    source = ["study", "datatype", "category"]
    delivered = dates.where("day >= 1").select(*SOURCE, F.ceil(F.col("day") / 7).cast("int").alias("week")).distinct()
    delivering = (delivered.join(weeks, list(PARTICIPANT)).where("week <= _weeks")
                  .groupBy(*source, "week").agg(F.count("*").alias("delivering")))
    found = F.coalesce("delivering", F.lit(0))
    return (dates.select(*source).distinct().join(completed, "study").join(delivering, [*source, "week"], "left")
            .select(*source, "week", "completed", found.alias("delivering"), (found / F.col("completed")).alias("share")))

"""The per-participant study calendar: time zones, consent, study days and gap rows.

Observations carry a UTC wall time ``ts`` (or a local wall time for sources
recorded in local time).  The calendar adds the output-zone wall time, the
UTC offset, the study day counted from consent (day 1), the ISO weekday and
the time of day.

Joins with consent are inner equi-joins on ``(study, subject)``.  No broadcast
hint is given: the consent side is one row per participant, and Spark
broadcasts it only when its size estimate (statically from the sheet's
size, or measured by adaptive execution) is under
``spark.sql.autoBroadcastJoinThreshold``; beyond that it sort-merge joins.
The summaries join consent *after* aggregating, so only daily rows meet the
join, never raw samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import (
    NEW_YORK, UTC, convert_zone, iso_weekday, offset_minutes, offset_text, study_day, time_of_day,
)

PARTICIPANT = ("study", "subject")


def localize(obs: DataFrame, in_zone: str = UTC, out_zone: str = NEW_YORK,
             ts: str = "ts", local_input: bool = False) -> DataFrame:
    """Add ``local_ts`` (output-zone wall time) and ``offset_min``.

    With ``local_input`` the ``ts`` column already holds the output-zone wall
    time (wearables, session files, forms): it is kept as ``local_ts`` and the
    offset is that of the instant it denotes, the earlier one when the wall
    time occurs twice.
    """
    if local_input:
        utc = convert_zone(ts, out_zone, UTC)
        local = F.col(ts)
        back = convert_zone(utc, UTC, out_zone)
        return obs.withColumns({"local_ts": local, "offset_min": offset_minutes(utc, back)})
    utc = convert_zone(ts, in_zone, UTC)
    local = convert_zone(ts, in_zone, out_zone)
    return obs.withColumns({"local_ts": local, "offset_min": offset_minutes(utc, local)})


def drop_ambiguous(localized: DataFrame, out_zone: str = NEW_YORK, ts: str = "ts") -> DataFrame:
    """Drop observations whose local wall time occurs twice (the repeated
    autumn hour), for reports that must not tell the two passes apart.

    ``localized`` has the UTC ``ts`` and its ``local_ts``.  The second pass
    reads back as an earlier instant; the first pass has the same wall time
    one hour later.
    """
    local = F.col("local_ts")
    second_pass = convert_zone(local, out_zone, UTC) != F.col(ts)
    first_pass = convert_zone(F.timestamp_add("HOUR", F.lit(1), F.col(ts)), UTC, out_zone) == local
    return localized.where(~(second_pass | first_pass))


def localize_time(obs: DataFrame, in_zone: str = UTC, out_zone: str = NEW_YORK) -> DataFrame:
    """``ts`` beside its output-zone wall time ``local_ts`` and ``UTC_offset``."""
    return (localize(obs, in_zone, out_zone)
            .withColumn("UTC_offset", offset_text("offset_min")).drop("offset_min"))


def consent_join(obs: DataFrame, consents: DataFrame) -> DataFrame:
    """Attach ``consent_date``; participants without one are dropped."""
    return obs.join(consents, on=list(PARTICIPANT), how="inner")


def calendar_columns(local_ts: str = "local_ts", local_date: str | None = None,
                     consent: str = "consent_date") -> dict[str, Column]:
    """``day``, ``weekday`` and (with a time) ``timeofday`` expressions."""
    d = F.col(local_date) if local_date else F.to_date(local_ts)
    cols = {"day": study_day(d, consent), "weekday": iso_weekday(d)}
    if local_date is None:
        cols["timeofday"] = time_of_day(local_ts)
    return cols


def study_calendar(obs: DataFrame, consents: DataFrame, in_zone: str = UTC,
                   out_zone: str = NEW_YORK) -> DataFrame:
    """Per-observation calendar: ``local_ts, day, weekday, timeofday, UTC_offset``."""
    localized = localize(obs, in_zone, out_zone)
    joined = consent_join(localized, consents)
    return (joined.withColumns(calendar_columns())
            .withColumn("UTC_offset", offset_text("offset_min"))
            .drop("offset_min"))


def day_range(report: DataFrame, day_from: int | None = None, day_to: int | None = None) -> DataFrame:
    """Inclusive study-day window; apply after gap rows are added."""
    cond = F.lit(True)
    if day_from is not None:
        cond = cond & (F.col("day") >= day_from)
    if day_to is not None:
        cond = cond & (F.col("day") <= day_to)
    return report.where(cond)


def _gap_days(keys: Sequence[Column | str]) -> Column:
    """Days between the previous observed day (0 before the first) and this one.

    With the observed days of a report sorted, the missing days in ``1..m``
    are exactly the days strictly between consecutive observed days, starting
    from 0.  A second row on the same day (two offsets) sees its own day as the
    previous one and adds nothing; days of 0 and below add nothing.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    prev = F.coalesce(F.lag("day").over(w), F.lit(0))
    lo = F.greatest(prev + 1, F.lit(1))
    hi = F.col("day") - 1
    return F.when(hi >= lo, F.sequence(lo, hi))


def missing_days(observed: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys + (day,)`` for every day in ``1..max(day)`` without an observed row.

    ``observed`` has one or more rows per observed (keys, day).  The window is
    partitioned by report and holds one row per observed day and offset, so a
    task holds at most a report's calendar, never its raw rows.
    """
    days = observed.select(*keys, "day").distinct().withColumn("_gaps", _gap_days(keys))
    return days.select(*keys, F.explode("_gaps").alias("day"))


def fill_missing_days(report: DataFrame, keys: tuple[str, ...], times: Sequence[str] = ()) -> DataFrame:
    """Add one row per missing day in ``1..max(day)`` of each report.

    Gap rows carry the keys and the day; every other column is null.  Days of
    0 and below are kept and never filled, and nothing follows the last
    observed day.  Single pass: each observed row emits itself and the gap
    days before it, so the report is shuffled once (by its keys) and never
    joined with itself.

    A report of many rows a day names its columns of time in ``times``.  Then only
    the first row of each day is gathered by report, and the others stay with their day.
    """
    others = [c for c in report.columns if c not in keys and c != "day"]
    row_marker = F.array(F.lit(None).cast("int"))
    if times:
        first = F.row_number().over(Window.partitionBy(*keys, "day").orderBy(*times)) == 1
        alone = F.when(~F.col("_first"), F.col("day"))
        with_gaps = report.withColumn("_first", first).withColumn("_gaps", F.when(F.col("_first"), _gap_days([*keys, alone]))).drop("_first")
    else:
        with_gaps = report.withColumn("_gaps", _gap_days(keys))
    exploded = with_gaps.select(
        "*", F.explode(F.concat(row_marker, F.coalesce("_gaps", F.array().cast("array<int>"))))
        .alias("_gap_day"))
    is_gap = F.col("_gap_day").isNotNull()
    cols = [F.col(k) for k in keys]
    cols.append(F.when(is_gap, F.col("_gap_day")).otherwise(F.col("day")).alias("day"))
    for c in others:
        cols.append(F.when(is_gap, F.lit(None)).otherwise(F.col(c)).alias(c))
    return exploded.select(*cols).select(*report.columns)

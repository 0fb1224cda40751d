"""Time binning and coverage of observations.

Bins below a day are spans of real time: local clock bins carry the UTC
offset, so the repeated autumn hour is two bins, and coverage bins are
aligned to UTC (a 23- or 25-hour local day has 23 or 25 hourly bins).  Day,
week (Sunday to Saturday), month, quarter and year bins are local calendar
periods.

Coverage is ``100 * (1 - occupied bins / bins from first to last)`` per
participant.  Every bin gets an integer index, so "bins from first to last"
is ``max - min + 1`` and no spine of empty bins is ever built; observations
are first reduced to minutes, each with a bitmap of its seconds, and all eight
frequencies come from that reduced table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import (
    NEW_YORK, UTC, convert_zone, epoch_seconds, hour_floor, minute_floor, offset_minutes, offset_text,
    seconds_floor,
)
from cohortpulse.operators.timeline import PARTICIPANT, localize

FREQUENCIES = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")
CLOCK_UNITS = {"second": seconds_floor, "minute": minute_floor, "hour": hour_floor}


def week_label(local_date: Column) -> Column:
    """The Saturday just before the Sunday that starts the date's week."""
    return F.date_sub(local_date, F.dayofweek(local_date))


def bin_clock(obs: DataFrame, columns: Sequence[str], unit: str = "hour",
              keys: Sequence[str] = PARTICIPANT, in_zone: str = UTC, out_zone: str = NEW_YORK) -> DataFrame:
    """Per local clock bin: ``rows`` and ``<c>_count`` (non-null) for each column.

    A bin is its local start ``bin_start`` and ``UTC_offset``; for ``day`` the
    bin is the local date (offsets of a clock-change day are kept apart too).
    """
    loc = localize(obs, in_zone, out_zone)
    if unit == "day":
        start = F.to_date("local_ts").cast("timestamp_ntz")
    else:
        start = CLOCK_UNITS[unit]("local_ts")
    agg = (loc.withColumn("bin_start", start)
           .groupBy(*keys, "bin_start", "offset_min")
           .agg(F.count("*").alias("rows"), *[F.count(c).alias(f"{c}_count") for c in columns]))
    return agg.select(*keys, "bin_start", offset_text("offset_min").alias("UTC_offset"), "rows",
                      *[f"{c}_count" for c in columns])


def bin_weeks(obs: DataFrame, columns: Sequence[str], keys: Sequence[str] = PARTICIPANT,
              in_zone: str = UTC, out_zone: str = NEW_YORK) -> DataFrame:
    """Per Sunday-to-Saturday local week, labelled by the Saturday before it."""
    loc = localize(obs, in_zone, out_zone)
    return (loc.withColumn("week_label", week_label(F.to_date("local_ts")))
            .groupBy(*keys, "week_label")
            .agg(F.count("*").alias("rows"), *[F.count(c).alias(f"{c}_count") for c in columns]))


def bin_calendar(obs: DataFrame, columns: Sequence[str], frequencies: Sequence[str] = ("month", "quarter", "year"),
                 keys: Sequence[str] = PARTICIPANT, in_zone: str = UTC, out_zone: str = NEW_YORK,
                 closed: str = "left") -> DataFrame:
    """Per local month, quarter or year (``bin_start`` the period's first day).

    The raw rows are counted once per month; quarters and years are sums of
    month rows, so the large input is aggregated a single time.  With
    ``closed="right"`` a period's first day falls in the previous period
    (periods run from the second day to the first day of the next).
    """
    loc = localize(obs, in_zone, out_zone)
    counts = [F.count("*").alias("n"), *[F.count(c).alias(f"{c}_count") for c in columns]]
    local_date = F.to_date("local_ts")
    if closed == "right":
        local_date = F.date_sub(local_date, 1)
    elif closed != "left":
        raise ValueError("closed must be 'left' or 'right'")
    months = (loc.withColumn("bin_start", F.trunc(local_date, "month"))
              .groupBy(*keys, "bin_start").agg(*counts))
    measure_names = ["n", *[f"{c}_count" for c in columns]]
    parts = []
    for freq in frequencies:
        rolled = (months.withColumn("bin_start", F.trunc("bin_start", freq))
                  .groupBy(*keys, "bin_start").agg(*[F.sum(m).alias(m) for m in measure_names]))
        parts.append(rolled.select(*keys, F.lit(freq).alias("frequency"), "bin_start", *measure_names))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resample_dense(obs: DataFrame, unit: str = "hour", keys: Sequence[str] = PARTICIPANT,
                   out_zone: str = NEW_YORK) -> DataFrame:
    """Every UTC clock bin from the first to the last observed, zero-filled.

    Observations are counted per bin.  Each bin then gives itself and the empty
    bins up to the next one; a long gap is first cut into days, so no array holds
    more than the bins of a day.
    Columns: ``keys, bin_utc, bin_local, UTC_offset, n``.
    """
    step = {"second": 1, "minute": 60, "hour": 3600}[unit]
    idx = F.floor(epoch_seconds("ts") / step).cast("long")
    counts = obs.groupBy(*keys, idx.alias("_first")).agg(F.count("*").alias("_n"))
    following = F.lead("_first", 1).over(Window.partitionBy(*keys).orderBy("_first"))
    spans = counts.withColumn("_last", F.coalesce(following - 1, "_first"))
    per_day = 86400 // step
    days = spans.select("*", F.explode(F.sequence(F.floor(F.col("_first") / per_day), F.floor(F.col("_last") / per_day))).alias("_day"))
    lo = F.greatest(F.col("_first"), F.col("_day") * per_day)
    hi = F.least(F.col("_last"), F.col("_day") * per_day + per_day - 1)
    bins = days.select(*keys, "_first", "_n", F.explode(F.sequence(lo, hi)).alias("_bin"))
    dense = bins.withColumn("n", F.when(F.col("_bin") == F.col("_first"), F.col("_n")).otherwise(0))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    with_utc = dense.withColumn("bin_utc", F.timestamp_add("SECOND", F.col("_bin") * step, epoch))
    local = convert_zone("bin_utc", UTC, out_zone)
    return with_utc.select(*keys, "bin_utc", local.alias("bin_local"),
                           offset_text(offset_minutes("bin_utc", local)).alias("UTC_offset"), "n")


def _bin_indices(local_date: Column, minute: Column) -> dict[str, Column]:
    """Index of the bin that holds a minute, for each frequency from minutes up."""
    d = local_date
    return {
        "minute": minute,
        "hour": F.floor(minute / 60),
        "day": F.datediff(d, F.lit("1970-01-01").cast("date")),
        "week": F.floor(F.datediff(week_label(d), F.lit("1970-01-03").cast("date")) / 7),
        "month": F.year(d) * 12 + F.month(d) - 1,
        "quarter": F.year(d) * 4 + F.floor((F.month(d) - 1) / 3),
        "year": F.year(d),
    }


def missing_percent(obs: DataFrame, keys: Sequence[str] = PARTICIPANT,
                    frequencies: Sequence[str] = FREQUENCIES, out_zone: str = NEW_YORK) -> DataFrame:
    """``missing_pct`` per participant and frequency, rounded half-even to 3 places.

    Exact: occupied and spanned bin counts are integers and the percentage is
    computed in decimal before rounding.  The occupied seconds of a minute are the
    bits of one number, so at most a row for each minute is shuffled.
    """
    loc = localize(obs, UTC, out_zone)
    second = epoch_seconds("ts")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (second % 60).cast("int"))
    minutes = (loc.groupBy(*keys, F.to_date("local_ts").alias("_date"), F.floor(second / 60).alias("_minute"))
               .agg(F.bit_count(F.bit_or(bit)).alias("_n"), F.min(second).alias("_first"), F.max(second).alias("_last")))

    def entry(frequency: str, first: Column, last: Column, n: Column) -> Column:
        return F.struct(F.lit(frequency).alias("frequency"), first.cast("long").alias("first"),
                        last.cast("long").alias("last"), n.cast("long").alias("n"))
    entries = [entry("second", F.col("_first"), F.col("_last"), F.col("_n"))]
    entries += [entry(f, index, index, F.lit(1)) for f, index in _bin_indices(F.col("_date"), F.col("_minute")).items()]
    bins = minutes.select(*keys, F.explode(F.array(*entries)).alias("b")).select(*keys, "b.*").where(
        F.col("frequency").isin(*frequencies))
    # A bin is one row from here on, however many minutes it holds.
    stats = bins.groupBy(*keys, "frequency", "first", "last").agg(F.max("n").alias("n")).groupBy(*keys, "frequency").agg(
        F.sum("n").alias("_occupied"), F.min("first").alias("_lo"), F.max("last").alias("_hi"))
    span = (F.col("_hi") - F.col("_lo") + 1).cast("decimal(20,0)")
    empty = (span - F.col("_occupied").cast("decimal(20,0)")) * 100
    pct = F.bround(empty / span, 3).cast("double")
    return stats.select(*keys, "frequency", pct.alias("missing_pct"))


def coverage_record(missing: DataFrame, keys: Sequence[str], frequencies: Sequence[str] = FREQUENCIES) -> DataFrame:
    """One row per key with a ``missing_<frequency>`` column per frequency."""
    wide = missing.groupBy(*keys).pivot("frequency", list(frequencies)).agg(F.first("missing_pct"))
    return wide.select(*keys, *[F.col(f).alias(f"missing_{f}") for f in frequencies])

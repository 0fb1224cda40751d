"""Aggregation on the study calendar: the building blocks of every report.

A report is computed in three steps:

1. :func:`with_calendar_keys` adds the consent-independent calendar keys of
   each observation: local date (and local second) and the UTC offset in
   minutes, all primitive types.
2. The caller aggregates by ``keys + calendar_keys(grain)`` with ordinary
   Spark aggregates.  Spark aggregates partially before the shuffle, so a
   participant holding a large share of the rows is reduced on the map side;
   distinct counts are first de-duplicated per (group, value).
3. :func:`finish_report` joins consent on the (small) aggregated rows, turns
   the keys into the report's ``day, weekday, timeofday, UTC_offset`` and adds
   gap rows.

:func:`summarize` chains the three for the common case of one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import (
    NEW_YORK, UTC, convert_zone, iso_weekday, offset_text, seconds_floor, study_day, time_of_day,
)
from cohortpulse.operators.timeline import (
    PARTICIPANT, consent_join, drop_ambiguous, fill_missing_days, localize,
)

DAY = "day"
SECOND = "second"


def calendar_keys(grain: str = DAY) -> list[str]:
    if grain == DAY:
        return ["local_date", "offset_min"]
    if grain == SECOND:
        return ["local_date", "local_second", "offset_min"]
    raise ValueError(f"grain must be 'day' or 'second', not {grain!r}")


def with_calendar_keys(obs: DataFrame, grain: str = DAY, in_zone: str = UTC,
                       out_zone: str = NEW_YORK, local_input: bool = False,
                       repeated_hour: str = "keep") -> DataFrame:
    """Observations with ``local_ts``, ``local_date``, ``offset_min`` (and ``local_second``).

    ``repeated_hour="drop"`` leaves out observations in the repeated autumn
    hour (UTC input only); by default they are kept, told apart by offset.
    """
    loc = localize(obs, in_zone, out_zone, local_input=local_input)
    if repeated_hour == "drop":
        loc = drop_ambiguous(localize(obs.withColumn("ts", convert_zone("ts", in_zone, UTC)), UTC, out_zone),
                             out_zone)
    elif repeated_hour != "keep":
        raise ValueError("repeated_hour must be 'keep' or 'drop'")
    cols = {"local_date": F.to_date("local_ts")}
    if grain == SECOND:
        cols["local_second"] = seconds_floor("local_ts")
    return loc.withColumns(cols)


def recorded_in_new_york(out_zone: str) -> dict[str, object]:
    """:func:`summarize` arguments for times written down as New York wall time.

    They stay as written in a New York report and are converted for any other zone.
    """
    return {"local_input": True} if out_zone == NEW_YORK else {"in_zone": NEW_YORK, "out_zone": out_zone}


def finish_report(agg: DataFrame, consents: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  grain: str = DAY, fill_gaps: bool = True,
                  weekday: Callable[[Column], Column] = iso_weekday,
                  gap_keys: Sequence[str] | None = None) -> DataFrame:
    """Consent join, calendar columns, report column order and gap rows.

    ``agg`` has ``keys``, the calendar keys of ``grain`` and ``measures``.
    Output: ``keys, day, weekday, [timeofday,] UTC_offset, measures``.
    Gap rows are added per ``gap_keys`` (default ``keys``); a key outside
    ``gap_keys`` (a measure name in a long report) is null on gap rows.
    """
    gap_keys = tuple(gap_keys or keys)
    joined = consent_join(agg, consents)
    cols = [F.col(k) for k in keys]
    cols += [study_day("local_date", "consent_date").alias("day"),
             weekday(F.col("local_date")).alias("weekday")]
    if grain == SECOND:
        cols.append(time_of_day("local_second").alias("timeofday"))
    cols.append(offset_text("offset_min").alias("UTC_offset"))
    cols += [F.col(m) for m in measures]
    report = joined.select(*cols)
    if not fill_gaps:
        return report
    return fill_missing_days(report, gap_keys, times=() if grain == DAY else ("timeofday", "UTC_offset"))


def summarize(obs: DataFrame, consents: DataFrame, measures: Sequence[Column],
              keys: Sequence[str] = PARTICIPANT, grain: str = DAY, fill_gaps: bool = True,
              in_zone: str = UTC, out_zone: str = NEW_YORK, local_input: bool = False,
              weekday: Callable[[Column], Column] = iso_weekday,
              gap_keys: Sequence[str] | None = None, repeated_hour: str = "keep") -> DataFrame:
    """One aggregation of named measures per report key and calendar key.

    ``measures`` are aliased aggregate columns, e.g. ``F.count("*").alias("n")``.
    """
    cal = with_calendar_keys(obs, grain, in_zone, out_zone, local_input, repeated_hour)
    agg = cal.groupBy(*keys, *calendar_keys(grain)).agg(*measures)
    names = [c for c in agg.columns if c not in (*keys, *calendar_keys(grain))]
    return finish_report(agg, consents, keys, names, grain, fill_gaps, weekday, gap_keys)


# ---------------------------------------------------------------------------
# Measure builders (aggregate column expressions)
# ---------------------------------------------------------------------------

def exact_var_samp(col: str, scale: int = 6) -> Column:
    """Sample variance (divisor n - 1) as a decimal; null below two values.

    Values are taken at ``scale`` decimal places and the sums are exact, so the
    result does not depend on how rows are split across tasks, and rounding
    the variance afterwards cannot flip on floating-point noise.
    """
    x = F.col(col).cast(f"decimal(24,{scale})")
    n = F.count(x).cast("decimal(20,0)")
    s = F.sum(x)
    q = F.sum(x * x)
    return F.when(n >= 2, (n * q - s * s) / (n * (n - 1)))


def label_map(label: str, count: str, name: str, exclude: Sequence[str] = ()) -> Column:
    """Aggregate over (keys, label)-level rows: a ``label -> count`` map.

    Used after a first aggregation by ``keys + (label,)``, so each report row
    collects one entry per distinct label seen that day, never raw rows.
    """
    cond = F.col(label).isNotNull()
    if exclude:
        cond = cond & ~F.col(label).isin(*exclude)
    entries = F.collect_list(F.when(cond, F.struct(F.col(label), F.col(count))))
    return F.map_from_entries(entries).alias(name)

"""Daily (and per-second) reports of the phone streams.

Each ``*_daily`` function takes observations (see
:mod:`cohortpulse.sources.sensor`) and the consent dates and returns the
report: one row per participant, study day and UTC offset (a clock-change
day has two), measures, and gap rows for silent days in ``1..last day``.
The matching ``*_job`` functions read the raw tables of a study folder.

Devices are pooled: ``device_id`` is never a report key.  ``zones`` are
``in_zone`` (of the observations, UTC by default) and ``out_zone`` (of the
report's calendar, New York by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import NEW_YORK, UTC
from cohortpulse.functions.text import integer_text, round3
from cohortpulse.operators.devices import device_history
from cohortpulse.operators.measures import (
    DAY, SECOND, calendar_keys, exact_var_samp, finish_report, label_map, summarize, with_calendar_keys,
)
from cohortpulse.operators.timeline import PARTICIPANT, study_calendar
from cohortpulse.sources.consent import consent_dates
from cohortpulse.sources.sensor import read_observations, scan_sensor_csv
from cohortpulse.sources.tables import read_table

STREAM_KEYS = ("study", "subject", "stream")
MOTION_STREAMS = ("accelerometer", "gyro", "magnetometer")

# Call-log labels of the three call types that are reported.
CALL_TYPES = {"incoming": "Incoming Call", "outgoing": "Outgoing Call", "missed": "Missed Call"}

# Power-state labels and their report columns: seven Android sentences, then
# the five iOS labels.
POWER_STATE_LABELS = {
    "Device Idle (Doze) state change signal received; device in idle state.": "idle",
    "Device Idle (Doze) state change signal received; device not in idle state.": "not_idle",
    "Device shut down signal received": "shutdown",
    "Power connected": "power_connected",
    "Power disconnected": "power_disconnected",
    "Screen turned off": "screen_off",
    "Screen turned on": "screen_on",
    "Charging": "charging",
    "Full": "full",
    "Locked": "locked",
    "Unlocked": "unlocked",
    "Unplugged": "unplugged",
}

PROXIMITY_LABELS = ("NearUser", "NotNearUser")
REACHABILITY_LABELS = ("cellular", "unreachable", "wifi")

# Survey timing events that mark a notification and a submission.
SURVEY_NOTIFIED = "Survey first rendered and displayed to user"
SURVEY_SUBMITTED = "User hit submit"


def consents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consent_dates(read_table(spark, tables_dir, "consent_sheet"))


# ---------------------------------------------------------------------------
# Counting streams
# ---------------------------------------------------------------------------

def motion_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """``data_points`` per participant, motion stream, day and offset."""
    return summarize(obs, consents, [F.count("*").alias("data_points")], keys=STREAM_KEYS, **zones)


def motion_seconds(obs: DataFrame, consents: DataFrame) -> DataFrame:
    """``data_points`` per participant, motion stream and local second, with gap days."""
    return summarize(obs, consents, [F.count("*").alias("data_points")], keys=STREAM_KEYS,
                     grain=SECOND)


def app_log_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """``events``: app log lines per participant and day, whatever their text."""
    return summarize(obs, consents, [F.count("*").alias("events")], **zones)


# ---------------------------------------------------------------------------
# Calls and texts
# ---------------------------------------------------------------------------

def _merged_stats(cond: F.Column, prefix: str) -> list[F.Column]:
    """Min, max, sum and mean (rounded to 3) from per-number partial statistics; 0 when none."""
    n = F.sum(F.when(cond, F.col("_vn")))
    total = F.sum(F.when(cond, F.col("_vsum")))
    zero = F.lit(0).cast("long")
    return [F.coalesce(F.min(F.when(cond, F.col("_vmin"))), zero).alias(f"{prefix}_min"),
            F.coalesce(F.max(F.when(cond, F.col("_vmax"))), zero).alias(f"{prefix}_max"),
            F.coalesce(total, zero).alias(f"{prefix}_sum"),
            F.coalesce(round3(total / n), F.lit(0.0)).alias(f"{prefix}_mean")]


def _per_number(obs: DataFrame, kind: F.Column, value: str, counts: dict[str, F.Column],
                **zones: str) -> DataFrame:
    """First level: one row per participant, day, offset, kind and phone number.

    Carries the row counts of ``counts`` and partial statistics of ``value``.
    Distinct numbers are then rows of this table, so the second level needs
    no distinct aggregate (no row expansion) and the first shuffle is spread
    by number, not by participant.
    """
    keys = [*PARTICIPANT, *calendar_keys(DAY)]
    v = F.col(value)
    return (with_calendar_keys(obs.withColumn("_kind", kind), **zones)
            .groupBy(*keys, "_kind", "hashed_phone_number")
            .agg(*[F.count_if(c).alias(name) for name, c in counts.items()],
                 F.count(v).alias("_vn"), F.min(v).alias("_vmin"), F.max(v).alias("_vmax"),
                 F.sum(v).alias("_vsum")))


def _unique_numbers(cond: F.Column, name: str) -> F.Column:
    return F.count_if(cond & F.col("hashed_phone_number").isNotNull()).alias(name)


def calls_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """Counts, duration statistics and distinct numbers per call type.

    Rows of other call types count nowhere but still give their day a row of
    zeros.  Statistics of a type without calls are 0.
    """
    kind = F.lit(None).cast("string")
    for k, label in CALL_TYPES.items():
        kind = F.when(F.col("call_type") == label, F.lit(k)).otherwise(kind)
    level1 = _per_number(obs, kind, "duration_in_seconds", {"_n": F.lit(True)}, **zones)
    is_kind = {k: F.col("_kind") == k for k in CALL_TYPES}
    measures = [F.coalesce(F.sum(F.when(is_kind[k], F.col("_n"))), F.lit(0)).cast("long").alias(f"{k}_call_counts")
                for k in ("incoming", "outgoing", "missed")]
    for k in ("incoming", "outgoing"):
        measures += _merged_stats(is_kind[k], f"{k}_call_duration_in_seconds")
    measures += [_unique_numbers(is_kind[k], f"{k}_call_unique_numbers") for k in ("incoming", "outgoing", "missed")]
    agg = level1.groupBy(*PARTICIPANT, *calendar_keys(DAY)).agg(*measures)
    names = [c for c in agg.columns if c not in (*PARTICIPANT, *calendar_keys(DAY))]
    return finish_report(agg, consents, list(PARTICIPANT), names)


def texts_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """Counts by direction and kind, distinct numbers and message length statistics.

    A message length counts only when it is all digits; other lengths are left
    out of the statistics but the message still counts.
    """
    label = F.col("sent_vs_received")
    direction = (F.when(label.isin("sent SMS", "sent MMS"), F.lit("sent"))
                 .when(label.isin("received SMS", "received MMS"), F.lit("received")))
    level1 = _per_number(obs.withColumn("_length", integer_text("message_length")), direction, "_length",
                         {"_sms": label.endswith(" SMS"), "_mms": label.endswith(" MMS")}, **zones)
    measures = []
    for d in ("sent", "received"):
        is_d = F.col("_kind") == d
        sms = F.coalesce(F.sum(F.when(is_d, F.col("_sms"))), F.lit(0)).cast("long")
        mms = F.coalesce(F.sum(F.when(is_d, F.col("_mms"))), F.lit(0)).cast("long")
        measures += [sms.alias(f"{d}_sms_counts"), mms.alias(f"{d}_mms_counts"),
                     (sms + mms).alias(f"{d}_total_counts")]
    for d in ("sent", "received"):
        measures.append(_unique_numbers(F.col("_kind") == d, f"{d}_total_unique_numbers"))
    for d in ("sent", "received"):
        measures += _merged_stats(F.col("_kind") == d, f"{d}_total_message_length")
    agg = level1.groupBy(*PARTICIPANT, *calendar_keys(DAY)).agg(*measures)
    names = [c for c in agg.columns if c not in (*PARTICIPANT, *calendar_keys(DAY))]
    return finish_report(agg, consents, list(PARTICIPANT), names)


# ---------------------------------------------------------------------------
# Radio scans
# ---------------------------------------------------------------------------

def bluetooth_daily(obs: DataFrame, consents: DataFrame, distinct_grain: str = "day", **zones: str) -> DataFrame:
    """Daily distinct counts of devices and signal strengths.

    By default these are true distinct counts for the day and offset; with
    ``distinct_grain="second"`` they are per-second distinct counts summed
    over the day (a device seen in two seconds counts twice).
    """
    columns = {"hashed_mac": "num_of_unique_hashed_MAC", "rssi": "num_of_unique_RSSI"}
    return _radio_daily(obs, consents, columns, distinct_grain, **zones)


def _radio_daily(obs: DataFrame, consents: DataFrame, columns: dict[str, str], distinct_grain: str,
                 **zones: str) -> DataFrame:
    """Distinct values of ``columns``, counted over the day or per second and summed.

    Rows are first reduced to the distinct value tuples of each group, so that
    only those are copied for counting each column, never the scans themselves.
    """
    if distinct_grain not in (DAY, SECOND):
        raise ValueError("distinct_grain must be 'day' or 'second'")
    group = [*PARTICIPANT, *calendar_keys(distinct_grain)]
    tuples = with_calendar_keys(obs, distinct_grain, **zones).select(*group, *columns).distinct()
    counted = tuples.groupBy(*group).agg(*[F.count_distinct(c).alias(n) for c, n in columns.items()])
    if distinct_grain == SECOND:
        counted = counted.groupBy(*PARTICIPANT, *calendar_keys(DAY)).agg(*[F.sum(n).alias(n) for n in columns.values()])
    return finish_report(counted, consents, list(PARTICIPANT), list(columns.values()))


def wifi_daily(obs: DataFrame, consents: DataFrame, distinct_grain: str = "day", **zones: str) -> DataFrame:
    """Daily distinct counts of access points, signal strengths and frequencies
    (true daily counts, or with ``distinct_grain="second"`` summed per-second counts)."""
    columns = {"hashed_mac": "num_of_unique_hashed_MAC", "rssi": "num_of_unique_RSSI",
               "frequency": "num_of_unique_frequency"}
    return _radio_daily(obs, consents, columns, distinct_grain, **zones)


# ---------------------------------------------------------------------------
# Labelled events
# ---------------------------------------------------------------------------

def _label_report(obs: DataFrame, consents: DataFrame, label: F.Column, fixed: dict[str, str],
                  other_name: str | None, **zones: str) -> DataFrame:
    """Fixed label columns (0 when absent) plus an optional map of other labels.

    Two aggregations: first per (participant, day, offset, label), reducing
    raw rows to one per label seen; then per report row.  A null label makes
    the day observed without counting anywhere.
    """
    keys = list(PARTICIPANT)
    g = keys + calendar_keys(DAY)
    cal = with_calendar_keys(obs.withColumn("_label", label), **zones)
    per_label = cal.groupBy(*g, "_label").agg(F.count("*").alias("_n"))
    measures = [F.coalesce(F.sum(F.when(F.col("_label") == lab, F.col("_n"))), F.lit(0)).cast("long").alias(col)
                for lab, col in fixed.items()]
    if other_name:
        measures.append(label_map("_label", "_n", other_name, exclude=tuple(fixed)))
    agg = per_label.groupBy(*g).agg(*measures)
    names = list(fixed.values()) + ([other_name] if other_name else [])
    return finish_report(agg, consents, keys, names)


def power_state_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """Twelve stable label columns; any other label under its own text in ``other_events``."""
    return _label_report(obs, consents, F.col("event"), POWER_STATE_LABELS, "other_events", **zones)


def proximity_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    return _label_report(obs, consents, F.col("event"), {k: k for k in PROXIMITY_LABELS}, None, **zones)


def reachability_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    return _label_report(obs, consents, F.col("event"), {k: k for k in REACHABILITY_LABELS}, None, **zones)


def survey_timings_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """Notifications and submissions from both layouts, decided row by row.

    A row with an event uses it; a row without one counts when its question id
    is one of the two marker sentences.  Only ``.csv`` files are read.
    """
    obs = obs.where(F.col("file_name").endswith(".csv"))
    label = F.when(F.col("event").isNotNull(), F.col("event")).otherwise(
        F.when(F.col("question_id").isin(SURVEY_NOTIFIED, SURVEY_SUBMITTED), F.col("question_id")))
    fixed = {SURVEY_NOTIFIED: "notified", SURVEY_SUBMITTED: "submitted"}
    return _label_report(obs, consents, label, fixed, "event_counts", **zones)


IOS_STATS = ("battery", "memory")


def _ios_stats(prefix_cols: tuple[str, ...] = IOS_STATS) -> list[F.Column]:
    out = []
    for c in prefix_cols:
        out += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"),
                exact_var_samp(c).alias(f"{c}_variance")]
    return out


def ios_log_daily(obs: DataFrame, consents: DataFrame, **zones: str) -> DataFrame:
    """A count per event, and battery and memory minimum, maximum and sample variance.

    One scan and grouping sets: the (day, event) counts and the day
    statistics are aggregated together, then folded into one row per day.
    """
    keys = list(PARTICIPANT)
    g = keys + calendar_keys(DAY)
    cal = with_calendar_keys(obs, **zones)
    lvl1 = (cal.groupingSets([[*g, "event"], g], *g, "event")
            .agg(F.grouping_id().alias("_gid"), F.count("*").alias("_n"), *_ios_stats()))
    stat_names = [f"{c}_{s}" for c in IOS_STATS for s in ("min", "max", "variance")]
    is_day = F.col("_gid") > 0
    agg = lvl1.groupBy(*g).agg(
        F.map_from_entries(F.collect_list(F.when(~is_day & F.col("event").isNotNull(),
                                                 F.struct("event", "_n")))).alias("event_counts"),
        *[round3(F.max(F.when(is_day, F.col(s)))).cast("double").alias(s) for s in stat_names])
    return finish_report(agg, consents, keys, ["event_counts", *stat_names])


def ios_log_seconds(obs: DataFrame, consents: DataFrame) -> DataFrame:
    """Per-second event counts with the statistics of the whole day beside each second.

    Statistics cover the participant's whole local date (both offsets of a
    clock-change day).  One scan with grouping sets; a window over the
    participant-day (at most its seconds) spreads the day statistics.
    """
    keys = list(PARTICIPANT)
    g = keys + calendar_keys(SECOND)
    day_set = keys + ["local_date"]
    cal = with_calendar_keys(obs, grain=SECOND)
    lvl1 = (cal.groupingSets([[*g, "event"], day_set], *g, "event")
            .agg(F.grouping_id().alias("_gid"), F.count("*").alias("_n"), *_ios_stats()))
    stat_names = [f"{c}_{s}" for c in IOS_STATS for s in ("min", "max", "variance")]
    is_day = F.col("_gid") > 0
    lvl2 = lvl1.groupBy(*g).agg(
        F.max(is_day.cast("int")).alias("_day_row"),
        F.map_from_entries(F.collect_list(F.when(~is_day & F.col("event").isNotNull(),
                                                 F.struct("event", "_n")))).alias("event_counts"),
        *[round3(F.max(F.when(is_day, F.col(s)))).cast("double").alias(s) for s in stat_names])
    w = Window.partitionBy(*day_set)
    spread = lvl2.select(*g, "_day_row", "event_counts",
                         *[F.max(s).over(w).alias(s) for s in stat_names])
    seconds = spread.where(F.col("_day_row") == 0).drop("_day_row")
    return finish_report(seconds, consents, keys, ["event_counts", *stat_names], grain=SECOND,
                         fill_gaps=False)


def device_identifiers(obs: DataFrame, consents: DataFrame, in_zone: str = UTC,
                       out_zone: str = NEW_YORK) -> DataFrame:
    """Identifier rows passed through with calendar columns, raw time columns dropped."""
    cal = study_calendar(obs, consents, in_zone, out_zone)
    return cal.drop("ts", "local_ts", "file_stamp", "consent_date")


# ---------------------------------------------------------------------------
# Jobs over a study folder
# ---------------------------------------------------------------------------

def motion_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return motion_daily(read_observations(spark, tables_dir, "phone_motion", streams=MOTION_STREAMS),
                        consents_of(spark, tables_dir))


def motion_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return motion_seconds(read_observations(spark, tables_dir, "phone_motion", streams=MOTION_STREAMS),
                          consents_of(spark, tables_dir))


def app_log_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_log_daily(read_observations(spark, tables_dir, "phone_events", streams=("app_log",)),
                         consents_of(spark, tables_dir))


def calls_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_calls",
                            keep=("call_type", "duration_in_seconds", "hashed_phone_number"))
    return calls_daily(obs, consents_of(spark, tables_dir))


def texts_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_texts",
                            keep=("sent_vs_received", "message_length", "hashed_phone_number"))
    return texts_daily(obs, consents_of(spark, tables_dir))


def bluetooth_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_radio", keep=("hashed_mac", "rssi"),
                            streams=("bluetooth",))
    return bluetooth_daily(obs, consents_of(spark, tables_dir))


def wifi_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_observations(spark, tables_dir, "phone_radio", keep=("hashed_mac", "rssi", "frequency"),
                            streams=("wifi",))
    return wifi_daily(obs, consents_of(spark, tables_dir))


def _events(spark: SparkSession, tables_dir: str, stream: str, keep: tuple[str, ...]) -> DataFrame:
    return read_observations(spark, tables_dir, "phone_events", keep=keep, streams=(stream,))


def power_state_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return power_state_daily(_events(spark, tables_dir, "power_state", ("event",)),
                             consents_of(spark, tables_dir))


def proximity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proximity_daily(_events(spark, tables_dir, "proximity", ("event",)),
                           consents_of(spark, tables_dir))


def reachability_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reachability_daily(_events(spark, tables_dir, "reachability", ("event",)),
                              consents_of(spark, tables_dir))


def ios_log_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ios_log_daily(_events(spark, tables_dir, "ios_log", ("event", "battery", "memory")),
                         consents_of(spark, tables_dir))


def ios_log_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ios_log_seconds(_events(spark, tables_dir, "ios_log", ("event", "battery", "memory")),
                           consents_of(spark, tables_dir))


def survey_timings_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_timings_daily(_events(spark, tables_dir, "survey_timings", ("event", "question_id")),
                                consents_of(spark, tables_dir))


def _identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observations(spark, tables_dir, "phone_identifiers", keep=None).drop("source")


def device_identifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each phone said of itself when it registered or was updated, on the study calendar."""
    return device_identifiers(_identifiers(spark, tables_dir), consents_of(spark, tables_dir))


def device_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which system and app version each phone had when, and how much data came in under each."""
    return device_history(scan_sensor_csv(spark, tables_dir), _identifiers(spark, tables_dir))

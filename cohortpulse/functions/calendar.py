"""Time-zone and study-calendar column expressions.

Times travel as ``timestamp_ntz`` wall times with an explicit zone, never as
session-zoned ``timestamp``: ``convert_timezone`` moves a wall time between
zones, and the offset is the difference of the two wall times.  Nothing here
depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
NEW_YORK = "America/New_York"

# ISO date-time as written by the phone app: date, 'T', time, optional fraction.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.fff]`` after leading white space, to millisecond
    ``timestamp_ntz``; null when the text is not exactly that or not a real time."""
    t = _col(text)
    # Regular expressions run only on the rare texts that need them.
    s = F.when(F.substring(t, 1, 1) <= F.lit(" "), F.regexp_replace(t, r"^\s+", "")).otherwise(t)
    to_millis = F.when(F.length(s) > 23, F.regexp_replace(s, r"(\.\d{3})\d+$", "$1")).otherwise(s)
    return F.when(s.rlike(ISO_DATETIME), to_millis.try_cast("timestamp_ntz"))


def name_stamp(text: Column | str) -> Column:
    """``YYYY-MM-DD HH_MM_SS`` (file-name stamp) to ``timestamp_ntz``; null if
    not a real time."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}_\d{2}_\d{2}\z"),
                  F.translate(t, "_", ":").try_cast("timestamp_ntz"))


def convert_zone(ts: Column | str, from_zone: str, to_zone: str) -> Column:
    """The same instant as wall time in another zone.  For a wall time that
    occurs twice (autumn) the earlier instant is taken; a wall time that does
    not exist (spring) is moved forward by the gap."""
    if from_zone == to_zone:
        return _col(ts)
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), _col(ts))


def offset_minutes(utc_ts: Column | str, local_ts: Column | str) -> Column:
    """Local minus UTC wall time, in whole minutes.

    Computed from the wall-clock fields (days apart, hours and minutes), so it
    never passes through the session time zone.
    """
    u, loc = _col(utc_ts), _col(local_ts)
    days = F.datediff(F.to_date(loc), F.to_date(u))
    return (days * 1440 + (F.hour(loc) - F.hour(u)) * 60 + (F.minute(loc) - F.minute(u))).cast("int")


def offset_text(minutes: Column | str) -> Column:
    """Minutes east of UTC as sign, hours and minutes: ``-0500``, ``+0530``."""
    m = _col(minutes)
    sign = F.when(m < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(m)
    return F.when(m.isNotNull(), F.format_string("%s%02d%02d", sign, (a / 60).cast("int"), a % 60))


def study_day(local_date: Column | str, consent_date: Column | str) -> Column:
    """Day 1 is the consent date; earlier dates give 0 and below."""
    return (F.datediff(_col(local_date), _col(consent_date)) + 1).cast("int")


def iso_weekday(local_date: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(local_date)) + 1).cast("int")


def sunday_zero_weekday(local_date: Column | str) -> Column:
    """Sunday 0 to Saturday 6, the numbering of the imaging reports."""
    return (F.dayofweek(_col(local_date)) - 1).cast("int")


def time_of_day(local_ts: Column | str) -> Column:
    """``HH:MM:SS`` of a wall time, 24-hour and zero-padded."""
    t = _col(local_ts)
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))


def seconds_floor(local_ts: Column | str) -> Column:
    """A wall time cut to its whole second, still ``timestamp_ntz``."""
    t = _col(local_ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t),
                                F.hour(t), F.minute(t), F.second(t))


def hour_floor(local_ts: Column | str) -> Column:
    t = _col(local_ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def minute_floor(local_ts: Column | str) -> Column:
    t = _col(local_ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.minute(t), F.lit(0))


def epoch_seconds(utc_ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a UTC wall time (floored)."""
    t = _col(utc_ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def yymmdd_date(token: Column | str) -> Column:
    """Six digits ``yymmdd`` to a date, years 00-68 in 20yy and 69-99 in 19yy;
    null when not six digits or not a real date."""
    t = _col(token)
    century = F.when(F.substring(t, 1, 2).cast("int") <= 68, F.lit("20")).otherwise(F.lit("19"))
    return F.when(t.rlike(r"^\d{6}\z"), F.try_to_date(F.concat(century, t), "yyyyMMdd"))


def month_day_year_date(token: Column | str) -> Column:
    """Month abbreviation in any case, day of one or two digits and a four-digit
    year (``mar82024``, ``Mar082024``) to a date; null otherwise."""
    t = _col(token)
    pattern = r"^([A-Za-z]{3})(\d{1,2})(\d{4})\z"
    text = F.concat(F.initcap(F.lower(F.regexp_extract(t, pattern, 1))),
                    F.lpad(F.regexp_extract(t, pattern, 2), 2, "0"),
                    F.regexp_extract(t, pattern, 3))
    return F.when(t.rlike(pattern), F.try_to_date(text, "MMMddyyyy"))

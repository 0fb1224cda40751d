"""Phone sensor CSV rows: validation, typed observations and the reject quarantine.

Each phone table holds the rows of the stream files found under
``<root>/<area>/<study>/<subject>/phone/raw/<device>/<stream>/<file>``, with the
source ``path`` and the ``utc_time`` text of every row.  A row is usable when
its path has that layout with no hidden segment, the file is named
``YYYY-MM-DD HH_MM_SS.csv`` or ``.csv.gz``, and ``utc_time`` is a real
``yyyy-MM-ddTHH:mm:ss[.fff]`` time.  Usable rows become observations; every
other row goes to the rejects with the first rule it breaks, so that the two
outputs together are exactly the input.

All checks are per-row column expressions, fused into the scan's codegen
stage; nothing is shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import name_stamp, parse_iso_utc
from cohortpulse.functions.paths import DEFAULT_ROOT, is_hidden, part, relative_parts
from cohortpulse.sources.tables import PHONE_TABLES, read_table

NAME_STAMP = r"^\d{4}-\d{2}-\d{2} \d{2}_\d{2}_\d{2}\."
SENSOR_EXTENSIONS = (".csv", ".csv.gz")

OBSERVATION_COLUMNS = ("source", "area", "study", "subject", "device_id", "stream",
                       "file_name", "ts", "file_stamp")


def _parsed(raw: DataFrame, root: str) -> DataFrame:
    # The path is split once; every path field is read from that array.
    with_parts = raw.withColumn("_parts", relative_parts("path", root))
    with_name = with_parts.withColumn("_name", part(F.col("_parts"), 7))
    name = F.col("_name")
    return with_name.withColumns({
        "_extension": F.substring(name, 20, 1 << 30),
        "_stamp": F.when(name.rlike(NAME_STAMP), name_stamp(F.substring(name, 1, 19))),
        "_ts": parse_iso_utc("utc_time"),
    })


def _reason(root: str) -> F.Column:
    parts = F.col("_parts")
    layout_ok = (parts.isNotNull() & (F.size(parts) == 8)
                 & (part(parts, 3) == "phone") & (part(parts, 4) == "raw"))
    return (F.when(is_hidden("path"), F.lit("hidden"))
            .when(~layout_ok, F.lit("layout"))
            .when(~F.col("_name").rlike(NAME_STAMP), F.lit("name"))
            .when(~F.col("_extension").isin(*SENSOR_EXTENSIONS), F.lit("extension"))
            .when(F.col("_ts").isNull(), F.lit("time")))


def usable_path(root: str, streams: tuple[str, ...] | None = None) -> str:
    """One pattern for a usable path: layout, stream and file name together."""
    stream = "[^/]*" if streams is None else "(" + "|".join(re.escape(s) for s in streams) + ")"
    return ("^" + re.escape(root.rstrip("/")) + r"/[^/]*/[^/]*/[^/]*/phone/raw/[^/]*/" + stream
            + r"/\d{4}-\d{2}-\d{2} \d{2}_\d{2}_\d{2}\.csv(\.gz)?\z")


def sensor_observations(raw: DataFrame, source: str, root: str = DEFAULT_ROOT,
                        keep: tuple[str, ...] | None = None,
                        streams: tuple[str, ...] | None = None) -> DataFrame:
    """Usable rows of one phone table as observations.

    Columns: ``source, area, study, subject, device_id, stream, file_name, ts,
    file_stamp`` followed by ``keep`` (the measure columns a summary needs;
    by default every column of the raw table except ``path``, ``timestamp``
    and ``utc_time``).  ``ts`` is the UTC wall time at millisecond precision.
    Repeated rows stay repeated: devices and files pool as a bag.  With
    ``streams``, only rows of those streams are kept.
    """
    if keep is None:
        keep = tuple(c for c in raw.columns if c not in ("path", "timestamp", "utc_time"))
    # The filter is one pattern test and one time parse per row; the path is
    # split only for the rows that pass, once.
    usable = raw.where(_usable(root, streams))
    parsed = usable.select(relative_parts("path", root).alias("_parts"),
                           parse_iso_utc("utc_time").alias("_ts"), *keep)
    p = F.col("_parts")
    name = part(p, 7)
    return (parsed
            .select(F.lit(source).alias("source"),
                    part(p, 0).alias("area"), part(p, 1).alias("study"),
                    part(p, 2).alias("subject"), part(p, 5).alias("device_id"),
                    part(p, 6).alias("stream"), name.alias("file_name"),
                    F.col("_ts").alias("ts"), name_stamp(F.substring(name, 1, 19)).alias("file_stamp"),
                    *keep))


def _usable(root: str, streams: tuple[str, ...] | None = None) -> F.Column:
    return (~is_hidden("path") & F.col("path").rlike(usable_path(root, streams))
            & parse_iso_utc("utc_time").isNotNull())


def sensor_rejects(raw: DataFrame, source: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Unusable rows of one phone table: ``source, path, utc_time, reason``.

    The same one-pattern test as the observations picks the rejected rows;
    the reason (the first rule broken) is worked out for those rows only.
    """
    rejected = raw.where(~F.coalesce(_usable(root), F.lit(False)))
    return (_parsed(rejected, root)
            .select(F.lit(source).alias("source"), "path", "utc_time", _reason(root).alias("reason")))


def read_observations(spark: SparkSession, tables_dir: str, table: str,
                      keep: tuple[str, ...] = (), streams: tuple[str, ...] | None = None,
                      root: str = DEFAULT_ROOT) -> DataFrame:
    """Observations of one phone table, optionally restricted to some streams."""
    return sensor_observations(read_table(spark, tables_dir, table), table, root, keep, streams)


def scan_sensor_csv(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Observations of all five phone tables, in the common columns only."""
    parts = [sensor_observations(read_table(spark, tables_dir, t), t, root, keep=())
             for t in PHONE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def scan_sensor_rejects(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Rejected rows of all five phone tables."""
    parts = [sensor_rejects(read_table(spark, tables_dir, t), t, root) for t in PHONE_TABLES]
    return reduce(DataFrame.unionByName, parts)

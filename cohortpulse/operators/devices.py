"""Which phone, system and app version was in use when, from the rows that phones send when they register or update."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEVICE = ("study", "subject", "device_id")
ATTRIBUTES = ("device_os", "os_version", "manufacturer", "model", "app_version")


def device_spans(identifiers: DataFrame) -> DataFrame:
    """Every change of a device's attributes: device, ``since``, ``until`` (null for the last) and the attributes from then on.

    An attribute keeps its latest value that isn't null; of several at one time the greatest counts.
    """
    order = Window.partitionBy(*DEVICE).orderBy("ts")
    moments = identifiers.groupBy(*DEVICE, "ts").agg(*[F.max(name).alias(name) for name in ATTRIBUTES])
    states = moments.select(*DEVICE, "ts", *[F.last(name, ignorenulls=True).over(order).alias(name) for name in ATTRIBUTES])
    state = F.struct(*ATTRIBUTES)
    before = F.lag(state).over(order)
    unknown = F.struct(*[F.lit(None).cast("string").alias(name) for name in ATTRIBUTES])
    changes = states.withColumn("_changed", ~state.eqNullSafe(F.coalesce(before, unknown))).where("_changed")
    return changes.select(*DEVICE, F.col("ts").alias("since"), F.lead("ts").over(order).alias("until"), *ATTRIBUTES)


def device_history(observations: DataFrame, identifiers: DataFrame) -> DataFrame:
    """The spans of :func:`device_spans` with the number and time span of the device's observations in each.

    Observations from before a device's first change have a row of their own, without ``since`` and attributes.
    A device's changes, a handful, are looked up as one array, so each observation meets one row.
    """
    spans = device_spans(identifiers)
    starts = spans.groupBy(*DEVICE).agg(F.sort_array(F.collect_list("since")).alias("_starts"))
    placed = observations.select(*DEVICE, "ts").join(starts, list(DEVICE), "left")
    passed = F.coalesce(F.size(F.filter("_starts", lambda start: start <= F.col("ts"))), F.lit(0))
    passed = F.when(F.col("_starts").isNull(), 0).otherwise(passed)
    counted = (placed.select(*DEVICE, "ts", F.get("_starts", passed - 1).alias("since"), F.get("_starts", passed).alias("until"))
               .groupBy(*DEVICE, "since", "until")
               .agg(F.count("*").alias("observations"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    merged = spans.unionByName(counted, allowMissingColumns=True).groupBy(*DEVICE, "since", "until")
    return merged.agg(*[F.max(name).alias(name) for name in ATTRIBUTES], F.coalesce(F.sum("observations"), F.lit(0)).alias("observations"),
                      F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))

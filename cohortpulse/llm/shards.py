"""Deal rows into shards that all have the mixture of the whole.

Within each stratum the rows are put in a seeded random order, and a row's
place there is turned into a fraction of the stratum.  Ordered by that
fraction, the strata interleave in proportion to their sizes, so equal cuts of
the order hold equal mixtures.

Places in an order are counted by ranges: rows per range first, then the place
within the range.  So no task sees a whole stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpulse.session import saved

RANGE_ROWS = 1000


def interleave(rows: DataFrame, shards: int, stratum: str, key: list[str], seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place within the shard, from 0).

    The numbers of rows in any two shards differ by at most one.  ``key``
    names the columns that tell rows apart; rows alike in them are
    interchangeable.  A null stratum is a stratum of its own.
    """
    total = rows.count()
    if not total:
        return rows.withColumns({"shard": F.lit(None).cast("int"), "slot": F.lit(None).cast("long")})
    ranges = -(-total // RANGE_ROWS)
    mixed = rows.withColumns({"_mix": F.xxhash64(F.lit(seed), *key), "_all": F.lit(0)})
    spread = F.floor((F.col("_mix") / 2.0 ** 64 + 0.5) * ranges)
    placed = _placed(mixed.withColumn("_range", spread), stratum, ["_mix", *key])
    fraction = saved(placed.withColumn("_part", (F.col("_place") + 0.5) / F.col("_size")).drop("_range", "_place", "_size"))
    order = _placed(fraction.withColumn("_range", F.floor(F.col("_part") * ranges)), "_all", ["_part", "_mix", *key])
    place = F.col("_place")
    shard = F.floor(place * shards / F.lit(total)) if total * shards < 2 ** 52 else (place * shards - place * shards % total) / total
    return (order.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (place - F.ceil(F.col("shard") * F.lit(total) / shards)).cast("long"))
            .select(*rows.columns, "shard", "slot"))


def _placed(rows: DataFrame, stratum: str, order: list[str | Column]) -> DataFrame:
    """Add ``_place``, the row's place (from 0) in its stratum by ``_range`` and ``order``, and ``_size``, the stratum's rows."""
    counts = rows.groupBy(F.col(stratum).alias("_stratum"), F.col("_range").alias("_own")).count()
    whole = Window.partitionBy("_stratum")
    before = whole.orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_stratum", "_own", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
                           F.sum("count").over(whole).alias("_size"))
    within = Window.partitionBy(stratum, "_range").orderBy(*order)
    return (rows.withColumn("_within", F.row_number().over(within) - 1)
            .join(counts, F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_range") == F.col("_own")))
            .withColumn("_place", F.col("_before") + F.col("_within")).drop("_stratum", "_own", "_before", "_within"))

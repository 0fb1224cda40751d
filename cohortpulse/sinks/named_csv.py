"""Reports exported as one named CSV file each.

Spark names its output files itself, so the export is two steps:

1. The rows are shuffled by report and written as CSV with a header, one
   report per folder ``report_<key>=<value>/...`` (dynamic partition
   overwrite: a rerun replaces the earlier file of that report, whatever its
   name).  Rows keep their order within the report.
2. The fresh ``part-*`` files are listed (``binaryFile``, metadata only) and
   renamed on the executors to the report's name, next to where they were
   written.  A report that has lost all its rows is overwritten too, by a
   marker file, which is then taken away.  Only files made by this run are
   moved or removed.

The listing returned has one row per written file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.session import saved

PART_PREFIX = "report_"


def file_renamer() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``mapInPandas`` function moving ``path`` to ``file_name`` in the same folder, or removing it if that is null.

    Built as a closure so that executors need nothing but the standard
    library and pyarrow to run it.  A move already done (a task retried after
    an executor was lost) is skipped, so the step can rerun safely.
    """
    def move(src: str, dst: str) -> None:
        import os

        if src.startswith("file:") or "://" not in src:
            local_src = src[len("file:"):] if src.startswith("file:") else src
            local_dst = dst[len("file:"):] if dst.startswith("file:") else dst
            if not os.path.exists(local_src) and os.path.exists(local_dst):
                return  # a retried task finds its move already done
            os.replace(local_src, local_dst)
            folder, name = os.path.split(local_src)
            checksum = os.path.join(folder, f".{name}.crc")
            if os.path.exists(checksum):
                os.replace(checksum, os.path.join(os.path.dirname(local_dst),
                                                  f".{os.path.basename(local_dst)}.crc"))
            return
        from pyarrow import fs as pafs
        filesystem, src_path = pafs.FileSystem.from_uri(src.replace("s3a://", "s3://"))
        _, dst_path = pafs.FileSystem.from_uri(dst.replace("s3a://", "s3://"))
        missing = filesystem.get_file_info(src_path).type == pafs.FileType.NotFound
        if missing and filesystem.get_file_info(dst_path).type != pafs.FileType.NotFound:
            return
        filesystem.move(src_path, dst_path)

    def remove(path: str) -> None:
        import os

        if path.startswith("file:") or "://" not in path:
            folder, name = os.path.split(path.removeprefix("file:"))
            for made in (name, f".{name}.crc"):
                if os.path.exists(os.path.join(folder, made)):
                    os.remove(os.path.join(folder, made))
            return
        from pyarrow import fs as pafs
        filesystem, inner = pafs.FileSystem.from_uri(path.replace("s3a://", "s3://"))
        if filesystem.get_file_info(inner).type != pafs.FileType.NotFound:
            filesystem.delete_file(inner)

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for src, name in zip(batch["path"], batch["file_name"]):
                if isinstance(name, str):
                    move(src, f"{src.rsplit('/', 1)[0]}/{name}")
                else:
                    remove(src)
            yield batch[["file_name"]]

    return rename


def _files(spark: SparkSession, out_dir: str, pattern: str, parts: dict[str, str]) -> DataFrame | None:
    """Paths of the written files that match ``pattern``, with the keys of their reports; None if there is no folder yet."""
    try:
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .option("pathGlobFilter", pattern).load(out_dir).select("path"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found.withColumns({
        key: F.url_decode(F.replace(F.regexp_extract("path", f"/{folder}=([^/]*)/", 1), F.lit("+"), F.lit("%2B")))
        for key, folder in parts.items()})


def export_named_csv(report: DataFrame, out_dir: str, report_keys: Sequence[str], file_name: Column,
                     columns: Sequence[str], order: Sequence[str],
                     listing_keys: Sequence[str] | None = None) -> DataFrame:
    """Write each report of ``report`` to ``<out_dir>/.../<file_name>`` in place of all earlier ones there.

    ``report_keys`` identify a report; ``file_name`` is an expression over the
    report's aggregate columns ``day_min``, ``day_max`` and the keys;
    ``columns`` are the CSV columns in order and ``order`` sorts the rows of
    a report.  Returns ``file_name, <listing_keys>, rows``.
    """
    spark = report.sparkSession
    keys = list(report_keys)
    parts = {k: f"{PART_PREFIX}{k}" for k in keys}
    report = report.persist()
    try:
        names = saved(report.groupBy(*keys)
                      .agg(F.min("day").alias("day_min"), F.max("day").alias("day_max"), F.count("*").alias("rows"))
                      .withColumn("file_name", file_name))
        staged = report.select(*columns, *[F.col(k).alias(p) for k, p in parts.items()])
        earlier = _files(spark, out_dir, "*.csv", parts)
        if earlier is not None:
            emptied = saved(earlier.select(*keys).distinct().join(names, keys, "left_anti"))
            staged = staged.unionByName(emptied.withColumnsRenamed(parts), allowMissingColumns=True)
        (staged.repartition(*[F.col(p) for p in parts.values()])
         .sortWithinPartitions(*[F.col(p) for p in parts.values()], *[F.col(c).asc_nulls_first() for c in order])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts.values()).option("header", True).csv(out_dir))
        written = _files(spark, out_dir, "part-*", parts)
        targets = written.join(names, keys, "left").select("path", "file_name")
        targets.mapInPandas(file_renamer(), "file_name string").count()
        return names.select("file_name", *(listing_keys or keys), "rows")
    finally:
        report.unpersist()

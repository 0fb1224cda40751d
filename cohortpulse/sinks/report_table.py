"""The report table: every report of every participant, partitioned by report.

Reports are written under ``study=/subject=/datatype=/category=`` folders with
dynamic partition overwrite, so a rerun replaces exactly the reports it
writes, whatever day range either run used, and leaves every other report
untouched.  A report that a rerun covers but that has no rows left (for
example after a narrower day range) is written as a single marker row,
which empties it; :func:`read_report_table` hides the markers.

A run of whole reports marks its rows with its own id.  What carries another id
afterwards is of participants who are gone, so a report is worked out once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cohortpulse.session import saved

REPORT_PARTITIONS = ("study", "subject", "datatype", "category")
EMPTY_MARKER = "empty_report"
RUN = "run"


def _written(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``; None if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def held_reports(spark: SparkSession, path: str, partitions: Sequence[str] = REPORT_PARTITIONS) -> DataFrame | None:
    """The reports that the table at ``path`` holds, by their partition columns; None if there is no table yet."""
    table = _written(spark, path, StructType([StructField(name, StringType()) for name in partitions]))
    return None if table is None else saved(table.distinct())


def has_reports(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``.  A run that finds none has no earlier reports to clear, so it needn't read back its own."""
    return _written(spark, path, StructType([StructField(RUN, StringType())])) is not None


def write_report_table(reports: DataFrame, path: str, covered: DataFrame | None = None,
                       partitions: Sequence[str] = REPORT_PARTITIONS, fmt: str = "parquet",
                       order: Sequence[str] = ()) -> None:
    """Replace the written reports (and the ``covered`` ones) in the table at ``path``.

    ``reports`` carries the partition columns.  Rows are shuffled by report so
    each report is one file, written by one task.  With an ``order``, they are dealt by
    ranges of report and order instead: a large report is spread over several files,
    whose rows ascend from file to file by name.
    """
    rows = reports.withColumn(EMPTY_MARKER, F.lit(False))
    if covered is not None:
        present = reports.select(*partitions).distinct()
        emptied = (covered.select(*partitions).distinct().join(present, list(partitions), "left_anti")
                   .withColumn(EMPTY_MARKER, F.lit(True)))
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    if order:
        # Sorting leaves out constant columns, and the writer would sort again, by report alone; so none may look constant.
        nothing = F.left(F.spark_partition_id().cast("string"), F.lit(0))
        rows = rows.withColumns({name: F.concat(name, nothing) for name in partitions})
        places = [*[F.col(name) for name in partitions], *[F.col(name).asc_nulls_first() for name in order]]
        rows = rows.repartitionByRange(*places).sortWithinPartitions(*places)
    else:
        # A given number keeps Spark from merging small partitions: reports are small but many, and writing takes its time by file.
        rows = rows.repartition(int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partitions)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).format(fmt).save(path))


def clear_other_runs(spark: SparkSession, path: str, schema: StructType, run: str, partitions: Sequence[str] = REPORT_PARTITIONS,
                     within: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Empty the reports that ``run`` has not written, of those that ``within`` selects."""
    held = within(read_report_table(spark, path, schema))
    stale = saved(held.where(~F.col(RUN).eqNullSafe(run)).select(*partitions).distinct())
    if not stale.isEmpty():
        write_report_table(spark.createDataFrame([], schema), path, stale, partitions)


def replace_all(report: DataFrame, path: str, partitions: Sequence[str] = REPORT_PARTITIONS, order: Sequence[str] = ()) -> DataFrame:
    """Write a complete report table and return what it then holds.

    Reports that an earlier run left there and that have no rows now, such as
    those of participants who withdrew, end empty.
    """
    spark, run = report.sparkSession, uuid.uuid4().hex
    marked, rerun = report.withColumn(RUN, F.lit(run)), has_reports(spark, path)
    write_report_table(marked, path, partitions=partitions, order=order)
    if rerun:
        clear_other_runs(spark, path, marked.schema, run, partitions)
    return read_report_table(spark, path, report.schema)


def read_report_table(spark: SparkSession, path: str, schema: StructType,
                      fmt: str = "parquet") -> DataFrame:
    """The table's report rows in ``schema``'s column order, markers removed.

    The schema (that of the written reports) keeps partition values as
    written: a subject ``000004`` is not re-read as the number 4.
    """
    full = StructType([*schema.fields, StructField(EMPTY_MARKER, BooleanType())])
    table = spark.read.schema(full).format(fmt).load(path)
    return table.where(~F.col(EMPTY_MARKER)).select(*schema.fieldNames())

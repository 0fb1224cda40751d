"""Report labelling and ordering.

A report is one participant's rows of one data type and category.  Labelled
reports start with ``reftime, day, timeofday, weekday, study, subject,
datatype, category, UTC_offset`` (then ``session_id`` when present), followed
by the measures; ``datatype`` and ``category`` are camel-cased labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpulse.functions.text import camel_case, camel_case_text

LABEL_COLUMNS = ("reftime", "day", "timeofday", "weekday", "study", "subject", "datatype",
                 "category", "UTC_offset")


def label_report(report: DataFrame, datatype: str | Column, category: str | Column,
                 drop: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Add ``datatype`` and ``category`` labels and put columns in report order.

    ``datatype`` and ``category`` are literal names (camel-cased here) or
    columns (camel-cased per row, e.g. the stream).  ``reftime`` is always
    null; ``timeofday`` is null at daily grain.  Helper columns in ``drop`` and
    the source's own key columns (``stream``) are removed, unless named in
    ``keep`` (then placed last).
    """
    def label(v: str | Column) -> Column:
        return F.lit(camel_case_text(v)) if isinstance(v, str) else camel_case(v)

    labelled = report.withColumns({"datatype": label(datatype), "category": label(category)})
    if "timeofday" not in labelled.columns:
        labelled = labelled.withColumn("timeofday", F.lit(None).cast("string"))
    labelled = labelled.withColumn("reftime", F.lit(None).cast("string"))
    head = list(LABEL_COLUMNS) + (["session_id"] if "session_id" in labelled.columns else [])
    skip = set(head) | set(drop) | {"stream"} | set(keep)
    measures = [c for c in labelled.columns if c not in skip]
    return labelled.select(*head, *measures, *keep)

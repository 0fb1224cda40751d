"""The whole-study long report against a brute-force unpivot of every summary's reference SQL."""

from __future__ import annotations

import math
import os
from functools import partial

import pandas as pd
from pyspark.sql.types import StructField, StructType

from cohortpulse.functions.text import camel_case_text
from cohortpulse.operators.measures import recorded_in_new_york
from cohortpulse.plans import clinic_sql, files_sql, phone_sql
from cohortpulse.plans.study import LONG_COLUMNS, LONG_SCHEMA, SUMMARIES, Selection, run_study
from cohortpulse.sinks.report_table import read_report_table
from cohortpulse.sources.tables import read_table
from tests.oracle import duck_query, rows_of

KEYS = {"study", "subject", "stream", "category", "day", "weekday", "UTC_offset", "session_id"}


def _sql_for(summary: str) -> str:
    name = summary.upper() + "_SQL"
    for module in (phone_sql, files_sql, clinic_sql):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _unpivot(frame, datatype: str, category: str | None) -> list[tuple]:
    out = []
    for rec in frame.to_dict("records"):
        cat = category if category is not None else rec.get("stream", rec.get("category"))
        head = (rec["study"], rec["subject"], camel_case_text(datatype), camel_case_text(cat), rec["day"],
                None if _missing(rec["weekday"]) else rec["weekday"], rec["UTC_offset"])
        if _missing(rec["weekday"]):
            out.append(head + (None, None))
            continue
        for column, value in rec.items():
            if column in KEYS:
                continue
            if isinstance(value, dict) or (hasattr(value, "__len__") and not isinstance(value, str)):
                entries = value.items() if isinstance(value, dict) else value
                out.extend(head + (f"{column}.{k}", float(v)) for k, v in entries)
            elif not isinstance(value, str):
                out.append(head + (column, None if _missing(value) else float(value)))
    return out


def expected_report(tables_dir: str, selection: Selection = Selection()) -> list[tuple]:
    """The selected summaries' reference SQL, unpivoted; phone summaries in the selection's output zone."""
    expected = []
    for summary, datatype, category, _ in SUMMARIES:
        if selection.takes(datatype, category):
            sql = _sql_for(summary)
            if datatype == "phone":
                sql = sql.replace("America/New_York", selection.out_zone)
            expected.extend(_unpivot(duck_query(tables_dir, sql), datatype, category))
    return rows_of(pd.DataFrame(expected, columns=list(LONG_COLUMNS)), list(LONG_COLUMNS))


def test_study_report_is_every_summary_unpivoted(spark, sf001, scratch_dir):
    got = rows_of(run_study(spark, partial(read_table, spark, sf001), os.path.join(scratch_dir, "study")).toPandas(), list(LONG_COLUMNS))
    assert got == expected_report(sf001)


def test_selected_run_gives_and_replaces_only_the_selected_reports(spark, sf001, scratch_dir):
    table, out = partial(read_table, spark, sf001), os.path.join(scratch_dir, "study")
    whole = rows_of(run_study(spark, table, out).toPandas(), list(LONG_COLUMNS))
    chosen = Selection(studies=["PINE"], data_types=["phone"], streams=["gyro", "calls", "gps"], day_from=1, day_to=20,
                       out_zone="America/Los_Angeles")
    got = rows_of(run_study(spark, table, out, chosen).toPandas(), list(LONG_COLUMNS))
    study, _, datatype, category, day = range(5)

    def covered(row: tuple) -> bool:
        return row[study] == "PINE" and row[datatype] == "phone" and row[category] in ("gyro", "calls", "gps")
    assert got == [r for r in expected_report(sf001, chosen) if covered(r) and 1 <= r[day] <= 20]
    assert got
    schema = StructType([StructField(name, kind) for name, kind in LONG_SCHEMA])
    left = rows_of(read_report_table(spark, f"{out}/reports", schema).toPandas(), list(LONG_COLUMNS))
    assert [r for r in left if not covered(r)] == [r for r in whole if not covered(r)]
    assert [r for r in left if covered(r)] == got


def test_recorded_times_move_to_another_zone():
    """New York midnight is the evening before in Los Angeles."""
    assert recorded_in_new_york("America/New_York") == {"local_input": True}
    assert recorded_in_new_york("America/Los_Angeles") == {"in_zone": "America/New_York", "out_zone": "America/Los_Angeles"}

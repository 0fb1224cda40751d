"""Sources on small made-up inputs with odd rows, and laws on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from cohortpulse.sources import catalog, raw_files
from cohortpulse.sources.tree import read_tree
from cohortpulse.sources.sensor import scan_sensor_csv, scan_sensor_rejects
from cohortpulse.sources.tables import PHONE_TABLES


def _listing(spark, paths):
    rows = [(p, 10, dt.datetime(2024, 6, 1)) for p in paths]
    return spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp")


def test_sensor_rows_split_into_observations_and_rejects(spark, odd):
    total = sum(spark.read.parquet(os.path.join(odd, f"{t}.parquet")).count() for t in PHONE_TABLES)
    rejects = scan_sensor_rejects(spark, odd)
    assert scan_sensor_csv(spark, odd).count() + rejects.count() == total
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {
        "hidden", "layout", "name", "extension", "time"}


def test_sensor_reject_reasons(spark):
    base = "/data/GENERAL/ORCA/OR1/phone/raw/dev/calls/"
    rows = [(base + "2024-01-05 14_00_00.csv", " 2024-01-05T14:03:07.120"),
            (base + "2024-01-05 14_00_00.csv.gz", "2024-01-05T14:03:07.1234"),
            ("/data/GENERAL/ORCA/OR1/phone/raw/dev/.calls/2024-01-05 14_00_00.csv", "2024-01-05T14:03:07"),
            ("/data/GENERAL/ORCA/OR1/phone/raw/calls/2024-01-05 14_00_00.csv", "2024-01-05T14:03:07"),
            (base + "notes.csv", "2024-01-05T14:03:07"),
            (base + "2024-01-05 14_00_00.csv.part", "2024-01-05T14:03:07"),
            (base + "2024-01-05 14_00_00.csv", "2024-02-30T14:03:07"),
            (base + "2024-01-05 14_00_00.csv", None)]
    raw = spark.createDataFrame(rows, "path string, utc_time string").withColumn("timestamp", F.lit(1))
    from cohortpulse.sources.sensor import sensor_observations, sensor_rejects
    obs = sensor_observations(raw, "phone_calls", keep=()).collect()
    assert [r.ts for r in obs] == [dt.datetime(2024, 1, 5, 14, 3, 7, 120000), dt.datetime(2024, 1, 5, 14, 3, 7, 123000)]
    assert [r.reason for r in sensor_rejects(raw, "phone_calls").collect()] == [
        "hidden", "layout", "name", "extension", "time", "time"]


def test_catalog_and_cohort(spark):
    listing = _listing(spark, [
        "/data/GENERAL/ORCA/ORCA_metadata.csv",
        "/data/GENERAL/ORCA/OR1/phone/raw/dev/gps/2024-01-05 14_00_00.csv",
        "/data/GENERAL/ORCA/OR1/phone/raw/dev/gps/.2024-01-05 15_00_00.csv",
        "/data/GENERAL/PINE/PN1/physio/raw/PN1_240105_A7.acq",
        "/data/GENERAL/PINE/PN1/phone/raw/dev/x.csv"])
    cat = catalog.file_catalog(listing)
    rows = {r.path: r for r in cat.collect()}
    assert len(rows) == 3
    gps = rows["/data/GENERAL/ORCA/OR1/phone/raw/dev/gps/2024-01-05 14_00_00.csv"]
    assert (gps.device_id, gps.stream, gps.file_name) == ("dev", "gps", "2024-01-05 14_00_00.csv")
    assert rows["/data/GENERAL/PINE/PN1/phone/raw/dev/x.csv"].stream is None
    assert catalog.select_cohort(cat).count() == cat.count()
    assert catalog.select_cohort(cat, studies=["ORCA"], streams=["gps"]).count() == 1


def test_session_files_and_interview_folders(spark):
    listing = _listing(spark, [
        "/data/P/S/X1/mri_behav/raw/X1_240105_A7_run1_FACES.mat",
        "/data/P/S/X1/mri_behav/raw/deep/X1_990105_B1_run2_NBACK.mat",
        "/data/P/S/X1/mri_behav/raw/X1_240230_A7_run1_FACES.mat",
        "/data/P/S/X1/mri_eye/raw/eyeTracking/X1_240105_A7.mov",
        "/data/P/S/X1/mri_eye/raw/eyeTracking/X1_240105_A7_run1_REST_01.edf",
        "/data/P/S/X1/mri_eye/raw/eyeTracking/sub/X1_240105_A7.mov",
        "/data/P/S/X1/physio/raw/X1_240105_A7_part2.acq",
        "/data/P/S/X1/onsite_interview/raw/X1_240105/a.WAV.lock",
        "/data/P/S/X1/onsite_interview/raw/240106_x_MS1/b.wav.lock",
        "/data/P/S/X1/onsite_interview/raw/x_mar82024_clinical_session/c.mp4.lock",
        "/data/P/S/X1/onsite_interview/raw/X1/d.wav.lock",
        "/data/P/S/X1/onsite_interview/raw/Session archive/e.wav.lock",
        "/data/P/S/X1/onsite_interview/raw/notes_abc/f.wav.lock",
        "/data/P/S/X1/onsite_interview/raw/X1_240105/sub/g.wav.lock"])
    files = {r.path.rsplit("/", 1)[1]: r for r in catalog.scan_session_files(listing).collect()}
    assert set(files) == {"X1_240105_A7_run1_FACES.mat", "X1_990105_B1_run2_NBACK.mat", "X1_240105_A7.mov",
                          "X1_240105_A7_run1_REST_01.edf", "X1_240105_A7_part2.acq"}
    assert files["X1_990105_B1_run2_NBACK.mat"].session_date == dt.date(1999, 1, 5)
    assert (files["X1_240105_A7.mov"].session_id, files["X1_240105_A7.mov"].measure) == ("A7", "movEYE")
    assert files["X1_240105_A7_run1_REST_01.edf"].measure == "edfREST"
    folders = {r.folder: (r.rule, r.session_date) for r in catalog.scan_session_folders(listing).collect()}
    assert folders == {"X1_240105": ("subject", dt.date(2024, 1, 5)), "240106_x_MS1": ("ms", dt.date(2024, 1, 6)),
                       "x_mar82024_clinical_session": ("clinical", dt.date(2024, 3, 8))}
    without_archive = catalog.scan_session_folders(listing, archive_names=["X1_240105"]).collect()
    assert {r.folder for r in without_archive} == set(folders) - {"X1_240105"}
    counted = {(r.category, r.session_date) for r in catalog.interview_files(listing).collect()}
    assert counted == {("wav", dt.date(2024, 1, 5)), ("wav", dt.date(2024, 1, 6)), ("mp4", dt.date(2024, 3, 8))}
    unmatched = {r.path.rsplit("/", 1)[1] for r in catalog.unmatched_files(listing).collect()}
    assert unmatched == {"X1_240230_A7_run1_FACES.mat", "X1_240105_A7.mov", "d.wav.lock", "e.wav.lock",
                         "f.wav.lock", "g.wav.lock"}


def test_sensor_csv_files_round_trip(spark, sf001, scratch_dir):
    """Phone call rows written out as CSV files (two column orders, plain and gzip) read back, leading spaces trimmed."""
    calls = spark.read.parquet(os.path.join(sf001, "phone_calls.parquet"))
    sample = calls.where(F.col("utc_time").isNotNull()).orderBy("path", "timestamp").limit(40).toPandas()
    root = os.path.join(scratch_dir, "files")
    folder = os.path.join(root, "A", "S", "P1", "phone", "raw", "dev", "calls")
    os.makedirs(folder)
    columns = ["timestamp", "utc_time", "hashed_phone_number", "call_type", "duration_in_seconds"]
    written = []
    for i, (_, group) in enumerate(sample.groupby("path")):
        target = os.path.join(folder, f"f{i} 2024.csv" + (".gz" if i % 2 else ""))
        group[columns[::-1] if i % 3 else columns].rename(columns={"utc_time": "UTC time"}).to_csv(target, index=False)
        written.append((target, group))
    rows = raw_files.write_file_rows(read_tree(spark, root).select("path"), os.path.join(scratch_dir, "rows"), root=root)
    back = raw_files.study_table(rows, "phone_calls", root=root).toPandas()
    assert len(back) == len(sample)

    def texts(frame):
        values = frame.sort_values(["timestamp", "hashed_phone_number"])[columns].astype(object)
        return [["" if pd.isna(v) else str(int(v)) if isinstance(v, float) else str(v).lstrip() for v in row] for row in values.values.tolist()]
    for target, group in written:
        assert texts(back[back["path"] == target]) == texts(group)

"""Study runs and motion counts from raw files, against reference SQL over tables that pandas reads from the same files."""

from __future__ import annotations

import gzip
import os
import re
import subprocess
import sys
from functools import partial

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortpulse.plans import phone_sql, reports, study
from cohortpulse.sources import raw_files
from cohortpulse.sources.tables import PHONE_TABLES, TABLE_SCHEMAS
from cohortpulse.sources.tree import read_tree
from tests.oracle import assert_same_rows, duck_query, rows_of
from tests.test_study_report import expected_report


def _text(path: str, content: bytes) -> str | None:
    try:
        return (gzip.decompress(content) if path.endswith(".gz") else content).decode()
    except (EOFError, OSError):
        return None


def _csv(text: str) -> pd.DataFrame | None:
    """A CSV file without quoted values; lines longer than the header are left out."""
    lines = [[field.strip() or None for field in line.split(",")] for line in text.splitlines() if line.strip()]
    if not lines:
        return None
    names = [name.lower().replace(" ", "_") for name in lines[0]]
    return pd.DataFrame([dict(zip(names, line)) for line in lines[1:] if len(line) <= len(names)], columns=names)


@pytest.fixture(scope="module")
def tables_from_files(spark, sf001, tmp_path_factory):
    """A folder of study tables read from the raw files by pandas."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [(path, _text(path, content)) for path, content in pd.read_parquet(f"{sf001}/study_files.parquet").itertuples(index=False)]
    texts = [(path, text) for path, text in texts if text is not None]
    rows: dict[str, list] = {name: [] for name in (*PHONE_TABLES, "consent_sheet", "wearable_lines", "watch_forms")}
    for path, text in sorted(texts):
        parts = path.split("/")
        if path.endswith("_metadata.csv"):
            rows["consent_sheet"].append(_csv(text).assign(study=parts[3], path=path))
        elif parts[5] == "phone":
            frame = _csv(text)
            if frame is not None and "utc_time" in frame:
                table = raw_files.STREAM_TABLES.get(parts[-2], "phone_events")
                rows[table].append(frame.assign(path=path))
        elif parts[5] == "actigraphy":
            lines = text.splitlines()
            rows["wearable_lines"].append(pd.DataFrame({"path": path, "line_no": range(1, len(lines) + 1), "line": lines}))
        else:
            rows["watch_forms"].append(pd.DataFrame({"path": [path], "body": [text]}))
    for name, frames in rows.items():
        frame = pd.concat(frames, ignore_index=True)
        if name == "consent_sheet":
            frame["line_no"] = range(len(frame))
        for column, kind in (c.split(" ") for c in TABLE_SCHEMAS[name].split(", ")):
            frame[column] = frame.get(column)
            if kind != "string":
                frame[column] = pd.to_numeric(frame[column], errors="coerce").astype("float64" if kind == "double" else "Int64")
            else:
                frame[column] = frame[column].astype("string")
        frame[re.findall(r"(\w+) \w+", TABLE_SCHEMAS[name])].to_parquet(f"{folder}/{name}.parquet")
    os.symlink(f"{sf001}/file_manifest.parquet", f"{folder}/file_manifest.parquet")
    return folder


def test_study_report_from_files(spark, sf001, tables_from_files):
    got = rows_of(study.study_report_from_files_job(spark, sf001).toPandas(), list(study.LONG_COLUMNS))
    assert got == expected_report(tables_from_files)


def test_motion_daily_from_files(spark, sf001, tables_from_files):
    got = reports.motion_daily_from_files(spark, sf001)
    assert assert_same_rows(got, duck_query(tables_from_files, phone_sql.MOTION_DAILY_SQL)) > 0


def test_unusable_files_and_lines_are_kept_apart(spark, scratch_dir):
    """Made-up files: every way in which a file or line can't be used, beside usable ones in several layouts."""
    folder = "/data/GENERAL/ORCA/OR1/phone/raw/dev/accelerometer"
    whole = gzip.compress(b"x, UTC time\r\n1, 2024-01-05T14:03:07\r\n")
    files = {
        "plain.csv": b'UTC time,app version,x\n2024-01-05T14:03:07,"a, b",2.5\n\n2024-01-05T14:03:08,1,2,3\n2024-01-05T14:03:09\n',
        "packed.csv.gz": whole, "cut.csv.gz": whole[:-12], "empty.csv": b"", "headless.csv": b"x,y\n1,2\n",
        "text.csv": b"UTC time,x\n 2024-01-05T14:03:07,n/a\n",
    }
    table = spark.createDataFrame([(f"{folder}/{name}", bytearray(content)) for name, content in files.items()], "path string, content binary")
    rows = raw_files.write_file_rows(table, f"{scratch_dir}/rows")
    name = F.substring_index("path", "/", -1)
    problems = rows.where("problem is not null").select(name, "line_no", "problem").collect()
    assert {tuple(r) for r in problems} == {
        ("plain.csv", 3, "blank"), ("plain.csv", 4, "fields"), ("cut.csv.gz", None, "damaged"),
        ("empty.csv", None, "empty"), ("headless.csv", None, "header")}
    read = raw_files.study_table(rows, "phone_motion").select(name, "utc_time", "x").collect()
    assert sorted(map(tuple, read), key=str) == [
        ("packed.csv.gz", "2024-01-05T14:03:07", 1.0), ("plain.csv", "2024-01-05T14:03:07", 2.5),
        ("plain.csv", "2024-01-05T14:03:09", None), ("text.csv", "2024-01-05T14:03:07", None)]
    again = raw_files.write_file_rows(table.where(name == "packed.csv.gz"), f"{scratch_dir}/rows")
    assert again.count() == 1


def test_small_files_become_columns_together():
    """Made-up files of two layouts in turn, with a line that is too long in each; work is by layout, not by file."""
    class Counting(raw_files.FileRows):
        made = 0

        def batch(self, count, **columns):
            self.made += 1
            return super().batch(count, **columns)

    texts = [b"UTC time,x\n%d,a\n%d,b,c\n%d,\"d\"\n" % (i, i, i) if i % 2 else b"x,UTC time\na,%d\n" % i for i in range(500)]
    reader = Counting(("utc_time", "x"), False)
    files = pa.RecordBatch.from_pydict({"source": ["phone_motion"] * 500, "path": [f"{i}.csv" for i in range(500)], "content": texts})
    found = [tuple(row.values()) for batch in reader([files]) for row in batch.to_pylist()]
    wanted = []
    for i in range(500):
        path, time = f"{i}.csv", str(i)
        wanted.append(("phone_motion", path, 2, None, None, time, "a"))
        if i % 2:
            wanted += [("phone_motion", path, 3, "fields", f"{i},b,c", None, None), ("phone_motion", path, 4, None, None, time, "d")]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert reader.made < 10


def test_intake_tells_what_became_of_each_file(spark, scratch_dir):
    """Made-up files in a folder, opened by the tasks that read them."""
    folder = f"{scratch_dir}/data/G/ORCA/OR1/phone/raw/dev/gps"
    os.makedirs(folder)
    lines = b"x, UTC time\r\n1, 2024-01-05T14:03:07.5\r\n \r\n2,soon\r\n3, 2024-01-05T13:00:00,4\r\n4,2024-01-05T14:00:00\n4,2024-01-05T14:00:00"
    packed = gzip.compress(lines)
    files = {"00": lines, "01": b"", "02": b"x,y\n1,2\n", "03": b"UTC time\n", "04": b"\n1"}
    packed_files = {"05": packed, "06": packed[:-9], "07": gzip.compress(b""), "08": b"", "09": b"no gzip"}
    names = {f"2024-01-05 14_00_{n}.csv": content for n, content in files.items()}
    names |= {f"2024-01-05 14_00_{n}.csv.gz": content for n, content in packed_files.items()}
    for name, content in [*names.items(), ("._2024-01-05 14_00_00.csv", lines), ("other.csv", lines)]:
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)
    root = f"{scratch_dir}/data"
    found = {row.path[-9:].removesuffix(".gz")[-6:-4] if row.path.endswith(".gz") else row.path[-6:-4]: row
             for row in raw_files.file_intake(read_tree(spark, root).select("path"), root).collect()}
    assert len(found) == len(names)
    assert {n: (row.status, row.data_lines, row.observations) for n, row in found.items()} == {
        "00": ("read", 5, 3), "05": ("read", 5, 3), "01": ("empty", 0, 0), "07": ("empty", 0, 0), "08": ("empty", 0, 0), "03": ("read", 0, 0),
        "02": ("no_time", 0, 0), "04": ("no_time", 0, 0), "06": ("damaged", 0, 0), "09": ("damaged", 0, 0)}
    assert (str(found["05"].first_ts), str(found["00"].last_ts), found["05"].stream) == ("2024-01-05 14:00:00", "2024-01-05 14:03:07.500000", "gps")


def test_memory_does_not_grow_with_the_file(tmp_path):
    """A packed file of 400 MB of lines is read in a process that may take far less."""
    path = str(tmp_path / "2024-01-05 14_00_00.csv.gz")
    block = b"".join(b"%d,2024-01-05T14:03:07.%03d,1.5,2.5\n" % (i, i % 1000) for i in range(250_000))
    with gzip.open(path, "wb", compresslevel=1) as file:
        file.write(b"timestamp,UTC time,x,y\n")
        for _ in range(40):
            file.write(block)
    script = (
        "import resource, sys, pyarrow as pa\n"
        "from cohortpulse.sources.raw_files import FileRows\n"
        "before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss\n"
        "batch = pa.RecordBatch.from_pydict({'source': ['phone_motion'], 'path': [sys.argv[1]], 'content': pa.array([None], pa.binary())})\n"
        "rows = sum(found.num_rows for found in FileRows(('utc_time', 'x'), True)([batch]))\n"
        "print(rows, (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)\n")
    said = subprocess.run([sys.executable, "-c", script, path], capture_output=True, text=True, check=True,
                          env={**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
    rows, megabytes = map(int, said.stdout.split())
    assert rows == 10_000_000 and megabytes < 150

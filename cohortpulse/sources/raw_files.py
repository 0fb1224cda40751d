"""The raw files of a study as rows of its tables.

A table of files (``path, content``), or a listing of them (``path``), holds phone CSV files, wrist-recorder
exports, form exports and consent sheets.  One pass reads all files and
writes all rows to a Parquet table, partitioned by the study table that they
belong to and by ``problem``, so that what can't be used lies apart with its
reason:

* ``empty``: a file without any byte, as stored or once unpacked;
* ``damaged``: a gzip file that can't be unpacked to its end;
* ``header``: a CSV file that lacks its main column;
* ``blank``, ``fields``: a CSV line without text, or with more fields than the header.

CSV columns go by name: a header name stands for the table column that it
equals when case is ignored and spaces are read as ``_``.
"""

from __future__ import annotations

import csv
import gzip
import io
import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import parse_iso_utc
from cohortpulse.functions.paths import DEFAULT_ROOT, is_hidden, last_part, part, relative_parts
from cohortpulse.sources.sensor import usable_path
from cohortpulse.sources.tables import PHONE_TABLES, TABLE_SCHEMAS
from cohortpulse.sources.tree import open_storage
from cohortpulse.sources.wearable import NUMBER

# Tables of the phone streams; every other stream is one of phone events.
STREAM_TABLES = {
    "accelerometer": "phone_motion", "gyro": "phone_motion", "magnetometer": "phone_motion",
    "calls": "phone_calls", "texts": "phone_texts", "bluetooth": "phone_radio", "wifi": "phone_radio",
}
BATCH_ROWS = 20_000
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20


def _columns(table: str) -> dict[str, str]:
    """Column names and types of a study table."""
    return dict(column.split(" ") for column in TABLE_SCHEMAS[table].split(", "))


CSV_COLUMNS = tuple(dict.fromkeys(
    name for table in (*PHONE_TABLES, "consent_sheet") for name in _columns(table) if name not in ("path", "study", "line_no")))


def table_of_file(path: str = "path", root: str = DEFAULT_ROOT) -> Column:
    """The study table that a file's rows belong to; null for other files."""
    parts = relative_parts(path, root)
    kind, stream = part(parts, 3), part(parts, F.size(parts) - 2)
    phone = F.lit("phone_events")
    for name, table in STREAM_TABLES.items():
        phone = F.when(stream == name, F.lit(table)).otherwise(phone)
    return (F.when((F.size(parts) == 3) & (last_part(parts) == F.concat(part(parts, 1), F.lit("_metadata.csv"))), F.lit("consent_sheet"))
            .when(kind == "phone", phone).when(kind == "actigraphy", F.lit("wearable_lines")).when(kind == "surveys", F.lit("watch_forms")))


@dataclass(frozen=True)
class CsvLines:
    """Some lines of a CSV file that belongs to the study table ``source``, the first with its number, and the file's column names."""

    source: str
    path: str
    names: tuple[str, ...]
    number: int
    lines: list[str]

    @property
    def num_rows(self) -> int:
        return len(self.lines)

    @property
    def nbytes(self) -> int:
        return sum(map(len, self.lines))


class FileRows:
    """``mapInArrow`` function that reads files (source, path, content) into rows.

    Files are unpacked and read in blocks of lines, so memory holds a few blocks however large
    the file.  Lines of small files with one header become columns together, so that many
    small files take little longer than one large one.  A packed file is read twice, the first
    time to see that it is whole.
    """

    def __init__(self, columns: Sequence[str], by_path: bool) -> None:
        self.columns, self.by_path = tuple(columns), by_path
        self.schema = pa.schema([("source", pa.string()), ("path", pa.string()), ("line_no", pa.int32()), ("problem", pa.string()),
                                 ("line", pa.string()), *((name, pa.string()) for name in self.columns)])

    def open(self, path: str, content: bytes | None) -> BinaryIO:
        """The file's bytes, unpacked."""
        if self.by_path:
            storage, inner = open_storage(path)
            stream = storage.open_input_file(inner)
        else:
            stream = io.BytesIO(content or b"")
        return gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream

    def blocks(self, stream: BinaryIO) -> Iterator[list[str]]:
        """The lines in turn, some at a time, without their ends."""
        rest, first = b"", True
        while True:
            block = stream.read(BLOCK_BYTES)
            whole, newline, rest = (rest + block).rpartition(b"\n") if block else (rest, b"", b"")
            if whole or newline:
                text = whole.decode("utf-8", "replace")
                yield [line.removesuffix("\r") for line in (text.removeprefix("\ufeff") if first else text).split("\n")]
                first = False
            if not block:
                return

    def batch(self, count: int, **columns: object) -> pa.RecordBatch:
        """Rows with the given columns, each an array or one value for all; others are null."""
        arrays = []
        for field in self.schema:
            value = columns.get(field.name)
            arrays.append(value if isinstance(value, pa.Array) else pa.repeat(pa.scalar(value, field.type), count))
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)

    def csv_lines(self, source: str, path: str, blocks: Iterator[list[str]]) -> Iterator[pa.RecordBatch | CsvLines]:
        """The lines below the header of a CSV file, some at a time."""
        header = next(blocks, [""])
        names = tuple(name.rstrip().lower().replace(" ", "_") for name in split_line(header.pop(0)))
        if ("subject_id" if source == "consent_sheet" else "utc_time") not in names:
            yield self.batch(1, problem="header", source=source, path=path)
            return
        number = 2
        for lines in itertools.chain([header], blocks):
            if lines:
                yield CsvLines(source, path, names, number, lines)
            number += len(lines)

    def csv_batches(self, pieces: Sequence[CsvLines]) -> Iterator[pa.RecordBatch]:
        """Rows of lines from files of one table with one header."""
        source, names = pieces[0].source, pieces[0].names
        places = {name: place for place, name in enumerate(names) if name in self.columns}
        sizes = np.array([len(piece.lines) for piece in pieces])
        text = pa.array(itertools.chain.from_iterable(piece.lines for piece in pieces), pa.string())
        firsts = np.array([piece.number for piece in pieces]) - (np.cumsum(sizes) - sizes)
        origin = pa.table({"path": pa.array([piece.path for piece in pieces]).take(pa.array(np.repeat(np.arange(len(pieces)), sizes))),
                           "line_no": pa.array((np.arange(len(text)) + np.repeat(firsts, sizes)).astype(np.int32))})
        quoted = pc.match_substring(text, '"')
        for chosen, split in ((pc.invert(quoted), lambda x: pc.split_pattern(x, ",")),
                              (quoted, lambda x: pa.array([split_line(line) for line in x.to_pylist()], pa.list_(pa.string())))):
            part = text.filter(chosen)
            if len(part):
                yield from self.field_batches(part, origin.filter(chosen), split(part), len(names), places, source)

    def field_batches(self, lines: pa.Array, origin: pa.Table, fields: pa.ListArray, most: int, places: dict[str, int],
                      source: str) -> Iterator[pa.RecordBatch]:
        """Rows of split lines, each with its ``origin``; blank lines and those with more fields than the header apart."""
        def labels(which: pa.Array) -> dict[str, object]:
            chosen = origin.filter(which).combine_chunks()
            return {"source": source, **{name: chosen.column(name).combine_chunks() for name in chosen.column_names}}

        blank = pc.equal(pc.utf8_trim_whitespace(lines), "")
        over = pc.and_not(pc.greater(pc.list_value_length(fields), most), blank)
        for problem, which in (("blank", blank), ("fields", over)):
            if count := pc.sum(which).as_py():
                yield self.batch(count, problem=problem, line=None if problem == "blank" else lines.filter(which), **labels(which))
        good = pc.invert(pc.or_(blank, over))
        fields = fields.filter(good)
        if not len(fields):
            return
        sizes = pc.list_value_length(fields).to_numpy()
        first, values = np.cumsum(sizes) - sizes, fields.flatten()
        columns = {}
        for name, place in places.items():
            value = pc.utf8_ltrim_whitespace(values.take(pa.array(first + place, mask=sizes <= place)))
            columns[name] = pc.if_else(pc.equal(value, ""), pa.scalar(None, pa.string()), value)
        yield self.batch(len(fields), **columns, **labels(good))

    def file_batches(self, source: str, path: str, content: bytes | None) -> Iterator[pa.RecordBatch | CsvLines]:
        labels = {"source": source, "path": path}
        try:
            with self.open(path, content) as stream:
                empty = not stream.read(1)
                while path.endswith(".gz") and stream.read(BLOCK_BYTES):
                    pass
        except (EOFError, OSError, zlib.error):
            yield self.batch(1, problem="damaged", **labels)
            return
        if empty:
            yield self.batch(1, problem="empty", **labels)
            return
        with self.open(path, content) as stream:
            if source == "watch_forms":
                yield self.batch(1, line=stream.read().decode("utf-8", "replace").removeprefix("\ufeff"), **labels)
            elif source == "wearable_lines":
                number = 1
                for lines in self.blocks(stream):
                    numbers = pa.array(np.arange(number, number + len(lines), dtype=np.int32))
                    yield self.batch(len(lines), line_no=numbers, line=pa.array(lines, pa.string()), **labels)
                    number += len(lines)
            else:
                yield from self.csv_lines(source, path, self.blocks(stream))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of all files; small files are worked on together."""
        waiting, rows, size = [], 0, 0
        for batch in batches:
            for row in zip(*batch.columns):
                for found in self.file_batches(*(x.as_py() for x in row)):
                    waiting.append(found)
                    rows += found.num_rows
                    size += found.nbytes
                    if rows >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield from self.joined(waiting)
                        waiting, rows, size = [], 0, 0
        yield from self.joined(waiting)

    def joined(self, found: Sequence[pa.RecordBatch | CsvLines]) -> Iterator[pa.RecordBatch]:
        """What was found in some files as one batch of rows; CSV lines become columns here, those of like files at once."""
        batches, alike = [], defaultdict(list)
        for part in found:
            if isinstance(part, CsvLines):
                alike[part.source, part.names].append(part)
            else:
                batches.append(part)
        for pieces in alike.values():
            batches.extend(self.csv_batches(pieces))
        if batches:
            yield from pa.Table.from_batches(batches).combine_chunks().to_batches()


def split_line(line: str) -> list[str]:
    """The fields of a CSV line without leading white space; quoted ones may hold commas."""
    if '"' not in line:
        return [field.lstrip() for field in line.split(",")]
    csv.field_size_limit(1 << 31)
    return [field.lstrip() for field in next(csv.reader([line], skipinitialspace=True))]


def file_rows(files: DataFrame, source: Column, columns: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Rows of ``files``: source, path, line_no, problem, line and the CSV ``columns``, all text.

    ``source`` names the study table that a file's rows belong to.  Without the column ``content``,
    tasks open the files by ``path``.
    """
    by_path = "content" not in files.columns
    schema = "source string, path string, line_no int, problem string, line string, " + ", ".join(f"{name} string" for name in columns)
    content = F.lit(None).cast("binary") if by_path else F.col("content")
    return files.select(source.alias("source"), "path", content.alias("content")).mapInArrow(FileRows(columns, by_path), schema)


def write_file_rows(files: DataFrame, path: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Read ``files`` (path and perhaps content), write their rows to the table at ``path`` in place of its earlier rows, and return it."""
    source = table_of_file(root=root)
    rows = file_rows(files.where(source.isNotNull()), source)
    # Every partition is replaced, also those that have no rows this time.
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("source", "problem").parquet(path))
    return files.sparkSession.read.schema(rows.schema).parquet(path)


def file_intake(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """What became of each phone sensor file among ``files`` (path and perhaps content).

    ``status`` is ``empty``, ``damaged``, ``no_time`` (the header has no ``UTC time``) or ``read``.
    ``data_lines`` counts the lines below the header that aren't blank, ``observations`` those with a valid time
    and no more fields than the header; ``first_ts`` and ``last_ts`` are the span of their times.
    """
    files = files.where(F.col("path").rlike(usable_path(root)) & ~is_hidden("path"))
    rows = file_rows(files, F.lit("phone_events"), ("utc_time",))
    problem, ts = F.col("problem"), F.when(F.col("problem").isNull(), parse_iso_utc("utc_time"))
    # A file without data lines has no rows, so each file adds one of its own.
    listed = files.select("path", F.lit("").alias("problem"), F.lit(None).cast("timestamp_ntz").alias("ts"))
    unread = F.max(F.when(problem.isin("empty", "damaged"), problem).when(problem == "header", "no_time"))
    parts = relative_parts("path", root)
    return (rows.select("path", "problem", ts.alias("ts")).unionByName(listed).groupBy("path").agg(
        F.coalesce(unread, F.lit("read")).alias("status"), F.count_if(problem.isNull() | (problem == "fields")).alias("data_lines"),
        F.count("ts").alias("observations"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select("path", *[part(parts, place).alias(name) for name, place in (("study", 1), ("subject", 2), ("device_id", 5), ("stream", 6))],
                "status", "data_lines", "observations", "first_ts", "last_ts"))


def study_table(rows: DataFrame, name: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The study table ``name`` from the written rows; what is not a number in a number column is null."""
    rows = rows.where((F.col("source") == name) & F.col("problem").isNull())
    if name == "consent_sheet":
        # Sheets of one study follow each other by path.
        study = part(relative_parts("path", root), 1)
        order = Window.partitionBy("study").orderBy("path", "line_no")
        return (rows.withColumn("study", study).withColumn("line_no", F.row_number().over(order).cast("bigint"))
                .select("study", "line_no", "subject_id", "consent"))
    if name == "watch_forms":
        return rows.select("path", F.col("line").alias("body"))

    def typed(column: str, kind: str) -> Column:
        if kind == "string" or column == "line_no":
            return F.col(column)
        return F.when(F.col(column).rlike(NUMBER), F.trim(column).try_cast("double")).try_cast(kind).alias(column)
    return rows.select(*[typed(column, kind) for column, kind in _columns(name).items()])

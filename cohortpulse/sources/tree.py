"""The study file tree itself as a data source.

``<root>/<area>/<study>/<subject>/<data_type>/...`` is listed folder by folder:
the participants' folders when a query is planned, and all below them in parallel
tasks.  Every file is found, empty ones and names starting with ``_`` too, but
nothing hidden (a name starting with a dot).  A filter on area, study, subject or data
type is applied before listing, so other folders are never visited.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

LEVELS = ("area", "study", "subject", "data_type")
SCHEMA = pa.schema([("path", pa.string()), *((level, pa.string()) for level in LEVELS),
                    ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us", "UTC"))])
BATCH_FILES = 10_000


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://"))


@dataclass
class Folders(InputPartition):
    """Folders that one task lists, each by its names below the root."""
    names: list[tuple[str, ...]]


class TreeReader(DataSourceReader):
    """Lists the files below ``root``; ``chosen`` holds the values that each level may have."""

    def __init__(self, root: str, tasks: int) -> None:
        self.root, self.tasks = root.rstrip("/"), tasks
        self.chosen: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            level = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if level in LEVELS:
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.chosen[level] = self.chosen.get(level, values) & values
            else:
                yield condition

    def _wanted(self, names: tuple[str, ...], is_file: bool) -> bool:
        """Whether a file or folder may be part of the result; a file has no value for the levels that it doesn't lie in."""
        if names[-1].startswith("."):
            return False
        folders = names[:-1] if is_file else names
        return all(values & set(folders[number:number + 1]) for number, level in enumerate(LEVELS)
                   if (values := self.chosen.get(level)) is not None and (is_file or number < len(folders)))

    def _children(self, storage: fs.FileSystem, base: str, names: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], fs.FileInfo]]:
        """The wanted files and folders in a folder."""
        for info in storage.get_file_info(fs.FileSelector("/".join([base, *names]), recursive=False)):
            inner = (*names, info.base_name)
            if info.type in (fs.FileType.File, fs.FileType.Directory) and self._wanted(inner, info.type == fs.FileType.File):
                yield inner, info

    def partitions(self) -> list[Folders]:
        """The participants' folders, dealt to tasks; files above them come with the folder that they lie in."""
        storage, base = open_storage(self.root)
        found: list[tuple[str, ...]] = [()]
        upper = []
        for _ in range(LEVELS.index("data_type")):
            upper += found
            found = [names for folder in found for names, info in self._children(storage, base, folder) if info.type == fs.FileType.Directory]
        parts = [Folders(found[start::self.tasks]) for start in range(min(self.tasks, len(found)))]
        return [Folders([(*names, "") for names in upper]), *parts]

    def read(self, partition: Folders) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(self.root)
        waiting, rows = list(partition.names), []
        while waiting:
            folder = waiting.pop()
            # An empty last name marks a folder whose own files alone are read.
            only_files = folder[-1:] == ("",)
            for names, info in self._children(storage, base, folder[:-1] if only_files else folder):
                if info.type == fs.FileType.Directory:
                    waiting += [] if only_files else [names]
                    continue
                levels = (*names[:-1], *[None] * len(LEVELS))[:len(LEVELS)]
                rows.append(("/".join([self.root, *names]), *levels, info.size, info.mtime))
                if len(rows) == BATCH_FILES:
                    yield self._batch(rows)
                    rows = []
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), SCHEMA.types)], schema=SCHEMA)


class StudyTree(DataSource):
    """Format ``study_tree``; options ``path`` (the root) and ``tasks`` (how many share the listing)."""

    @classmethod
    def name(cls) -> str:
        return "study_tree"

    def schema(self) -> str:
        return f"path string, {', '.join(f'{level} string' for level in LEVELS)}, size_bytes bigint, modified_at timestamp"

    def reader(self, schema: object) -> TreeReader:
        return TreeReader(self.options["path"], int(self.options.get("tasks", 64)))


def read_tree(spark: SparkSession, root: str, tasks: int | None = None) -> DataFrame:
    """All files below ``root`` that aren't hidden: path, area, study, subject, data_type, size_bytes and modified_at.

    Levels that a file doesn't lie in are null.  Paths start with ``root`` as given.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(StudyTree)
    return spark.read.format("study_tree").option("tasks", tasks or spark.sparkContext.defaultParallelism * 4).load(root)


def tree_inventory(files: DataFrame) -> DataFrame:
    """Files, empty files and bytes below the raw folder of each participant's data types; ``files`` as :func:`read_tree` gives them."""
    return files.groupBy(*LEVELS).agg(F.count("*").alias("files"), F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
                                      F.sum("size_bytes").alias("total_bytes"))

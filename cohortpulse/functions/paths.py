"""Path parsing for the study tree ``<root>/<area>/<study>/<subject>/<data_type>/raw/...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ROOT = "/data"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_parts(path: Column | str, root: str = DEFAULT_ROOT) -> Column:
    """Segments of a path below ``root``; null when the path is not below it."""
    p = _col(path)
    prefix = root.rstrip("/") + "/"
    return F.when(p.startswith(prefix), F.split(F.substring(p, len(prefix) + 1, 1 << 30), "/"))


def is_hidden(path: Column | str) -> Column:
    """True when a segment of an absolute path starts with a dot."""
    return _col(path).contains("/.")


def part(parts: Column, index: int) -> Column:
    """Zero-based segment, null when absent (no ANSI error)."""
    return F.get(parts, index)


def last_part(parts: Column) -> Column:
    return F.try_element_at(parts, F.lit(-1))


def file_name(path: Column | str) -> Column:
    return F.substring_index(_col(path), "/", -1)

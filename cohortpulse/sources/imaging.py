"""Imaging headers: one row of header fields per readable image file.

The summaries work on a header table (one row per file, with ``study,
subject, session_dir, path`` and the DICOM fields of :data:`HEADER_SCHEMA`).
That table is read from the image files themselves, either from a listing of the
tree, in which case tasks open the files and read no further than the pixel
data, or from a table that holds their content.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpulse.functions.paths import DEFAULT_ROOT, is_hidden, part, relative_parts
from cohortpulse.sources.dicom import UnreadableHeader, header_fields
from cohortpulse.sources.tree import open_storage

HEADER_STRINGS = ("StudyDate", "StudyTime", "SeriesDescription", "ProtocolName", "AccessionNumber",
                  "PatientID", "PatientName", "PatientAge", "SoftwareVersions", "Manufacturer",
                  "ManufacturerModelName", "DeviceSerialNumber")
HEADER_INTS = ("SeriesNumber", "InstanceNumber", "Rows")
HEADER_DOUBLES = ("RepetitionTime", "EchoTime", "SliceThickness", "FlipAngle", "PatientWeight",
                  "MagneticFieldStrength")
LOCATION = ("study", "subject", "session_dir", "path")

HEADER_SCHEMA = ", ".join(
    [f"{c} string" for c in (*LOCATION, *HEADER_STRINGS)] + [f"{c} int" for c in HEADER_INTS]
    + [f"{c} double" for c in HEADER_DOUBLES] + ["PixelSpacing array<double>"])
_ARROW_SCHEMA = pa.schema(
    [(c, pa.string()) for c in (*LOCATION, *HEADER_STRINGS)] + [(c, pa.int32()) for c in HEADER_INTS]
    + [(c, pa.float64()) for c in HEADER_DOUBLES] + [("PixelSpacing", pa.list_(pa.float64())), ("problem", pa.string())])

READ_AHEAD = 1 << 15


def _open_file(path: str) -> BinaryIO:
    storage, inner = open_storage(path)
    return io.BufferedReader(storage.open_input_file(inner), READ_AHEAD)


def _header_reader(open_image: Callable[[object], BinaryIO]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function; the last column is what ``open_image`` opens, the others are the file's location."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *location, image in zip(*batch.columns):
                row = dict(zip(LOCATION, (x.as_py() for x in location)))
                try:
                    with open_image(image.as_py()) as stream:
                        row |= header_fields(stream)
                except UnreadableHeader as reason:
                    row["problem"] = str(reason)
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
    return read


def image_headers(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Header fields of image files ``<root>/<area>/<study>/<subject>/mri/raw/<session>/.../<name>.dcm``.

    ``files`` has ``path`` and, if the files' bytes are at hand, ``content``; otherwise the tasks
    open each path.  Hidden files and other names are left out.  Every other file has a row;
    ``problem`` says why one can't be read: ``format`` (no DICOM file), ``syntax`` (an encoding that is not
    supported) or ``damaged`` (it ends inside an element before the pixel data), and is null for the others.
    """
    parts = relative_parts("path", root)
    session = F.concat_ws("/", F.lit(root.rstrip("/")), F.slice(parts, 1, 6))
    images = files.where((F.size(parts) >= 7) & (part(parts, 3) == "mri") & (part(parts, 4) == "raw")
                         & F.col("path").endswith(".dcm") & ~is_hidden("path"))
    content = "content" if "content" in files.columns else "path"
    located = images.select(part(parts, 1).alias("study"), part(parts, 2).alias("subject"), session.alias("session_dir"), "path",
                            F.col(content).alias("_image"))
    reader = _header_reader(io.BytesIO if content == "content" else _open_file)
    return located.mapInArrow(reader, f"{HEADER_SCHEMA}, problem string")

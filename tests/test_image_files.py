"""Header fields of made-up image files in several encodings."""

from __future__ import annotations

import io
import os
from struct import pack

import pytest

from cohortpulse.plans import reports
from cohortpulse.sources.dicom import UnreadableHeader, header_fields
from cohortpulse.sources.imaging import image_headers
from cohortpulse.sources.tree import read_tree

IMPLICIT, EXPLICIT, BIG_ENDIAN = "1.2.840.10008.1.2", "1.2.840.10008.1.2.1", "1.2.840.10008.1.2.2"
OPEN = 0xFFFFFFFF


class Writer:
    """Writes elements of a DICOM file."""

    def __init__(self, syntax: str) -> None:
        self.implicit, self.order = syntax == IMPLICIT, ">" if syntax == BIG_ENDIAN else "<"

    def element(self, group: int, number: int, kind: str, value: bytes, length: int | None = None) -> bytes:
        size = len(value) if length is None else length
        tag = pack(self.order + "HH", group, number)
        if self.implicit or group == 0xFFFE:
            return tag + pack(self.order + "I", size) + value
        if kind in ("SQ", "OW", "OB", "UN"):
            return tag + kind.encode() + b"\0\0" + pack(self.order + "I", size) + value
        return tag + kind.encode() + pack(self.order + "H", size) + value

    def text(self, group: int, number: int, kind: str, value: str, padding: bytes = b" ") -> bytes:
        raw = value.encode("latin-1")
        return self.element(group, number, kind, raw + padding * (len(raw) % 2))

    def sequence(self, inner: bytes, is_open: bool, kind: str = "SQ") -> bytes:
        """A sequence of one item; an open one has no length but end marks."""
        length = OPEN if is_open else None
        item = self.element(0xFFFE, 0xE000, "", inner + (self.element(0xFFFE, 0xE00D, "", b"") if is_open else b""), length)
        return self.element(0x0008, 0x1140, kind, item + (self.element(0xFFFE, 0xE0DD, "", b"") if is_open else b""), length)


def image(syntax: str, pixels: bytes = b"\1" * 200_000) -> bytes:
    w = Writer(syntax)
    nested = w.text(0x0008, 0x103E, "LO", "Not this one") + w.sequence(w.text(0x0020, 0x0011, "IS", "99"), True)
    return (b"\0" * 128 + b"DICM" + Writer(EXPLICIT).text(0x0002, 0x0010, "UI", syntax, b"\0")
            + w.text(0x0008, 0x0005, "CS", "ISO_IR 100") + w.text(0x0008, 0x0020, "DA", "20240105") + w.text(0x0008, 0x0030, "TM", "140307.5")
            + w.text(0x0008, 0x0050, "SH", "") + w.text(0x0008, 0x103E, "LO", "SMS_BOLD_REST1") + w.sequence(nested, True) + w.sequence(nested, False)
            + w.element(0x0009, 0x0010, "UN", b"private!") + w.text(0x0010, 0x0010, "PN", "Zoé^A") + w.text(0x0010, 0x1030, "DS", "heavy")
            + w.text(0x0018, 0x0080, "DS", " 800.5 ") + w.text(0x0020, 0x0011, "IS", "5") + w.text(0x0020, 0x0013, "IS", "12")
            + w.element(0x0028, 0x0010, "US", pack(w.order + "H", 256)) + w.text(0x0028, 0x0030, "DS", "2.0\\2.5")
            + (w.element(0x7FE0, 0x0010, "OW", pixels) if pixels else b""))


FIELDS = {"StudyDate": "20240105", "StudyTime": "140307.5", "SeriesDescription": "SMS_BOLD_REST1", "PatientName": "Zoé^A", "RepetitionTime": 800.5,
          "SeriesNumber": 5, "InstanceNumber": 12, "Rows": 256, "PixelSpacing": [2.0, 2.5]}


@pytest.mark.parametrize("syntax", [IMPLICIT, EXPLICIT, BIG_ENDIAN])
def test_fields_do_not_depend_on_the_encoding(syntax):
    whole = image(syntax)
    stream = io.BytesIO(whole)
    assert header_fields(stream) == FIELDS
    assert stream.tell() < len(whole) - 200_000
    header = image(syntax, b"")
    assert header_fields(io.BytesIO(header)) == header_fields(io.BytesIO(whole[:len(header) + 20])) == FIELDS


def test_unreadable_files():
    header = image(EXPLICIT, b"")
    for content, reason in ((b"", "format"), (b"text" * 99, "format"), (header[:-1], "damaged"), (header[:200], "damaged")):
        with pytest.raises(UnreadableHeader, match=reason):
            header_fields(io.BytesIO(content))


def test_headers_of_listed_files(spark, tmp_path, monkeypatch):
    """Tasks open listed files themselves, and read no pixel data of a file that has much."""
    root = str(tmp_path / "data")
    session = os.path.join(root, "A", "S", "P1", "mri", "raw", "P1_MR_240105")
    os.makedirs(os.path.join(session, "005_SMS"))
    for name, content in (("005_SMS/one 1.dcm", image(EXPLICIT)), ("005_SMS/cut.dcm", image(IMPLICIT, b"")[:-3]), ("005_SMS/no.DCM", b""), ("x.dcm", b"")):
        with open(os.path.join(session, name), "wb") as file:
            file.write(content)
    found = {os.path.basename(row.path): row for row in image_headers(read_tree(spark, root), root).collect()}
    assert {name: row.problem for name, row in found.items()} == {"one 1.dcm": None, "cut.dcm": "damaged", "x.dcm": "format"}
    row = found["one 1.dcm"]
    assert (row.study, row.subject, row.session_dir, row.InstanceNumber, row.PatientWeight) == ("S", "P1", session, 12, None)


def test_reports_from_image_files(spark, scratch_dir):
    """Files of one session and its series; a later run without a participant empties their reports."""
    def write(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
    base = "/data/A/S/{}/mri/raw/MR_240105/5/{}.dcm"
    write("consent_sheet", [("S", 1, "P1", "2024-01-04"), ("S", 2, "P2", "2024-01-05")], "study string, line_no bigint, subject_id string, consent string")
    files = [(base.format(subject, name), bytearray(content)) for subject in ("P1", "P2") for name, content in (("a", image(EXPLICIT)), ("b", b"no image"))]
    write("image_files", files, "path string, content binary")
    found = reports.imaging_report_from_files(spark, scratch_dir).orderBy("subject", "day").collect()
    assert [(row.subject, row.day, row.weekday, row.seriesType, row.frameNum, row.seriesDurationSec) for row in found] == [
        ("P1", 1, None, None, None, None), ("P1", 2, 5, "bold", 12, 9.606), ("P2", 1, 5, "bold", 12, 9.606)]
    write("image_files", files[:2], "path string, content binary")
    assert {row.subject for row in reports.imaging_report_from_files(spark, scratch_dir).collect()} == {"P1"}

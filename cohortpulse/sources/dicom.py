"""Header fields of DICOM files, read from a stream up to the pixel data.

A file is a preamble of 128 bytes, the mark ``DICM`` and a list of elements
in ascending order of their tags.  Only top-level elements count; sequences, whose
items hold elements of the same tags, are passed over.
"""

from __future__ import annotations

import re
from struct import Struct
from typing import BinaryIO

# The elements that give header fields, by their standard keywords.
TEXT_TAGS = {
    0x0008_0020: "StudyDate", 0x0008_0030: "StudyTime", 0x0008_0050: "AccessionNumber", 0x0008_0070: "Manufacturer",
    0x0008_103E: "SeriesDescription", 0x0008_1090: "ManufacturerModelName", 0x0010_0010: "PatientName", 0x0010_0020: "PatientID",
    0x0010_1010: "PatientAge", 0x0018_1000: "DeviceSerialNumber", 0x0018_1020: "SoftwareVersions", 0x0018_1030: "ProtocolName",
}
INTEGER_TAGS = {0x0020_0011: "SeriesNumber", 0x0020_0013: "InstanceNumber"}
DECIMAL_TAGS = {
    0x0010_1030: "PatientWeight", 0x0018_0050: "SliceThickness", 0x0018_0080: "RepetitionTime", 0x0018_0081: "EchoTime",
    0x0018_0087: "MagneticFieldStrength", 0x0018_1314: "FlipAngle",
}
ROWS, PIXEL_SPACING = 0x0028_0010, 0x0028_0030

CHARACTER_SET, TRANSFER_SYNTAX, FIRST_PIXEL_TAG = 0x0008_0005, 0x0002_0010, 0x7FE0_0000
ITEM, ITEM_END, SEQUENCE_END = 0xFFFE_E000, 0xFFFE_E00D, 0xFFFE_E0DD
OPEN_LENGTH = 0xFFFF_FFFF
IMPLICIT, BIG_ENDIAN, DEFLATED = "1.2.840.10008.1.2", "1.2.840.10008.1.2.2", "1.2.840.10008.1.2.1.99"
# Value types whose length takes four bytes, after two that are reserved.
LONG_TYPES = frozenset((b"OB", b"OD", b"OF", b"OL", b"OV", b"OW", b"SQ", b"SV", b"UC", b"UN", b"UR", b"UT", b"UV"))
# Character sets of the ISO 8859 family by their last number, and Unicode.
CHARACTER_SETS = {"ISO_IR 192": "utf-8", "ISO_IR 100": "latin-1", "ISO_IR 101": "iso8859-2", "ISO_IR 144": "iso8859-5"}

_INTEGER = re.compile(r"[+-]?[0-9]{1,12}")
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_AT_ONCE = 1 << 16


class UnreadableHeader(Exception):
    """The file is no DICOM file (``format``), has an unknown encoding (``syntax``) or ends inside an element (``damaged``)."""


def _whole(text: str) -> int | None:
    number = int(text) if _INTEGER.fullmatch(text) else None
    return number if number is not None and abs(number) < 1 << 31 else None


def _decimal(text: str) -> float | None:
    number = float(text) if _DECIMAL.fullmatch(text) else None
    return number if number is not None and abs(number) != float("inf") else None


class _Elements:
    """Reads the elements of one stream in turn."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.use("")

    def use(self, syntax: str) -> None:
        if syntax == DEFLATED:
            raise UnreadableHeader("syntax")
        self.implicit = syntax == IMPLICIT
        order = ">" if syntax == BIG_ENDIAN else "<"
        self.tag, self.short, self.long = Struct(order + "HH"), Struct(order + "H"), Struct(order + "I")

    def take(self, size: int) -> bytes:
        found = self.stream.read(size)
        if len(found) < size:
            raise UnreadableHeader("damaged")
        return found

    def skip(self, size: int) -> None:
        while size:
            size -= len(self.take(min(size, _AT_ONCE)))

    def tag_of(self, raw: bytes) -> int:
        group, number = self.tag.unpack(raw)
        return group << 16 | number

    def kind_and_length(self, tag: int) -> tuple[bytes, int]:
        """Type of an element (empty where it isn't written) and length of its value."""
        if self.implicit or tag in (ITEM, ITEM_END, SEQUENCE_END):
            return b"", self.long.unpack(self.take(4))[0]
        kind = self.take(2)
        if kind not in LONG_TYPES:
            return kind, self.short.unpack(self.take(2))[0]
        self.take(2)
        return kind, self.long.unpack(self.take(4))[0]

    def pass_value(self, kind: bytes, length: int) -> None:
        """Pass over a value; one of open length is a sequence, which ends with a mark."""
        if length != OPEN_LENGTH:
            return self.skip(length)
        written = self.implicit
        # An unknown type of open length holds items without types.
        self.implicit = written or kind == b"UN"
        # Each open sequence is followed by the items in it that are open.
        open_items = [False]
        while open_items:
            tag = self.tag_of(self.take(4))
            inner, size = self.kind_and_length(tag)
            if tag in (ITEM_END, SEQUENCE_END):
                open_items.pop()
            elif size != OPEN_LENGTH:
                self.skip(size)
            else:
                open_items.append(tag == ITEM)
        self.implicit = written


def header_fields(stream: BinaryIO) -> dict:
    """Header fields by keyword; what is absent, empty or no number where one belongs is left out.

    The stream is read once, from its start to the pixel data or, without any, to its end.
    """
    preamble = stream.read(132)
    if preamble[128:] != b"DICM":
        raise UnreadableHeader("format")
    elements, fields, charset, syntax = _Elements(stream), {}, "latin-1", ""
    in_preface = True
    while raw := stream.read(4):
        if len(raw) < 4:
            raise UnreadableHeader("damaged")
        if in_preface and raw[:2] != b"\x02\x00":
            in_preface = False
            elements.use(syntax)
        tag = elements.tag_of(raw)
        if tag >= FIRST_PIXEL_TAG:
            break
        kind, length = elements.kind_and_length(tag)
        known = tag in TEXT_TAGS or tag in INTEGER_TAGS or tag in DECIMAL_TAGS or tag in (ROWS, PIXEL_SPACING, CHARACTER_SET, TRANSFER_SYNTAX)
        if not known or length == OPEN_LENGTH:
            elements.pass_value(kind, length)
            continue
        value = elements.take(length)
        text = value.decode(charset, "replace").rstrip("\0 ")
        if tag == TRANSFER_SYNTAX:
            syntax = text
        elif tag == CHARACTER_SET:
            charset = CHARACTER_SETS.get(text.rpartition("\\")[2], "latin-1")
        elif tag == ROWS:
            fields["Rows"] = elements.short.unpack(value)[0] if length == 2 else None
        elif tag == PIXEL_SPACING:
            spacing = [_decimal(part.strip()) for part in text.split("\\")]
            fields["PixelSpacing"] = None if None in spacing else spacing
        elif tag in TEXT_TAGS:
            fields[TEXT_TAGS[tag]] = text or None
        else:
            fields[INTEGER_TAGS.get(tag) or DECIMAL_TAGS[tag]] = (_whole if tag in INTEGER_TAGS else _decimal)(text.strip())
    return {name: value for name, value in fields.items() if value is not None}

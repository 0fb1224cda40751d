"""String and number column expressions shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def camel_case(text: Column | str) -> Column:
    """Report label of a data type or stream.

    Unchanged without ``_``; otherwise every ``_`` part gets its first letter
    upper-cased and the rest lower-cased, the parts are joined and the first
    letter of the result is lower-cased: ``power_state`` gives ``powerState``
    and ``DeviceInfo_Demographics`` gives ``deviceinfoDemographics``.
    """
    t = _col(text)
    parts = F.transform(F.split(t, "_"),
                        lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                           F.lower(F.substring(p, 2, 1 << 30))))
    joined = F.array_join(parts, "")
    lowered = F.concat(F.lower(F.substring(joined, 1, 1)), F.substring(joined, 2, 1 << 30))
    return F.when(t.contains("_"), lowered).otherwise(t)


def camel_case_text(text: str) -> str:
    """Python twin of :func:`camel_case` for labels known on the driver."""
    if "_" not in text:
        return text
    joined = "".join(p[:1].upper() + p[1:].lower() for p in text.split("_"))
    return joined[:1].lower() + joined[1:]


def integer_text(text: Column | str) -> Column:
    """The integer written by a text made of digits only (surrounding white
    space allowed); null for anything else."""
    t = _col(text)
    return F.when(t.rlike(r"^\s*\d+\s*$"),
                  F.regexp_replace(t, r"\s", "").try_cast("long"))


def leading_digits_int(text: Column | str) -> Column:
    """All digits of a text as an integer (``034Y`` gives 34); null without digits."""
    digits = F.regexp_replace(_col(text), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("int"))


def round3(x: Column | str) -> Column:
    """Round half to even at 3 places, as the reports do."""
    return F.bround(_col(x), 3)

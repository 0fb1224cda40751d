"""Consent dates from the per-study sheets.

The sheet lists ``subject_id`` and ``consent`` per line.  The first listing of
a subject (smallest line number) decides; a blank or invalid first value
excludes the subject, whatever later lines say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONSENT_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def first_listings(sheet: DataFrame) -> DataFrame:
    """One row per (study, subject): line number and raw consent of the first listing.

    ``min_by`` over a struct keeps it a single partial-and-final aggregate; the
    sheet is small, and per-subject groups hold only their listings.
    """
    first = (sheet.where(F.col("subject_id").isNotNull())
             .groupBy("study", F.col("subject_id").alias("subject"))
             .agg(F.min_by(F.struct("line_no", "consent"), F.col("line_no")).alias("first")))
    return first.select("study", "subject", F.col("first.line_no").alias("line_no"),
                        F.col("first.consent").alias("consent_raw"))


def parse_consent(raw: F.Column) -> F.Column:
    """``YYYY-MM-DD`` after leading white space, a real date; else null."""
    text = F.regexp_replace(raw, r"^\s+", "")
    return F.when(text.rlike(CONSENT_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def consent_dates(sheet: DataFrame) -> DataFrame:
    """``(study, subject, consent_date)`` for subjects whose first listing is a valid date."""
    first = first_listings(sheet)
    return (first.select("study", "subject", parse_consent(F.col("consent_raw")).alias("consent_date"))
            .where(F.col("consent_date").isNotNull()))


def consent_exclusions(sheet: DataFrame) -> DataFrame:
    """Subjects whose first listing yields no date, with the reason."""
    first = first_listings(sheet)
    reason = (F.when(F.col("consent_raw").isNull() | F.col("consent_raw").rlike(r"^\s*$"), F.lit("blank"))
              .otherwise(F.lit("invalid")))
    return (first.where(parse_consent(F.col("consent_raw")).isNull())
            .select("study", "subject", "line_no", "consent_raw", reason.alias("reason")))

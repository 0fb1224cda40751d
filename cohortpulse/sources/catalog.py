"""The study file tree as a table, and the sources that count files by name.

A listing of the tree (``path, size_bytes, modified_at``; a manifest written by
the collection system, or the tree itself as :mod:`cohortpulse.sources.tree` lists
it) is parsed with per-path column expressions only: area, study,
subject, data type, device and stream come from path segments.  Every
name-based source below adds its own acceptance flag as a column, so the
files that no report counts (:func:`unmatched_files`) are one filter over the
listing, never a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpulse.functions.calendar import month_day_year_date, name_stamp, yymmdd_date
from cohortpulse.functions.paths import DEFAULT_ROOT, is_hidden, last_part, part, relative_parts
from cohortpulse.sources.tables import read_table
from cohortpulse.sources.tree import LEVELS

# Name-stamped phone streams and the extensions each one counts.
STAMPED_EXTENSIONS = {
    "gps": (".csv", ".csv.lock"),
    "devicemotion": (".csv", ".csv.lock"),
    "audio_recordings": (".wav", ".mp4", ".wav.lock", ".mp4.lock"),
    "survey_answers": (".csv",),
}
# Streams whose files sit directly in the stream folder (others: any depth).
FLAT_STREAMS = ("gps", "devicemotion")

CATALOG_COLUMNS = ("path", "area", "study", "subject", "data_type", "device_id", "stream",
                   "file_name", "size_bytes", "modified_at")


def catalog_fields(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Add the path fields and ``_in_tree``: below ``<root>/a/s/p/type/raw/``, none hidden.

    The path is split once; every field reads that array.  Levels that the
    listing has as columns are kept, so that filters on them reach its source.
    """
    with_parts = listing.withColumn("_parts", relative_parts("path", root))
    parts = F.col("_parts")
    levels = {name: part(parts, number) for number, name in enumerate(LEVELS) if name not in listing.columns}
    with_rest = with_parts.withColumns({"_rest": F.slice(parts, 6, 1 << 20), **levels})
    rest, data_type = F.col("_rest"), F.col("data_type")
    is_phone_file = (data_type == "phone") & (F.size(rest) >= 3)
    return with_rest.withColumns({
        "_in_tree": (parts.isNotNull() & (F.size(parts) >= 6) & (part(parts, 4) == "raw")
                     & ~is_hidden("path")),
        "device_id": F.when(is_phone_file, part(rest, 0)),
        "stream": F.when(is_phone_file, part(rest, 1)),
        "file_name": last_part(parts),
    })


def file_catalog(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every listed file of the tree with its path fields; hidden entries and
    files outside ``<study>/<subject>/<type>/raw/`` (such as study sheets) are dropped."""
    return catalog_fields(listing, root).where("_in_tree").select(*CATALOG_COLUMNS)


def select_values(rows: DataFrame, **chosen: Sequence[str] | None) -> DataFrame:
    """Rows whose named columns hold one of the chosen values; None leaves a column free."""
    for column, values in chosen.items():
        if values is not None:
            rows = rows.where(F.col(column).isin(*values))
    return rows


def select_cohort(catalog: DataFrame, studies: Sequence[str] | None = None,
                  subjects: Sequence[str] | None = None, data_types: Sequence[str] | None = None,
                  streams: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose study, subject, data type and stream are in their lists.

    An absent list keeps every value, nulls included; matching is exact.  On a
    table partitioned by these columns the filters prune partitions.
    """
    return select_values(catalog, study=studies, subject=subjects, data_type=data_types, stream=streams)


# ---------------------------------------------------------------------------
# Phone files counted by name
# ---------------------------------------------------------------------------

def stamped_fields(fields: DataFrame) -> DataFrame:
    """Add ``extension``, ``ts`` (the name stamp, UTC) and ``_stamped_ok``."""
    name = F.col("file_name")
    extension = F.substring(name, 20, 1 << 30)
    allowed = F.lit(False)
    for stream, extensions in STAMPED_EXTENSIONS.items():
        depth_ok = (F.size("_rest") == 3) if stream in FLAT_STREAMS else (F.size("_rest") >= 3)
        allowed = allowed | ((F.col("stream") == stream) & depth_ok & extension.isin(*extensions))
    ts = F.when(name.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}_\d{2}_\d{2}\."), name_stamp(F.substring(name, 1, 19)))
    return fields.withColumns({
        "extension": extension,
        "ts": ts,
        "_stamped_ok": F.col("_in_tree") & (F.col("data_type") == "phone") & allowed & ts.isNotNull(),
    })


def scan_stamped_files(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """One observation per name-stamped phone file, timed by its stamp (UTC).

    gps and devicemotion count ``.csv`` and ``.csv.lock`` files directly in the
    stream folder; audio recordings ``.wav``/``.mp4`` with or without ``.lock``,
    and survey answers ``.csv``, at any depth.  Content and size do not matter.
    """
    return (stamped_fields(catalog_fields(listing, root)).where("_stamped_ok")
            .select("path", "study", "subject", "device_id", "stream", "extension", "ts"))


# ---------------------------------------------------------------------------
# Session files of the behavioural task, eye-tracking and physiology sources
# ---------------------------------------------------------------------------

def session_file_fields(fields: DataFrame) -> DataFrame:
    """Add ``session_date, session_id, category, measure`` and ``_session_ok``.

    Names split on ``_``; token 1 is the ``yymmdd`` date.
    * mri_behav: 5 tokens ending ``.mat``; token 2 session, token 4 the task.
    * mri_eye (directly in ``eyeTracking/``): 3 tokens ending ``.mov`` give
      ``mov``/``movEYE``; 6 tokens ending ``.mov`` or ``.edf`` give
      ``edf``/``edf<token 4>``.
    * physio: name ending ``acq`` with 3 or more tokens; category ``acq``.
    """
    fields = fields.withColumn("_tok", F.split("file_name", "_"))
    name = F.col("file_name")
    tok = F.col("_tok")
    n = F.size(tok)
    t2 = part(tok, 2)
    dtype = F.col("data_type")
    rest = F.col("_rest")
    behav = (dtype == "mri_behav") & (n == 5) & name.endswith(".mat")
    in_eye_folder = (dtype == "mri_eye") & (F.size(rest) == 2) & (part(rest, 0) == "eyeTracking")
    eye_mov = in_eye_folder & (n == 3) & name.endswith(".mov")
    eye_edf = in_eye_folder & ~eye_mov & (n == 6) & (name.endswith(".mov") | name.endswith(".edf"))
    physio = (dtype == "physio") & name.endswith("acq") & (n >= 3)
    drop_last4 = F.expr("substring(get(_tok, 2), 1, length(get(_tok, 2)) - 4)")
    session_id = (F.when(behav, t2)
                  .when(eye_mov, drop_last4)
                  .when(eye_edf, t2)
                  .when(physio, F.when(t2.endswith("acq"), drop_last4).otherwise(t2)))
    category = (F.when(behav, F.regexp_replace(part(tok, 4), r"\.mat$", ""))
                .when(eye_mov, F.lit("mov")).when(eye_edf, F.lit("edf")).when(physio, F.lit("acq")))
    measure = (F.when(behav, F.lit("nSeries")).when(eye_mov, F.lit("movEYE"))
               .when(eye_edf, F.concat(F.lit("edf"), part(tok, 4))).when(physio, F.lit("nFiles")))
    session_date = yymmdd_date(part(tok, 1))
    return fields.withColumns({
        "session_date": session_date,
        "session_id": session_id,
        "category": category,
        "measure": measure,
        "_session_ok": F.col("_in_tree") & (behav | eye_mov | eye_edf | physio) & session_date.isNotNull(),
    })


def scan_session_files(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Accepted session files with their date, session id, category and measure."""
    return (session_file_fields(catalog_fields(listing, root)).where("_session_ok")
            .select("path", "study", "subject", "data_type", "session_date", "session_id",
                    "category", "measure"))


# ---------------------------------------------------------------------------
# Interview session folders
# ---------------------------------------------------------------------------

def interview_fields(fields: DataFrame,
                     archive_names: Sequence[str] = ()) -> DataFrame:
    """Add ``folder, rule, session_date, category`` and the flags
    ``_folder_ok`` (a dated session folder) and ``_interview_ok`` (a counted file).

    A folder is dated by the first rule whose pattern applies: token 0 is the
    subject (token 1 ``yymmdd``); the last token starts with ``MS`` (token 0
    ``yymmdd``); the name ends ``_clinical_session`` (token 1 month, day, year).
    Folders named in ``archive_names`` hold copies and are no sessions.
    """
    fields = fields.withColumns({"_folder": part(F.col("_rest"), 0),
                                 "_dots": F.split(F.col("file_name"), r"\.")})
    fields = fields.withColumn("_ftok", F.split(F.col("_folder"), "_"))
    rest = F.col("_rest")
    folder = F.col("_folder")
    tok = F.col("_ftok")
    n = F.size(tok)
    in_interview = (F.col("_in_tree") & (F.col("data_type") == "onsite_interview")
                    & (F.size(rest) >= 2) & (folder != F.col("subject")) & ~folder.isin(*archive_names))
    r_subject = (n >= 2) & (part(tok, 0) == F.col("subject"))
    r_ms = (n >= 2) & F.try_element_at(tok, F.lit(-1)).startswith("MS")
    r_clinical = (n >= 2) & folder.endswith("_clinical_session")
    rule = (F.when(r_subject, F.lit("subject")).when(r_ms, F.lit("ms"))
            .when(r_clinical, F.lit("clinical")))
    session_date = (F.when(r_subject, yymmdd_date(part(tok, 1)))
                    .when(r_ms, yymmdd_date(part(tok, 0)))
                    .when(r_clinical, month_day_year_date(part(tok, 1))))
    dots = F.col("_dots")
    folder_ok = in_interview & session_date.isNotNull()
    file_ok = (folder_ok & (F.size(rest) == 2) & (F.size(dots) >= 3)
               & (F.try_element_at(dots, F.lit(-1)) == "lock"))
    return fields.withColumns({
        "folder": folder,
        "rule": rule,
        "session_date": session_date,
        "category": F.lower(F.try_element_at(dots, F.lit(-2))),
        "_folder_ok": folder_ok,
        "_interview_ok": file_ok,
    })


def scan_session_folders(listing: DataFrame, root: str = DEFAULT_ROOT,
                         archive_names: Sequence[str] = ()) -> DataFrame:
    """One row per dated interview folder: ``study, subject, folder, rule, session_date``."""
    return (interview_fields(catalog_fields(listing, root), archive_names).where("_folder_ok")
            .select("study", "subject", "folder", "rule", "session_date").distinct())


def interview_files(listing: DataFrame, root: str = DEFAULT_ROOT,
                    archive_names: Sequence[str] = ()) -> DataFrame:
    """Counted interview files: ``path, study, subject, folder, category, session_date``."""
    return (interview_fields(catalog_fields(listing, root), archive_names).where("_interview_ok")
            .select("path", "study", "subject", "folder", "category", "session_date"))


# ---------------------------------------------------------------------------
# Files no report counts
# ---------------------------------------------------------------------------

def unmatched_files(listing: DataFrame, root: str = DEFAULT_ROOT,
                    archive_names: Sequence[str] = ()) -> DataFrame:
    """Listed files that no name-based report counts: ``path, data_type, hidden``.

    ``data_type`` is the fifth segment after the leading empty one, whatever
    the path is; ``hidden`` flags a segment starting with a dot.
    """
    fields = interview_fields(session_file_fields(stamped_fields(catalog_fields(listing, root))),
                              archive_names)
    counted = F.col("_stamped_ok") | F.col("_session_ok") | F.col("_interview_ok")
    return (fields.where(~F.coalesce(counted, F.lit(False)))
            .select("path", part(F.split("path", "/"), 5).alias("data_type"),
                    is_hidden("path").alias("hidden")))


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study's file manifest table."""
    return read_table(spark, tables_dir, "file_manifest")

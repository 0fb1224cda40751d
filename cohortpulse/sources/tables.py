"""Access to the raw input tables of a study, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortpulse.sources.imaging import HEADER_SCHEMA

PHONE_TABLES = ("phone_motion", "phone_calls", "phone_texts", "phone_radio", "phone_events")

_PHONE = "path string, timestamp bigint, utc_time string"

# Declared schema of every input table, so reads never infer one.
TABLE_SCHEMAS = {
    "consent_sheet": "study string, line_no bigint, subject_id string, consent string",
    "file_manifest": "path string, size_bytes bigint, modified_at timestamp",
    "phone_motion": f"{_PHONE}, accuracy string, x double, y double, z double",
    "phone_calls": f"{_PHONE}, hashed_phone_number string, call_type string, duration_in_seconds bigint",
    "phone_texts": f"{_PHONE}, hashed_phone_number string, sent_vs_received string, message_length string",
    "phone_radio": f"{_PHONE}, hashed_mac string, rssi int, frequency int",
    "phone_events": f"{_PHONE}, event string, question_id string, battery double, memory double",
    "wearable_lines": "path string, line_no int, line string",
    "watch_forms": "path string, body string",
    "study_files": "path string, content binary",
    "image_files": "path string, content binary",
    "phone_identifiers": f"{_PHONE}, hashed_mac string, hashed_phone_number string, device_os string, os_version string, "
                         "manufacturer string, model string, app_version string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` in its declared schema (inferred for other
    tables); column pruning and filters reach the scan."""
    schema = TABLE_SCHEMAS.get(name) or (HEADER_SCHEMA if name == "imaging_headers" else None)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

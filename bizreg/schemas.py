"""Fixed schemas of the registry's source, control and RAW records.

Schemas are never inferred: unknown source fields are dropped, missing ones
are empty, and every reader binds these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine text fields of one source record, in source order.
SOURCE_FIELDS = [
    "LG_ST_Code", "State", "LG_DT_Code", "District", "Pincode",
    "RegistrationDate", "EnterpriseName", "CommunicationAddress", "Activities",
]

# The same nine fields as RAW column names, in the same order.
RAW_TEXT_COLUMNS = [
    "lg_st_code", "state", "lg_dt_code", "district", "pincode",
    "registration_date", "enterprise_name", "communication_address", "activities",
]

# Lineage columns a load stamps on every RAW row.
RAW_LINEAGE_COLUMNS = [
    "_run_id", "_state", "_batch_id", "_source_file", "_source_offset", "_ingested_at",
]

RAW_COLUMNS = RAW_TEXT_COLUMNS + RAW_LINEAGE_COLUMNS

# Extra lineage columns of a compacted file, after the nine source fields.
COMPACTED_LINEAGE_FIELDS = ["__BATCH_ID", "__SOURCE_FILE", "__SOURCE_OFFSET"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [
        T.StructField("_run_id", T.StringType()),
        T.StructField("_state", T.StringType()),
        T.StructField("_batch_id", T.StringType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_source_offset", T.LongType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("persisted_at", T.TimestampType()),
])

NESTED_BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_uri", T.StringType()),
])

COMPACTION_MANIFEST_SCHEMA = T.StructType([
    T.StructField("record_type", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("batches", T.ArrayType(NESTED_BATCH_SCHEMA)),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("expected_rows", T.LongType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("load_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])

STATE_PROGRESS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("records_written", T.LongType()),
    T.StructField("last_completed_offset", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("failure_stage", T.StringType()),
    T.StructField("failure_detail", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("failed_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

API_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("request_offset", T.LongType()),
    T.StructField("request_limit", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.LongType()),
    T.StructField("transport_code", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A file listing with bytes, as the binaryFile source gives it (renamed).
LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Registry tables the jobs read, by name.
REGISTRY_TABLES = [
    "raw_registrations", "api_pages", "batch_manifest", "landed_files",
    "compaction_manifest", "load_ledger", "state_checkpoints",
]

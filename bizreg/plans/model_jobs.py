"""Model-layer jobs over a data folder holding ``raw_registrations``.

Each function takes ``(spark, data_dir)`` and returns the DataFrame of one
model step, built lazily from the whole RAW table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.operators import model
from bizreg.plans.settings import REPORT_LOADED_AT
from bizreg.schemas import RAW_TEXT_COLUMNS
from bizreg.sources.tables import registry_table, stored


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_table(spark, data_dir, "raw_registrations")


def report_model(spark: SparkSession, data_dir: str, loaded_at=REPORT_LOADED_AT) -> model.ModelTables:
    """All eight model tables of a full build over the whole of RAW."""
    return model.ModelTables(raw_table(spark, data_dir), loaded_at)


def stored_model(spark: SparkSession, data_dir: str) -> model.ModelTables:
    """As :func:`report_model`, with silver and activities stored, for jobs that read several gold tables."""
    return model.ModelTables(raw_table(spark, data_dir), REPORT_LOADED_AT, keep=stored)


def number_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = model.number_source_rows(raw_table(spark, data_dir))
    return numbered.select(*RAW_TEXT_COLUMNS, "_run_id", "_batch_id", "_source_offset", "_ingested_at",
                           "source_row_number")


def bronze_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_model(spark, data_dir).bronze_registrations


def valid_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model.valid_enterprises(report_model(spark, data_dir).bronze_registrations)
    return rows.select("batch_id", "source_offset", "source_row_number", "enterprise_name", "state_code",
                       "district_code", "registration_date", "ingested_at")


def rejected_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.rejected_enterprises(report_model(spark, data_dir).bronze_registrations)


def latest_enterprise(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = model.valid_enterprises(report_model(spark, data_dir).bronze_registrations)
    payload = ["communication_address", "pincode", "run_id", "batch_id", "source_offset", "ingested_at"]
    return model.latest_enterprise(valid.select(*model.BUSINESS_KEY, *payload, "source_row_number"), payload)


def silver_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_model(spark, data_dir).silver_enterprises


def flatten_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.flatten_activities(report_model(spark, data_dir).silver_enterprises)


def silver_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_model(spark, data_dir).silver_activities


def dim_enterprise(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_model(spark, data_dir).dim_enterprise


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_model(spark, data_dir).dim_geography


def dim_nic_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_model(spark, data_dir).dim_nic_code


def fct_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_model(spark, data_dir).fct_registrations


def bridge_enterprise_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_model(spark, data_dir).bridge_enterprise_activity


def typing_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    kept = ["lg_st_code", "lg_dt_code", "pincode", "registration_date", "activities"]
    renamed = raw.select("*", *[F.col(c).alias(f"raw_{c}") for c in kept])
    rows = model.bronze(renamed, REPORT_LOADED_AT, keep=tuple(f"raw_{c}" for c in kept))
    return model.typing_failures(rows)

"""The layered registry model: RAW -> bronze -> silver -> gold.

Every function is DataFrame -> DataFrame and lazy; the refresh jobs in
``bizreg.plans.refresh`` decide what is written and when.

Shuffles, in order: numbering (by run, batch and offset: bounded by the
page size), deduplication (by business key, with map-side partial
aggregation so a hot key is combined before it moves), activities (by
enterprise and code), the NIC dimension (by code, pre-aggregated) and the
geography dimension (distinct, pre-aggregated). The two gold joins are
equi-joins on small dimensions that adaptive execution broadcasts once
their runtime size is known to be under the threshold, and shuffles
otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions import (
    day_month_year_date, integer_code, md5_key, name_rejection, parsed_json,
    six_digit_pincode, trimmed_text, usable_name,
)
from bizreg.schemas import RAW_TEXT_COLUMNS

BUSINESS_KEY = ["enterprise_name", "state_code", "district_code", "registration_date"]
BRONZE_KEY = ["batch_id", "source_offset", "source_row_number"]

BRONZE_COLUMNS = [
    "state_code", "state_name", "district_code", "district_name", "pincode",
    "registration_date", "enterprise_name", "communication_address", "activities",
    "run_id", "batch_id", "source_file", "source_offset", "source_row_number",
    "ingested_at", "bronze_loaded_at",
]

SILVER_COLUMNS = [
    "enterprise_key", "country", "state_code", "state_name", "district_code",
    "district_name", "pincode", "msme", "registration_date", "enterprise_name",
    "communication_address", "activities", "run_id", "batch_id", "source_file",
    "source_offset", "ingested_at", "silver_loaded_at",
]

DIM_ENTERPRISE_COLUMNS = [
    "enterprise_key", "country", "msme", "enterprise_name", "communication_address",
    "registration_date", "state_code", "state_name", "district_code", "district_name",
    "pincode",
]

GEOGRAPHY_COLUMNS = ["country", "state_code", "state_name", "district_code", "district_name", "pincode"]

COUNTRY = "IND"


def _ts(value) -> Column:
    """A load time argument as a TIMESTAMP literal (datetimes are UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def number_source_rows(raw: DataFrame) -> DataFrame:
    """Add ``source_row_number``: rank within (run, batch, offset) by raw text.

    Rows are ordered by the nine source strings ascending, NULLs last, so
    the numbering is repeatable; exact repeats get consecutive numbers.
    """
    order = [F.col(c).asc_nulls_last() for c in RAW_TEXT_COLUMNS]
    window = Window.partitionBy("_run_id", "_batch_id", "_source_offset").orderBy(*order)
    return raw.withColumn("source_row_number", F.row_number().over(window).cast("int"))


def _codes_as_sent(activities: Column) -> Column:
    """Activity JSON with the numeric codes quoted whose text a parsed number would lose, such as 1e5 or 27.50."""
    return F.regexp_replace(activities, r'("NIC5DigitId"\s*:\s*)(-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=\s*[,}])',
                            '$1"$2"')


def bronze(raw: DataFrame, loaded_at, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every RAW row without dropping any.

    ``keep`` passes extra RAW columns through unchanged (for comparisons
    against the raw text).
    """
    numbered = number_source_rows(raw)
    return numbered.select(
        integer_code(F.col("lg_st_code")).alias("state_code"),
        trimmed_text(F.col("state")).alias("state_name"),
        integer_code(F.col("lg_dt_code")).alias("district_code"),
        trimmed_text(F.col("district")).alias("district_name"),
        six_digit_pincode(F.col("pincode")).alias("pincode"),
        day_month_year_date(F.col("registration_date")).alias("registration_date"),
        trimmed_text(F.col("enterprise_name")).alias("enterprise_name"),
        trimmed_text(F.col("communication_address")).alias("communication_address"),
        parsed_json(_codes_as_sent(F.col("activities"))).alias("activities"),
        F.col("_run_id").alias("run_id"),
        F.col("_batch_id").alias("batch_id"),
        F.col("_source_file").alias("source_file"),
        F.col("_source_offset").alias("source_offset"),
        F.col("source_row_number"),
        F.col("_ingested_at").alias("ingested_at"),
        _ts(loaded_at).alias("bronze_loaded_at"),
        *[F.col(c) for c in keep],
    )


def valid_enterprises(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows whose enterprise name is usable."""
    return bronze_rows.where(usable_name(F.col("enterprise_name")))


def rejected_enterprises(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows the silver layer drops, with the first reason that applies."""
    return (bronze_rows
            .select(*BRONZE_KEY, "enterprise_name",
                    name_rejection(F.col("enterprise_name")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_enterprise(valid_rows: DataFrame, payload: list[str] | None = None, within: list[str] | None = None) -> DataFrame:
    """Newest row per business key (name, state code, district code, date), and per ``within`` if given.

    Newest means latest ``ingested_at``, then larger ``source_offset``,
    ``batch_id`` and ``source_row_number``; the bronze key is unique, so the
    winner is well defined. Expressed as ``max_by`` over a grouping, which
    Spark aggregates partially before the shuffle: a key holding a large
    share of the rows is reduced to one row per input partition first.
    NULL key parts group together, as ``groupBy`` does.
    """
    keys = [*(within or []), *BUSINESS_KEY]
    if payload is None:
        payload = [c for c in valid_rows.columns if c not in keys]
    order = F.struct("ingested_at", "source_offset", "batch_id", "source_row_number")
    winner = F.max_by(F.struct(*payload), order).alias("w")
    return (valid_rows.groupBy(*keys).agg(winner)
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in payload]))


def enterprise_key() -> Column:
    return md5_key(F.col("enterprise_name"), F.col("state_code"), F.col("district_code"),
                   F.col("registration_date"))


def silver_enterprises(bronze_rows: DataFrame, loaded_at) -> DataFrame:
    """Deduplicated enterprises keyed by the hashed business key."""
    payload = ["state_name", "district_name", "pincode", "communication_address", "activities",
               "run_id", "batch_id", "source_file", "source_offset", "ingested_at"]
    latest = latest_enterprise(valid_enterprises(bronze_rows).select(*BUSINESS_KEY, *payload,
                                                                     "source_row_number"),
                               payload)
    return latest.select(
        enterprise_key().alias("enterprise_key"),
        F.lit(COUNTRY).alias("country"),
        "state_code", "state_name", "district_code", "district_name", "pincode",
        F.lit(1).cast("int").alias("msme"),
        "registration_date", "enterprise_name", "communication_address", "activities",
        "run_id", "batch_id", "source_file", "source_offset", "ingested_at",
        _ts(loaded_at).alias("silver_loaded_at"),
    )


def flatten_activities(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each enterprise's activity array.

    Non-array activities give no rows; elements without a code under the
    exact key ``NIC5DigitId`` (or that are not objects) are dropped. A
    numeric code becomes its JSON text.
    """
    elements = F.try_variant_get(F.col("activities"), "$", "array<variant>")
    exploded = silver.select("enterprise_key", *keep, F.posexplode(elements).alias("position", "element"))
    return (exploded
            .select("enterprise_key", *keep,
                    F.col("position").cast("int").alias("position"),
                    F.try_variant_get("element", "$.NIC5DigitId", "string").alias("nic_code"),
                    F.try_variant_get("element", "$.Description", "string").alias("nic_description"))
            .where(F.col("nic_code").isNotNull()))


def silver_activities(flattened: DataFrame, loaded_at) -> DataFrame:
    """One activity per (enterprise, code) with the smallest description."""
    return (flattened.groupBy("enterprise_key", "nic_code")
            .agg(F.min("nic_description").alias("nic_description"))
            .select(md5_key(F.col("enterprise_key"), F.col("nic_code")).alias("activity_key"),
                    "enterprise_key", "nic_code", "nic_description",
                    _ts(loaded_at).alias("silver_loaded_at")))


def dim_enterprise(silver: DataFrame) -> DataFrame:
    """Eleven descriptive columns per enterprise, no lineage or activities."""
    return silver.select(*DIM_ENTERPRISE_COLUMNS)


def dim_geography(silver: DataFrame) -> DataFrame:
    """Distinct geography rows with ``geo_key`` over the code triple only.

    Two spellings of one (state code, district code, pincode) give two rows
    sharing a key; that is kept and reported by the quality checks.
    """
    return (silver.select(*GEOGRAPHY_COLUMNS).distinct()
            .select(md5_key(F.col("state_code"), F.col("district_code"), F.col("pincode")).alias("geo_key"),
                    *GEOGRAPHY_COLUMNS))


def dim_nic_code(activities: DataFrame) -> DataFrame:
    """Per code, the description of its newest activity rows.

    Ties on ``silver_loaded_at`` go to the smallest non-NULL description.
    Two aggregations, both combined map-side: first per (code, load time),
    which collapses a hot code early, then per code.
    """
    per_load = (activities.groupBy("nic_code", "silver_loaded_at")
                .agg(F.min("nic_description").alias("nic_description")))
    per_code = per_load.groupBy("nic_code").agg(
        F.max_by(F.struct("nic_description"), F.col("silver_loaded_at")).alias("w"))
    return per_code.select(md5_key(F.col("nic_code")).alias("nic_key"), "nic_code",
                           F.col("w.nic_description").alias("nic_description"))


def fct_registrations(silver: DataFrame, geography: DataFrame) -> DataFrame:
    """Each enterprise with every geography row equal on the code triple.

    Plain equality: a NULL part never matches and gives ``geo_key`` NULL; a
    triple with two spellings gives two rows. The geography side is small
    and is broadcast when its measured size allows.
    """
    geo = geography.select(F.col("geo_key"), F.col("state_code").alias("_g_state"),
                           F.col("district_code").alias("_g_district"), F.col("pincode").alias("_g_pin"))
    cond = ((F.col("state_code") == F.col("_g_state")) & (F.col("district_code") == F.col("_g_district"))
            & (F.col("pincode") == F.col("_g_pin")))
    joined = silver.select("enterprise_key", "country", "msme", "registration_date", "run_id", "batch_id",
                           "ingested_at", "state_code", "district_code", "pincode").join(geo, cond, "left")
    return joined.select(F.col("enterprise_key").alias("registration_key"), "enterprise_key", "geo_key",
                         "country", "msme", "registration_date", "run_id", "batch_id", "ingested_at")


def bridge_enterprise_activity(activities: DataFrame, nic: DataFrame) -> DataFrame:
    """Activities with the NIC dimension key; the description is the activity's own."""
    keys = nic.select("nic_code", "nic_key")
    return (activities.select("enterprise_key", "nic_code", "nic_description")
            .join(keys, "nic_code", "left")
            .select("enterprise_key", "nic_key", "nic_code", "nic_description"))


def typing_failures(bronze_rows_with_raw: DataFrame) -> DataFrame:
    """Per typed column: RAW values present, and how many became NULL.

    Expects bronze built with ``keep`` holding the five RAW source columns
    (prefixed ``raw_``).
    """
    pairs = [("state_code", "raw_lg_st_code"), ("district_code", "raw_lg_dt_code"),
             ("pincode", "raw_pincode"), ("registration_date", "raw_registration_date"),
             ("activities", "raw_activities")]
    aggs = []
    for typed, raw_col in pairs:
        aggs.append(F.count(F.col(raw_col)).alias(f"{typed}__present"))
        aggs.append(F.count_if(F.col(raw_col).isNotNull() & F.col(typed).isNull()).alias(f"{typed}__failed"))
    wide = bronze_rows_with_raw.agg(*aggs)
    stack = ", ".join(f"'{t}', `{t}__present`, `{t}__failed`" for t, _ in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (column_name, raw_present, failed)")


class ModelTables:
    """The eight model tables of one build, as lazy DataFrames.

    ``keep`` may store silver and activities, which all gold tables are built from.
    """

    NAMES = ["bronze_registrations", "silver_enterprises", "silver_activities", "dim_enterprise",
             "dim_geography", "dim_nic_code", "fct_registrations", "bridge_enterprise_activity"]

    def __init__(self, raw: DataFrame, loaded_at, keep: Callable[[DataFrame, str], DataFrame] = lambda table, name: table):
        self.bronze_registrations = bronze(raw, loaded_at)
        self.silver_enterprises = keep(silver_enterprises(self.bronze_registrations, loaded_at), "silver")
        self.silver_activities = keep(silver_activities(flatten_activities(self.silver_enterprises), loaded_at), "activities")
        self.dim_enterprise = dim_enterprise(self.silver_enterprises)
        self.dim_geography = dim_geography(self.silver_enterprises)
        self.dim_nic_code = dim_nic_code(self.silver_activities)
        self.fct_registrations = fct_registrations(self.silver_enterprises, self.dim_geography)
        self.bridge_enterprise_activity = bridge_enterprise_activity(self.silver_activities, self.dim_nic_code)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in self.NAMES}

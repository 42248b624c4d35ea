"""One place per geography key: names conformed over spelling variants, and what builds on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions import md5_key
from bizreg.operators.model import COUNTRY


def _group(geo_key: Column, *codes: str) -> Column:
    """What enterprises are compared by: the codes, or the geography key where one of them is NULL."""
    return F.coalesce(F.concat(F.lit("codes"), *[p for c in codes for p in (F.lit(" "), F.col(c).cast("string"))]),
                      F.concat(F.lit("key "), geo_key))


def _commonest(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Per group the name that most rows carry, the smallest in a tie. Counted before the shuffle, so large groups are small there."""
    counts = rows.where(f"{name} <> ''").groupBy(group, name).agg(F.count("*").alias("n"))
    return counts.groupBy(group).agg(F.min(F.struct((-F.col("n")).alias("n"), name))[name].alias(f"conformed_{name}"))


def conformed_geography(silver: DataFrame) -> DataFrame:
    """Each enterprise with its ``geo_key`` and the commonest state and district name under its codes.

    Case variants compete as different names; a group without any name gets NULL.
    """
    geo_key = md5_key(F.col("state_code"), F.col("district_code"), F.col("pincode"))
    rows = silver.select("enterprise_key", geo_key.alias("geo_key"), "state_code", "district_code", "pincode", "state_name", "district_name",
                         _group(geo_key, "state_code").alias("state_group"),
                         _group(geo_key, "state_code", "district_code").alias("district_group"))
    return (rows.join(_commonest(rows, "state_group", "state_name"), "state_group", "left")
            .join(_commonest(rows, "district_group", "district_name"), "district_group", "left")
            .select("enterprise_key", "geo_key", "state_code", "district_code", "pincode", F.col("conformed_state_name").alias("state_name"),
                    F.col("conformed_district_name").alias("district_name")))


def geography_dimension(placed: DataFrame) -> DataFrame:
    """One row per geography key of :func:`conformed_geography`."""
    columns = ["state_code", "state_name", "district_code", "district_name", "pincode"]
    return placed.groupBy("geo_key").agg(F.min(F.struct(*columns)).alias("place")).select(
        "geo_key", F.lit(COUNTRY).alias("country"), "place.*")


def industry_clusters(bridge: DataFrame, placed: DataFrame) -> DataFrame:
    """How much commoner an industry is in a district than in the whole registry; above 1 it is concentrated there."""
    district = ["state_name", "district_name"]
    named = placed.where("state_name is not null and district_name is not null").select("enterprise_key", *district)
    counts = bridge.join(named, "enterprise_key").groupBy(*district, "nic_code").agg(F.count("*").alias("value"))
    by_district = counts.groupBy(*district).agg(F.sum("value").alias("in_district"))
    by_code = counts.groupBy("nic_code").agg(F.sum("value").alias("with_code"))
    every = counts.agg(F.sum("value").alias("every"))
    quotient = (F.col("value") / F.col("in_district")) / (F.col("with_code") / F.col("every"))
    return (counts.join(by_district, district).join(by_code, "nic_code").crossJoin(every)  # one row
            .select(*district, "nic_code", "value", quotient.alias("quotient")))

"""Incremental refresh against a full rebuild, and merge properties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bizreg.operators import incremental, model
from bizreg.plans import quality_jobs, settings
from bizreg.plans.model_jobs import raw_table
from bizreg.plans.refresh import refresh_full
from bizreg.session import new_work_dir
from bizreg.warehouse import Warehouse

BUSINESS = ["enterprise_key", "enterprise_name", "state_code", "district_code", "registration_date",
            "communication_address", "pincode", "run_id", "batch_id", "source_offset", "ingested_at"]


def test_incremental_silver_equals_full(spark, sf_small):
    inc = quality_jobs.incremental_warehouse(spark, sf_small)
    full = Warehouse(spark, new_work_dir(spark, "warehouse-test"))
    refresh_full(spark, raw_table(spark, sf_small), full, settings.REPORT_LOADED_AT)
    a = inc.read("silver_enterprises").select(*BUSINESS)
    b = full.read("silver_enterprises").select(*BUSINESS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stale = incremental.stale_rows(inc.read("silver_activities"), full.read("silver_activities"), "activity_key")
    extra = inc.read("silver_activities").count() - full.read("silver_activities").count()
    assert stale.count() == extra >= 0


def test_upsert_replaces_inserts_and_is_repeatable(spark):
    target = spark.createDataFrame([("k1", "old"), ("k2", "keep")], "k string, v string")
    changes = spark.createDataFrame([("k1", "new"), ("k3", "added")], "k string, v string")
    once = incremental.upsert(target, changes, ["k"])
    assert sorted(map(tuple, once.collect())) == [("k1", "new"), ("k2", "keep"), ("k3", "added")]
    assert sorted(map(tuple, incremental.upsert(once, changes, ["k"]).collect())) == sorted(map(tuple, once.collect()))


def test_newer_than_takes_all_for_empty_target(spark):
    src = spark.createDataFrame([(1,), (2,)], "t int")
    assert incremental.newer_than(src, src.where(F.lit(False)), "t").count() == 2
    assert [r["t"] for r in incremental.newer_than(src, src.where("t = 1"), "t").collect()] == [2]


def test_sync_columns(spark):
    target = spark.createDataFrame([(1, "x", True)], "a bigint, b string, gone boolean")
    changes = spark.createDataFrame([(1, "y", 2.5)], "a int, b string, c double")
    synced = incremental.sync_columns(target, changes)
    assert synced.schema == changes.schema
    assert synced.first()["c"] is None


def test_numbering_is_repeatable_for_duplicates(spark):
    rows = [("1", "GOA", "2", "N", "403001", "01/01/2026", "Alpha", "", "[]", "R", "GOA", "B", "f", 0,
             dt.datetime(2026, 1, 1))] * 2
    raw = spark.createDataFrame(rows, "lg_st_code string, state string, lg_dt_code string, district string, "
                                      "pincode string, registration_date string, enterprise_name string, "
                                      "communication_address string, activities string, _run_id string, _state string, "
                                      "_batch_id string, _source_file string, _source_offset bigint, "
                                      "_ingested_at timestamp")
    numbers = sorted(r["source_row_number"] for r in model.number_source_rows(raw).collect())
    assert numbers == [1, 2]
    silver = model.silver_enterprises(model.bronze(raw, settings.REPORT_LOADED_AT), settings.REPORT_LOADED_AT)
    assert silver.count() == 1
    assert silver.first()["enterprise_key"] == "6085b814cad98071df8ccc1682ddfc27"

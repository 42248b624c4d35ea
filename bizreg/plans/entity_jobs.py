"""Jobs over whole enterprises: their entities, history, stored totals and search structures.

Each function takes ``(spark, data_dir)``, builds what it needs from the stored
tables, writes its own table to a fresh warehouse and returns it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.operators import analytics, conformed, delisting, entities, history, loading, manifest, model, pages, run_sketches, totals
from bizreg.operators import name_index as names
from bizreg.operators import page_directory as directory
from bizreg.plans import extract, settings
from bizreg.plans.model_jobs import raw_table, report_model, stored_model
from bizreg.plans.quality_jobs import first_build_rows
from bizreg.plans.refresh import refresh_full, refresh_incremental_step
from bizreg.session import new_work_dir
from bizreg.sources.tables import registry_table, stored
from bizreg.warehouse import Warehouse

SEARCH_TERMS = ["traders", "ra", "50%", "ka_i", "shri%foods", "A\\", "m/s."]


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


def new_run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RAW rows that landing and loading the recorded attempts gives."""
    return extract.raw_rows(registry_table(spark, data_dir, "api_pages"), settings.SCHEDULED_INGESTED_AT)


def raw_with_new_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW together with the rows that landing and loading the recorded attempts adds to it."""
    raw = raw_table(spark, data_dir)
    return raw.unionByName(new_run_rows(spark, data_dir).select(*raw.columns))


def unique_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity of every registration, from the gold enterprise dimension."""
    wh = _warehouse(spark)
    dim = stored(report_model(spark, data_dir).dim_enterprise, "dim-enterprise")
    wh.write("unique_enterprises", entities.unique_enterprises(dim))
    return wh.read("unique_enterprises")


def enterprise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enterprise's successive addresses, pincodes and industry codes over all runs."""
    wh = _warehouse(spark)
    bronze = model.bronze(raw_with_new_run(spark, data_dir), settings.SCHEDULED_LOADED_AT)
    wh.write("enterprise_history", history.versions(history.snapshots(bronze)))
    return wh.read("enterprise_history")


def run_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct enterprises of every set of runs, estimated from one stored sketch per run."""
    wh = _warehouse(spark)
    raw = raw_with_new_run(spark, data_dir)
    valid = model.valid_enterprises(model.bronze(raw, settings.SCHEDULED_LOADED_AT))
    wh.write("run_sketches", run_sketches.run_sketches(valid.select("run_id", model.enterprise_key().alias("enterprise_key"))))
    runs = [r["_run_id"] for r in raw.select("_run_id").distinct().collect()]
    return run_sketches.run_set_counts(wh.read("run_sketches"), runs)


def page_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every result page of each state begins; the largest state's last page is opened through it."""
    wh = _warehouse(spark)
    pages = directory.write_directory(wh, report_model(spark, data_dir).dim_enterprise)
    last = pages.orderBy(F.col("page").desc(), "state_name").first()
    if last is not None and directory.open_page(wh, last["state_name"], last["page"]).count() != last["row_count"]:
        raise RuntimeError(f"page {last['page']} of {last['state_name']} does not hold the rows its directory entry states")
    return pages


def name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the enterprises of a first build, add those of the next refresh, and search."""
    wh, raw = _warehouse(spark), raw_table(spark, data_dir)
    refresh_full(spark, first_build_rows(raw), wh, settings.INCREMENTAL_FIRST_LOADED_AT)
    names.update_index(wh, wh.read("dim_enterprise"))
    refresh_incremental_step(spark, raw, wh, settings.REPORT_LOADED_AT)
    names.update_index(wh, wh.read("dim_enterprise"))
    return names.search_names(wh, SEARCH_TERMS)


def _refresh_totals(wh: Warehouse, before: dict[str, DataFrame | None]) -> DataFrame:
    """Bring the stored totals up to date after a refresh, from the tables before and after it."""
    changed = [totals.changes(before[name], wh.read(name), key)
               for name, key in (("silver_enterprises", "enterprise_key"), ("silver_activities", "activity_key"))]
    wh.write("dashboard_totals", totals.updated_totals(wh.read_or_none("dashboard_totals"), *changed))
    return wh.read("dashboard_totals")


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored totals after a full build and two incremental refreshes."""
    wh, raw = _warehouse(spark), raw_table(spark, data_dir)
    refreshes = [
        lambda: refresh_full(spark, first_build_rows(raw), wh, settings.INCREMENTAL_FIRST_LOADED_AT),
        lambda: refresh_incremental_step(spark, raw, wh, settings.REPORT_LOADED_AT),
        lambda: refresh_incremental_step(spark, raw.unionByName(stored(new_run_rows(spark, data_dir), "new-run")), wh,
                                         settings.SCHEDULED_LOADED_AT)]
    results = []
    for number, refresh in enumerate(refreshes, 1):
        before = {name: wh.read_or_none(name) for name in ("silver_enterprises", "silver_activities")}
        refresh()
        results.append(_refresh_totals(wh, before).select(F.lit(number).alias("refresh"), "panel", "label", "value"))
    return reduce(DataFrame.unionByName, results)


def registrations_by_district_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per state, district name and month over the trailing window."""
    return analytics.registrations_by_month(report_model(spark, data_dir).dim_enterprise, settings.REPORT_AS_OF,
                                            settings.TREND_MONTHS_BACK, ("state_name", "district_name"))


def conformed_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enterprise's conformed place; also writes the geography dimension and a fact table that refer to it."""
    wh = _warehouse(spark)
    silver = stored(report_model(spark, data_dir).silver_enterprises, "silver")
    placed = stored(conformed.conformed_geography(silver), "places")
    wh.write("conformed_geography", conformed.geography_dimension(placed))
    facts = silver.select("enterprise_key", "country", "msme", "registration_date", "run_id", "batch_id", "ingested_at")
    wh.write("conformed_registrations", facts.join(placed.select("enterprise_key", "geo_key"), "enterprise_key"))
    return placed.select("enterprise_key", "geo_key", "state_name", "district_name")


def industry_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which districts each industry is concentrated."""
    gold = stored_model(spark, data_dir)
    return conformed.industry_clusters(gold.bridge_enterprise_activity, conformed.conformed_geography(gold.silver_enterprises))


def enterprise_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch, load and merged records behind every enterprise."""
    wh, raw, ledger = _warehouse(spark), raw_table(spark, data_dir), registry_table(spark, data_dir, "load_ledger")
    bronze = stored(model.bronze(raw, settings.REPORT_LOADED_AT), "bronze")
    resolved = stored(manifest.resolve_all(registry_table(spark, data_dir, "batch_manifest")), "resolved-manifest")
    plan = loading.plan_load(resolved, ledger, loading.reconcile_raw_batches(resolved, raw))
    wh.write("enterprise_lineage", loading.enterprise_lineage(model.silver_enterprises(bronze, settings.REPORT_LOADED_AT),
                                                              model.valid_enterprises(bronze), resolved, ledger, plan))
    return wh.read("enterprise_lineage")


def delisted_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enterprises that the newest run no longer lists; also writes the current ones, silver without those delisted."""
    wh, attempts = _warehouse(spark), registry_table(spark, data_dir, "api_pages")
    raw = stored(raw_with_new_run(spark, data_dir), "raw")
    newest = raw.agg(F.max("_run_id")).first()[0] or ""
    complete = delisting.complete_states(raw, pages.page_fetch_outcomes(pages.check_pages(attempts, keep_body=True)), newest)
    bronze = stored(model.bronze(raw, settings.SCHEDULED_LOADED_AT, keep=("_state",)), "bronze")
    records = model.valid_enterprises(bronze).select(model.enterprise_key().alias("enterprise_key"), "run_id", F.col("_state").alias("state"))
    wh.write("delisted_enterprises", delisting.delisted_enterprises(records, complete, newest))
    delisted = wh.read("delisted_enterprises")
    silver = model.silver_enterprises(bronze, settings.SCHEDULED_LOADED_AT)
    wh.write("current_enterprises", silver.join(delisted.where("status = 'DELISTED'"), "enterprise_key", "left_anti"))
    return delisted

"""Search and dashboard jobs over a data folder holding ``raw_registrations``.

Each function takes ``(spark, data_dir)``, builds the gold tables of a full
refresh over the whole of RAW (lazily, with the standing report clock) and
answers one endpoint's question. Parameters that depend on the data, such
as "the most common industry code", are derived with Spark, not collected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.operators import analytics, search
from bizreg.operators.search import SearchFilters
from bizreg.plans import settings
from bizreg.plans.model_jobs import raw_table, report_model, stored_model
from bizreg.plans.refresh import REFRESH_LOG, refresh_full as run_refresh_full
from bizreg.session import new_work_dir
from bizreg.sources.writers import write_export
from bizreg.warehouse import Warehouse

def _gold(spark: SparkSession, data_dir: str):
    return report_model(spark, data_dir)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.registrations_by_month(_gold(spark, data_dir).dim_enterprise, settings.REPORT_AS_OF,
                                            settings.TREND_MONTHS_BACK)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_states(_gold(spark, data_dir).dim_enterprise, settings.TOP_LIMIT)


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold(spark, data_dir)
    return analytics.top_industries(g.bridge_enterprise_activity, g.dim_nic_code, settings.TOP_LIMIT)


def list_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.list_states(_gold(spark, data_dir).dim_geography)


def _largest_state(dim: DataFrame) -> DataFrame:
    """One-row frame holding the state name with the most enterprises."""
    return analytics.top_states(dim, 1).select(F.col("label").alias("_state"))


def list_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts of the state holding the most enterprises."""
    g = _gold(spark, data_dir)
    geo = g.dim_geography.join(_largest_state(g.dim_enterprise), F.col("state_name") == F.col("_state"), "left_semi")
    return analytics.list_districts(geo, F.col("state_name"))


def list_nic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.list_nic_codes(_gold(spark, data_dir).dim_nic_code)


def summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = stored_model(spark, data_dir)
    return analytics.summary_counts(g.dim_enterprise, g.dim_geography, g.dim_nic_code)


def summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold(spark, data_dir)
    return analytics.summary_approx(g.dim_enterprise, g.dim_geography, g.dim_nic_code)


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir)


def registration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.registration_forecast(_monthly(spark, data_dir), settings.FORECAST_MONTHS)


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.month_over_month(_monthly(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_trend(_monthly(spark, data_dir), settings.FORECAST_MONTHS)


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.registrations_by_year(_gold(spark, data_dir).dim_enterprise)


def registrations_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.registrations_by_state_year(_gold(spark, data_dir).dim_enterprise)


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.district_counts(_gold(spark, data_dir).dim_enterprise)


def industry_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gold(spark, data_dir)
    return analytics.industry_by_state(g.bridge_enterprise_activity, g.dim_enterprise)


def state_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.state_forecasts(_gold(spark, data_dir).dim_enterprise, settings.REPORT_AS_OF,
                                     settings.TREND_MONTHS_BACK, settings.FORECAST_MONTHS)


def standard_searches(gold) -> dict[str, tuple[SearchFilters, int]]:
    """The standing searches of the reports with the page they ask for: two names, the largest state, the commonest code."""
    state = _largest_state(gold.dim_enterprise).first()
    code = _most_common_code(gold.bridge_enterprise_activity).first()
    return {"name": (SearchFilters(name="traders"), 1), "wildcard": (SearchFilters(name="50%"), 7),
            "state": (SearchFilters(state=state["_state"] if state else ""), 2),
            "code": (SearchFilters(nic_code=code["_code"] if code else ""), 1)}


def _each_search(spark: SparkSession, data_dir: str, answer: Callable[..., DataFrame]) -> DataFrame:
    """``answer(dim, bridge, filters, page)`` of every standing search, named in ``search``."""
    gold = stored_model(spark, data_dir)
    answers = [answer(gold.dim_enterprise, gold.bridge_enterprise_activity, filters, page).select(F.lit(name).alias("search"), "*")
               for name, (filters, page) in standard_searches(gold).items()]
    return reduce(DataFrame.unionByName, answers)


def search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_search(spark, data_dir, lambda dim, bridge, filters, page: search.search_filter(dim, bridge, filters))


def search_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_search(spark, data_dir, search.search_count)


def search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_search(spark, data_dir, search.search_page)


def _most_common_code(bridge: DataFrame) -> DataFrame:
    counts = bridge.groupBy("nic_code").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("nic_code")).limit(1).select(F.col("nic_code").alias("_code"))


def enterprises_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enterprises declaring the most frequent industry code."""
    g = _gold(spark, data_dir)
    holders = (g.bridge_enterprise_activity.join(_most_common_code(g.bridge_enterprise_activity),
                                                 F.col("nic_code") == F.col("_code"), "left_semi")
               .select("enterprise_key"))
    return g.dim_enterprise.join(holders, "enterprise_key", "left_semi").select("enterprise_key", "enterprise_name")


def enterprise_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail of every enterprise, looked up with a table of all keys plus unknown ones."""
    g = stored_model(spark, data_dir)
    unknown = spark.createDataFrame([("0" * 32,), ("f" * 32,)], "enterprise_key string")
    keys = g.dim_enterprise.select("enterprise_key").unionByName(unknown)
    return search.enterprise_detail(g.dim_enterprise, g.bridge_enterprise_activity, keys)


def export_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every standing search as one headed CSV file of its own; return the written rows."""
    def export(dim: DataFrame, bridge: DataFrame, filters: SearchFilters, page: int) -> DataFrame:
        return write_export(spark, search.export_rows(dim, bridge, filters, settings.EXPORT_LIMIT), new_work_dir(spark, "export"))

    return _each_search(spark, data_dir, export)


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return run_refresh_full(spark, raw_table(spark, data_dir), wh, settings.REPORT_LOADED_AT)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    run_refresh_full(spark, raw_table(spark, data_dir), wh, settings.REPORT_LOADED_AT)
    return analytics.freshness(wh.read(REFRESH_LOG))

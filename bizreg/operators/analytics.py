"""Dashboard figures over the gold tables.

Counts are exact aggregations that Spark combines map-side before any
shuffle. Trend windows (lag, position in a series, last two months) run
only after aggregation, over tens of rows per series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizreg.functions import (
    month_period, months_before, next_refresh_date, pct_change_1dp, refresh_display, round_half_even_int,
)


def _check_range(name: str, value: int, low: int, high: int) -> None:
    if not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}")


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def top_states(dim: DataFrame, limit: int = 10) -> DataFrame:
    """Enterprises per non-NULL state name, largest first, ties by name."""
    _check_range("limit", limit, 1, 20)
    return (dim.where(F.col("state_name").isNotNull()).groupBy("state_name").count()
            .select(F.col("state_name").alias("label"), F.col("count").alias("value"))
            .orderBy(F.col("value").desc(), F.col("label").asc()).limit(limit))


def top_industries(bridge: DataFrame, nic: DataFrame, limit: int = 10) -> DataFrame:
    """Activities per code present in the NIC dimension, labelled by it.

    The bridge is counted per code first, so the join to the dimension
    handles one row per code rather than one per activity.
    """
    _check_range("limit", limit, 1, 20)
    per_code = bridge.groupBy("nic_code").agg(F.count(F.lit(1)).alias("value"))
    desc = F.col("nic_description")
    label = F.when(desc.isNull() | (desc == ""), F.col("nic_code")).otherwise(
        F.concat(F.col("nic_code"), F.lit(" — "), desc))
    return (per_code.join(nic.select("nic_code", "nic_description"), "nic_code", "inner")
            .select(label.alias("label"), "value")
            .orderBy(F.col("value").desc(), F.col("label").asc()).limit(limit))


def list_states(geography: DataFrame) -> DataFrame:
    return (geography.where(F.col("state_name").isNotNull()).select("state_name").distinct()
            .orderBy("state_name"))


def list_districts(geography: DataFrame, state) -> DataFrame:
    """Distinct district names of one state (``state`` a name or a Column)."""
    if isinstance(state, str) and len(state) > 100:
        raise ValueError("state must have at most 100 characters")
    target = state if isinstance(state, Column) else F.lit(state)
    return (geography.where((F.col("state_name") == target) & F.col("district_name").isNotNull())
            .select("district_name").distinct().orderBy("district_name"))


def list_nic_codes(nic: DataFrame) -> DataFrame:
    return nic.select("nic_code", "nic_description").orderBy("nic_code")


def summary_counts(dim: DataFrame, geography: DataFrame, nic: DataFrame) -> DataFrame:
    """Headline counts; district names are counted once across states."""
    enterprises = dim.agg(F.count(F.lit(1)).alias("total_enterprises"))
    geo = geography.agg(F.count_distinct("state_name").alias("total_states"),
                        F.count_distinct("district_name").alias("total_districts"))
    industries = nic.agg(F.count(F.lit(1)).alias("total_industries"))
    return (enterprises.crossJoin(geo).crossJoin(industries)
            .select("total_enterprises", "total_states", "total_districts", "total_industries"))


def summary_approx(dim: DataFrame, geography: DataFrame, nic: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Headline counts with HyperLogLog++ sketches for the distinct counts.

    Row counts are exact (they need no distinct). The two distinct name
    counts use ``approx_count_distinct`` with relative standard deviation
    ``rsd``; at 0.5% an error beyond 2% is a four-sigma event.
    """
    enterprises = dim.agg(F.count(F.lit(1)).alias("total_enterprises"))
    geo = geography.agg(F.approx_count_distinct("state_name", rsd).cast("bigint").alias("total_states"),
                        F.approx_count_distinct("district_name", rsd).cast("bigint").alias("total_districts"))
    industries = nic.agg(F.count(F.lit(1)).alias("total_industries"))
    return (enterprises.crossJoin(geo).crossJoin(industries)
            .select("total_enterprises", "total_states", "total_districts", "total_industries"))


def registrations_by_month(dim: DataFrame, as_of, months_back: int = 24,
                           group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Registrations per 'yyyy-MM' from ``as_of`` minus ``months_back`` months on.

    The cut is by day (the first month is partial); there is no upper bound
    and months without registrations are absent.
    """
    _check_range("months_back", months_back, 6, 60)
    cut = months_before(_date(as_of), months_back)
    return (dim.where(F.col("registration_date") >= cut)
            .groupBy(*group_cols, month_period(F.col("registration_date")).alias("period"))
            .agg(F.count(F.lit(1)).alias("value")))


def registration_forecast(monthly: DataFrame, periods: int = 3, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares line over the months present, extended ``periods`` months.

    x is the position 0..n-1 among the present months (gaps ignored); the
    forecast for the i-th calendar month after the last is
    max(0, a + b (n - 1 + i)), rounded half to even. One month repeats its
    count; an empty series gives no rows.
    """
    _check_range("periods", periods, 0, 12)
    if periods == 0:
        return monthly.select(*group_cols, "period", "value").where(F.lit(False))
    group = [F.col(c) for c in group_cols]
    ordered = Window.partitionBy(*group).orderBy("period")
    whole = Window.partitionBy(*group)
    points = (monthly
              .withColumn("x", (F.row_number().over(ordered) - 1).cast("double"))
              .withColumn("y", F.col("value").cast("double"))
              .withColumn("mx", F.avg("x").over(whole))
              .withColumn("my", F.avg("y").over(whole)))
    fit = points.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("x") - F.col("mx")) * (F.col("y") - F.col("my"))).alias("sxy"),
        F.sum((F.col("x") - F.col("mx")) * (F.col("x") - F.col("mx"))).alias("sxx"),
        F.first("mx").alias("mx"), F.first("my").alias("my"),
        F.max("period").alias("last_period"))
    b = F.coalesce(F.try_divide(F.col("sxy"), F.when(F.col("sxx") != 0, F.col("sxx"))), F.lit(0.0))
    fit = fit.withColumn("b", b).withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
    steps = fit.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    last_month = F.to_date(F.concat(F.col("last_period"), F.lit("-01")))
    estimate = F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("i"))
    return steps.select(*group_cols,
                        month_period(F.add_months(last_month, F.col("i"))).alias("period"),
                        round_half_even_int(F.greatest(F.lit(0.0), estimate)).alias("value"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Percent change between the last two months present (one row)."""
    ranked = monthly.withColumn("rn", F.row_number().over(Window.orderBy(F.col("period").desc())))
    agg = ranked.where(F.col("rn") <= 2).agg(
        F.max(F.when(F.col("rn") == 1, F.col("period"))).alias("p1"),
        F.max(F.when(F.col("rn") == 2, F.col("period"))).alias("p2"),
        F.max(F.when(F.col("rn") == 1, F.col("value"))).alias("v1"),
        F.max(F.when(F.col("rn") == 2, F.col("value"))).alias("v2"))
    two = F.col("p2").isNotNull()
    return agg.select(F.when(two, F.col("p1")).alias("last_period"),
                      F.when(two, F.col("p2")).alias("prev_period"),
                      F.when(two, pct_change_1dp(F.col("v1"), F.col("v2"))).alias("mom_change_pct"))


def monthly_trend(monthly: DataFrame, forecast_months: int = 3) -> DataFrame:
    """History, forecast and the month-over-month change in one result."""
    history = monthly.select(F.lit("history").alias("kind"), "period", "value")
    forecast = registration_forecast(monthly, forecast_months).select(
        F.lit("forecast").alias("kind"), "period", "value")
    mom = month_over_month(monthly).select("mom_change_pct")
    return history.unionByName(forecast).crossJoin(mom).select("kind", "period", "value", "mom_change_pct")


def registrations_by_year(dim: DataFrame) -> DataFrame:
    """Registrations per year with the change against the previous year present."""
    yearly = (dim.where(F.col("registration_date").isNotNull())
              .groupBy(F.year("registration_date").alias("year")).agg(F.count(F.lit(1)).alias("value")))
    prev = F.lag("value").over(Window.orderBy("year"))
    return yearly.select("year", "value", pct_change_1dp(F.col("value"), prev).alias("yoy_change_pct"))


def registrations_by_state_year(dim: DataFrame) -> DataFrame:
    """Registrations per state and year with each state's change against its previous year."""
    yearly = (dim.where(F.col("registration_date").isNotNull() & F.col("state_name").isNotNull())
              .groupBy("state_name", F.year("registration_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("value")))
    prev = F.lag("value").over(Window.partitionBy("state_name").orderBy("year"))
    return yearly.select("state_name", "year", "value", pct_change_1dp(F.col("value"), prev).alias("yoy_change_pct"))


def district_counts(dim: DataFrame) -> DataFrame:
    """Enterprises, distinct district codes and pincodes per (state, district) name."""
    return (dim.groupBy("state_name", "district_name")
            .agg(F.count(F.lit(1)).alias("enterprises"),
                 F.count_distinct("district_code").alias("district_codes"),
                 F.count_distinct("pincode").alias("pincodes")))


def industry_by_state(bridge: DataFrame, dim: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most declared codes within each state, ties by code."""
    states = dim.where(F.col("state_name").isNotNull()).select("enterprise_key", "state_name")
    counts = (bridge.select("enterprise_key", "nic_code").join(states, "enterprise_key")
              .groupBy("state_name", "nic_code").agg(F.count(F.lit(1)).alias("value")))
    rank = F.row_number().over(Window.partitionBy("state_name").orderBy(F.col("value").desc(), F.col("nic_code")))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("state_name", "rank", "nic_code", "value"))


def state_forecasts(dim: DataFrame, as_of, months_back: int = 24, periods: int = 3) -> DataFrame:
    """The monthly forecast rule applied to each state's own series."""
    monthly = registrations_by_month(dim.where(F.col("state_name").isNotNull()), as_of, months_back,
                                     group_cols=("state_name",))
    return registration_forecast(monthly, periods, group_cols=("state_name",))


def freshness(refresh_log: DataFrame | None) -> DataFrame:
    """Last refresh date and the next 1st or 15th after it, as 'dd-MMM-yyyy'.

    ``refresh_log`` has a ``refreshed_at`` timestamp per completed build.
    """
    if refresh_log is None:
        raise ValueError("a refresh log is required; pass an empty one when nothing has run")
    last = refresh_log.agg(F.max("refreshed_at").alias("t")).select(F.to_date("t").alias("d"))
    return last.select(refresh_display(F.col("d")).alias("last_updated"),
                       refresh_display(next_refresh_date(F.col("d"))).alias("next_update"))

"""Enterprise search over the gold tables.

A search is an AND of optional filters on ``dim_enterprise``: a
case-insensitive name pattern, exact state and district names, and an
industry code (a semi join to the bridge, so an enterprise never repeats).
A ``%name%`` pattern cannot use file statistics, so it is a scan of the
name column; the state and district equalities are pushed to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.functions import contains_pattern

PAGE_SIZES = (10, 20, 50, 100)


@dataclass(frozen=True)
class SearchFilters:
    """Filters of one search; at least one must be given."""

    name: str | None = None
    state: str | None = None
    district: str | None = None
    nic_code: str | None = None

    def validate(self) -> "SearchFilters":
        if not any(v is not None for v in (self.name, self.state, self.district, self.nic_code)):
            raise ValueError("a search needs at least one filter")
        if self.name is not None and not 2 <= len(self.name) <= 200:
            raise ValueError("name must have 2 to 200 characters")
        if self.state is not None and len(self.state) > 100:
            raise ValueError("state must have at most 100 characters")
        if self.district is not None and len(self.district) > 100:
            raise ValueError("district must have at most 100 characters")
        if self.nic_code is not None and len(self.nic_code) > 10:
            raise ValueError("nic_code must have at most 10 characters")
        return self


def _validate_page(page: int, page_size: int) -> None:
    if page_size not in PAGE_SIZES:
        raise ValueError(f"page_size must be one of {PAGE_SIZES}")
    if page < 1:
        raise ValueError("page must be at least 1")


def enterprises_with_activity(dim: DataFrame, bridge: DataFrame, nic_code: str) -> DataFrame:
    """Enterprises with at least one activity row of ``nic_code`` (exact)."""
    return _with_code(dim, bridge, F.lit(nic_code)).select("enterprise_key", "enterprise_name")


def _with_code(dim: DataFrame, bridge: DataFrame, code) -> DataFrame:
    holders = bridge.where(F.col("nic_code") == code).select("enterprise_key")
    return dim.join(holders, "enterprise_key", "left_semi")


def search_matches(dim: DataFrame, bridge: DataFrame, filters: SearchFilters) -> DataFrame:
    """All ``dim_enterprise`` columns of the matching enterprises."""
    filters.validate()
    out = dim
    if filters.state is not None:
        out = out.where(F.col("state_name") == filters.state)
    if filters.district is not None:
        out = out.where(F.col("district_name") == filters.district)
    if filters.name is not None:
        out = out.where(contains_pattern(F.col("enterprise_name"), filters.name))
    if filters.nic_code is not None:
        out = _with_code(out, bridge, F.lit(filters.nic_code))
    return out


def search_filter(dim: DataFrame, bridge: DataFrame, filters: SearchFilters) -> DataFrame:
    return search_matches(dim, bridge, filters).select("enterprise_key", "enterprise_name", "state_name",
                                                       "district_name")


def search_count(dim: DataFrame, bridge: DataFrame, filters: SearchFilters, page: int = 1,
                 page_size: int = 20) -> DataFrame:
    """One row: total, total_pages, clamped page, page_size and navigation flags."""
    _validate_page(page, page_size)
    total = search_matches(dim, bridge, filters).agg(F.count(F.lit(1)).alias("total"))
    pages = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("total") / F.lit(page_size)).cast("bigint"))
    return (total.withColumn("total_pages", pages)
            .withColumn("page", F.least(F.lit(page).cast("bigint"), F.col("total_pages")))
            .select("total", "total_pages", "page", F.lit(page_size).cast("int").alias("page_size"),
                    (F.col("page") < F.col("total_pages")).alias("has_next"),
                    (F.col("page") > 1).alias("has_prev")))


def search_page(dim: DataFrame, bridge: DataFrame, filters: SearchFilters, page: int = 1,
                page_size: int = 20) -> DataFrame:
    """One page of matches ordered by name, then key, after clamping the page.

    The clamped page comes from the one-row count; the page itself is a
    top-k (``TakeOrderedAndProject``) whose cost grows with the offset.
    """
    clamped = search_count(dim, bridge, filters, page, page_size).first()["page"]
    return (search_matches(dim, bridge, filters)
            .select("enterprise_key", "enterprise_name", "communication_address", "state_name",
                    "district_name", "pincode", "registration_date")
            .orderBy(F.col("enterprise_name").asc_nulls_last(), F.col("enterprise_key").asc_nulls_last())
            .offset((clamped - 1) * page_size).limit(page_size))


def export_rows(dim: DataFrame, bridge: DataFrame, filters: SearchFilters, limit: int | None = 50_000) -> DataFrame:
    """Matches in export column order, by name then key; ``limit=None`` exports all."""
    rows = (search_matches(dim, bridge, filters)
            .select("enterprise_name", "state_name", "district_name", "pincode", "communication_address",
                    "country", "msme", "registration_date", "enterprise_key")
            .orderBy(F.col("enterprise_name").asc_nulls_last(), F.col("enterprise_key").asc_nulls_last()))
    if limit is not None:
        rows = rows.limit(limit)
    return rows.drop("enterprise_key")


def enterprise_detail(dim: DataFrame, bridge: DataFrame, keys: DataFrame) -> DataFrame:
    """Attributes and code-sorted activities of every requested key.

    ``keys`` has an ``enterprise_key`` column; unknown keys give no row.
    Activities are gathered per enterprise (a bounded list) and sorted.
    """
    wanted = dim.join(keys.select("enterprise_key").distinct(), "enterprise_key", "left_semi")
    acts = (bridge.join(keys.select("enterprise_key").distinct(), "enterprise_key", "left_semi")
            .groupBy("enterprise_key")
            .agg(F.array_sort(F.collect_list(F.struct("nic_code", "nic_description"))).alias("activities")))
    empty = F.array().cast("array<struct<nic_code:string,nic_description:string>>")
    return (wanted.join(acts, "enterprise_key", "left")
            .select("enterprise_key", "enterprise_name", "communication_address", "state_name", "district_name",
                    "pincode", "country", "msme", "registration_date",
                    F.coalesce(F.col("activities"), empty).alias("activities")))

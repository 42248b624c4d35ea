"""Properties that must hold whatever the data: paging laws, partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from bizreg.operators import model, search
from bizreg.operators.search import SearchFilters
from bizreg.plans import settings
from bizreg.plans.model_jobs import raw_table, report_model


def test_pages_partition_the_matches(spark, sf_small):
    g = report_model(spark, sf_small)
    dim = g.dim_enterprise.cache()
    filters = SearchFilters(name="an")
    total = search.search_count(dim, g.bridge_enterprise_activity, filters, 1, 50).first()
    seen = []
    for page in range(1, total["total_pages"] + 1):
        seen += [r["enterprise_key"] for r in
                 search.search_page(dim, g.bridge_enterprise_activity, filters, page, 50).collect()]
    expected = [r["enterprise_key"] for r in search.search_filter(dim, g.bridge_enterprise_activity, filters).collect()]
    assert len(seen) == len(set(seen)) == total["total"]
    assert set(seen) == set(expected)
    clamped = search.search_count(dim, g.bridge_enterprise_activity, filters, total["total_pages"] + 5, 50).first()
    assert clamped["page"] == total["total_pages"] and not clamped["has_next"]
    dim.unpersist()


def test_silver_ignores_input_partitioning(spark, sf_small):
    raw = raw_table(spark, sf_small)
    cols = ["enterprise_key", "communication_address", "batch_id", "source_offset", "ingested_at"]
    a = model.silver_enterprises(model.bronze(raw, settings.REPORT_LOADED_AT), settings.REPORT_LOADED_AT).select(*cols)
    shuffled = raw.repartition(13, F.rand(7))
    b = model.silver_enterprises(model.bronze(shuffled, settings.REPORT_LOADED_AT), settings.REPORT_LOADED_AT).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_match_search_counts_one_empty_page(spark, sf_small):
    g = report_model(spark, sf_small)
    # A made-up name that matches nothing.
    row = search.search_count(g.dim_enterprise, g.bridge_enterprise_activity, SearchFilters(name="zzqqxxnone"), 7, 20).first()
    assert (row["total"], row["total_pages"], row["page"], row["has_next"], row["has_prev"]) == (0, 1, 1, False, False)

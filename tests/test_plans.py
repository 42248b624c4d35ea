"""Physical plan checks: pushdown, pruning, no Python in the model path."""

from __future__ import annotations

from bizreg.operators import search
from bizreg.operators.search import SearchFilters
from bizreg.plans import ingest_jobs, model_jobs, quality_jobs, serve_jobs
from bizreg.plans.model_jobs import report_model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_has_no_python_udf(spark, sf_small):
    for job in (model_jobs.silver_enterprises, model_jobs.bridge_enterprise_activity, model_jobs.fct_registrations,
                serve_jobs.top_states, serve_jobs.registration_forecast):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(serve_jobs.registrations_by_year(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "communication_address" not in scan and "activities" not in scan


def test_state_filter_reaches_the_scan(spark, sf_small, tmp_path):
    g = report_model(spark, sf_small)
    path = str(tmp_path / "dim")
    g.dim_enterprise.write.parquet(path)
    dim = spark.read.parquet(path)
    found = search.search_matches(dim, g.bridge_enterprise_activity, SearchFilters(state="SHRIVAN"))
    plan = _plan(found)
    assert "PushedFilters: [IsNotNull(state_name), EqualTo(state_name,SHRIVAN)]" in plan


def test_high_water_mark_filter_is_pushed(spark, sf_small):
    plan = _plan(quality_jobs.newer_than(spark, sf_small))
    assert "GreaterThan(_ingested_at," in plan


def test_audit_scans_only_the_range_of_the_runs_keys(spark, sf_tiny):
    for job, column in ((ingest_jobs.validate_artifacts, "path"), (ingest_jobs.reconcile_raw_batches, "_batch_id")):
        scans = [line for line in _plan(job(spark, sf_tiny)).splitlines() if "FileScan parquet" in line]
        filters = [line.split("DataFilters: ")[1].split("Format:")[0] for line in scans]
        assert any(f"{column}#" in f and ">= Subquery" in f.replace("ReusedSubquery", "Subquery") for f in filters), filters

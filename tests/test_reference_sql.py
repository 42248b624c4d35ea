"""Spark queries against their DuckDB reference statements, on whole tables."""

from __future__ import annotations

import pytest

from bizreg.operators.reference_sql import available, statement
from bizreg.plans import entity_jobs, ingest_jobs, model_jobs, quality_jobs, serve_jobs
from tests.compare import assert_same

MODULES = [model_jobs, serve_jobs, quality_jobs, ingest_jobs, entity_jobs]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


JSON_COLUMNS = {"bronze_registrations": ("activities",), "silver_enterprises": ("activities",)}


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, sf_small, name):
    assert_same(_job(name)(spark, sf_small), statement(name), sf_small, json_cols=JSON_COLUMNS.get(name, ()))

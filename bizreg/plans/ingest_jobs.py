"""Ingestion-audit jobs over a data folder holding the control tables.

Functions take ``(spark, data_dir)``; a run id left out defaults to the
newest run of the batch manifest (run ids begin with their UTC start
time, so they sort in time order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.operators import compaction, loading, manifest, pages
from bizreg.plans import settings
from bizreg.session import new_work_dir
from bizreg.sources import landing
from bizreg.sources.tables import registry_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return registry_table(spark, data_dir, name)


def latest_run(spark: SparkSession, data_dir: str, table: str = "batch_manifest") -> str:
    """The newest run id in ``table`` (a one-row lookup)."""
    return _t(spark, data_dir, table).agg(F.max("run_id").alias("r")).first()["r"]


def runs_in_order(spark: SparkSession, data_dir: str, table: str = "state_checkpoints") -> list[str]:
    return [r["run_id"] for r in _t(spark, data_dir, table).select("run_id").distinct().orderBy("run_id").collect()]


def _resolved(spark, data_dir, run_id):
    return manifest.resolve_manifest(_t(spark, data_dir, "batch_manifest"), run_id)


def resolve_manifest(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return _resolved(spark, data_dir, run_id or latest_run(spark, data_dir))


def validate_artifacts(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    return manifest.validate_artifacts(_resolved(spark, data_dir, run_id), _t(spark, data_dir, "landed_files"),
                                       settings.LANDING_BUCKET)


def orphan_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.orphan_artifacts(_t(spark, data_dir, "landed_files"), _t(spark, data_dir, "batch_manifest"))


def pending_pages(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    return manifest.pending_pages(_t(spark, data_dir, "state_checkpoints"), _t(spark, data_dir, "batch_manifest"),
                                  _t(spark, data_dir, "landed_files"), run_id, settings.PAGE_SIZE,
                                  settings.LANDING_BUCKET)


def reconcile_states(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    return manifest.reconcile_states(_t(spark, data_dir, "state_checkpoints"), _resolved(spark, data_dir, run_id),
                                     run_id)


def reconcile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.reconcile_run(_t(spark, data_dir, "state_checkpoints"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run summaries, also written as one JSON document per run."""
    summary = manifest.run_summary(_t(spark, data_dir, "state_checkpoints"))
    folder = new_work_dir(spark, "run-summary")
    summary.repartition("run_id").write.partitionBy("run_id").json(folder)
    return summary


def run_over_run_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = runs_in_order(spark, data_dir)
    before, latest = ["", "", *runs][-2:]  # without an earlier run its counts are NULL
    return manifest.run_over_run_growth(_t(spark, data_dir, "state_checkpoints"), before, latest)


def plan_compaction(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    return compaction.plan_compaction(_resolved(spark, data_dir, run_id), settings.COMPACT_MAX_ROWS)


def compaction_is_current(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    return compaction.compaction_is_current(_t(spark, data_dir, "compaction_manifest"),
                                            _resolved(spark, data_dir, run_id),
                                            _t(spark, data_dir, "landed_files"), run_id)


def validate_compacted_manifest(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir, "compaction_manifest")
    return compaction.validate_compacted_manifest(_t(spark, data_dir, "compaction_manifest"), run_id)


def reconcile_raw_batches(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    return loading.reconcile_raw_batches(_resolved(spark, data_dir, run_id), _t(spark, data_dir, "raw_registrations"))


def plan_load(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    resolved = _resolved(spark, data_dir, run_id)
    rec = loading.reconcile_raw_batches(resolved, _t(spark, data_dir, "raw_registrations"))
    return loading.plan_load(resolved, _t(spark, data_dir, "load_ledger"), rec)


def upsert_ledger(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The ledger after recording the run's LOAD and ADOPT batches as LOADED."""
    run_id = run_id or latest_run(spark, data_dir)
    resolved = _resolved(spark, data_dir, run_id)
    ledger = _t(spark, data_dir, "load_ledger")
    rec = loading.reconcile_raw_batches(resolved, _t(spark, data_dir, "raw_registrations"))
    plan = loading.plan_load(resolved, ledger, rec)
    changes = loading.loaded_ledger_rows(resolved, plan, settings.LOAD_INGESTED_AT)
    folder = new_work_dir(spark, "ledger")
    loading.upsert_ledger(ledger, changes).write.parquet(folder)
    return spark.read.parquet(folder)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_audit(manifest.resolve_all(_t(spark, data_dir, "batch_manifest")),
                              _t(spark, data_dir, "load_ledger"), _t(spark, data_dir, "raw_registrations"))


def raw_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.raw_duplicates(_t(spark, data_dir, "raw_registrations"))


def check_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.check_pages(_t(spark, data_dir, "api_pages"))


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_fetch_outcomes(pages.check_pages(_t(spark, data_dir, "api_pages"), keep_body=True))


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = pages.decode_pages(pages.check_pages(_t(spark, data_dir, "api_pages"), keep_body=True))
    return decoded.drop("run_id", "requested_at")


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.build_manifest(_t(spark, data_dir, "landed_files"))


def read_manifest(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    return landing.read_manifest(_t(spark, data_dir, "batch_manifest"), _t(spark, data_dir, "compaction_manifest"),
                                 run_id)


def read_batches(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir)
    return landing.read_batches(_resolved(spark, data_dir, run_id), _t(spark, data_dir, "landed_files"),
                                settings.LOAD_INGESTED_AT)


def read_compacted(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, data_dir, "compaction_manifest")
    stored = _t(spark, data_dir, "compaction_manifest").where(F.col("run_id") == run_id)
    ids = compaction.nested_batches(stored).select("batch_id")
    return landing.read_compacted(stored, _t(spark, data_dir, "landed_files"), ids, settings.LOAD_INGESTED_AT)

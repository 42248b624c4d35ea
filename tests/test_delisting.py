"""Which enterprises count as delisted. All enterprises built here are made up."""

from __future__ import annotations

from bizreg.operators import model, pages
from bizreg.operators.delisting import complete_states, delisted_enterprises
from bizreg.plans import entity_jobs, settings
from bizreg.sources.tables import registry_table


def test_only_a_finished_state_delists(spark):
    raw = spark.createDataFrame([("R2", "GOA")] * 3 + [("R2", "KERALA")] * 2 + [("R1", "KERALA")] * 9 + [("R2", None)],
                                "_run_id string, _state string")
    outcomes = spark.createDataFrame(
        [("R2", "GOA", 0, 2), ("R2", "GOA", 2, 99), ("R2", "KERALA", 0, 3), ("R1", "KERALA", 0, 1), ("R2", "DELHI", 0, None),
         ("R2", "SIKKIM", 0, 0)], "run_id string, state string, request_offset long, total long")
    complete = complete_states(raw, outcomes, "R2")
    assert sorted(r["state"] for r in complete.collect()) == ["GOA", "SIKKIM"]

    records = spark.createDataFrame(
        [("gone", "R0", "GOA"), ("gone", "R1", "SIKKIM"), ("kept", "R1", "GOA"), ("kept", "R2", "GOA"), ("moved", "R1", "GOA"),
         ("moved", "R0", "KERALA"), ("unplaced", "R1", None), ("gone", "R0", "GOA")], "enterprise_key string, run_id string, state string")
    found = sorted(tuple(r) for r in delisted_enterprises(records, complete, "R2").collect())
    assert found == [("gone", "R1", "DELISTED"), ("moved", "R1", "UNKNOWN"), ("unplaced", "R1", "UNKNOWN")]
    assert delisted_enterprises(records.limit(0), complete, "R2").isEmpty()


def test_delisted_enterprises_equal_a_plain_version(spark, sf_small):
    raw = entity_jobs.raw_with_new_run(spark, sf_small)
    bronze = model.bronze(raw, settings.SCHEDULED_LOADED_AT, keep=("_state",))
    seen = {}
    for r in model.valid_enterprises(bronze).select(model.enterprise_key().alias("k"), "run_id", "_state").collect():
        seen.setdefault(r["k"], []).append((r["run_id"], r["_state"]))
    rows = [(r["_run_id"], r["_state"]) for r in raw.select("_run_id", "_state").collect()]
    newest = max(run for run, _ in rows)
    attempts = registry_table(spark, sf_small, "api_pages")
    totals = {r["state"]: r["total"] for r in pages.page_fetch_outcomes(pages.check_pages(attempts, keep_body=True)).collect()
              if r["run_id"] == newest and r["request_offset"] == 0 and r["total"] is not None}
    whole = {state for state, total in totals.items() if rows.count((newest, state)) >= total}
    expected = {(key, max(run for run, _ in places), "DELISTED" if {s for _, s in places} <= whole else "UNKNOWN")
                for key, places in seen.items() if max(run for run, _ in places) < newest}
    found = [tuple(r) for r in entity_jobs.delisted_enterprises(spark, sf_small).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert {status for *_, status in found} == {"DELISTED", "UNKNOWN"}

"""Entities, history, totals, sketches and search structures against plain versions. All enterprises built here are made up."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bizreg.operators import entities, history, manifest, model, name_index, page_directory, totals
from bizreg.operators.search import SearchFilters, search_matches
from bizreg.plans import entity_jobs, ingest_jobs, model_jobs, refresh, settings
from bizreg.warehouse import Warehouse


def _plain_entities(rows):
    """Union-find over every pair of rows that share a name and a pincode or an address."""
    def clean(text):
        return "".join(c for c in (text or "").lower() if unicodedata.category(c)[0] in "LMN")

    parent = {r["enterprise_key"]: r["enterprise_key"] for r in rows}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    groups = {}
    for r in rows:
        for place in (r["pincode"] and "p" + r["pincode"], clean(r["communication_address"])):
            if place:
                groups.setdefault((clean(r["enterprise_name"]), place), []).append(r["enterprise_key"])
    for keys in groups.values():
        for a, b in itertools.pairwise(keys):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    sizes = Counter(find(k) for k in parent)
    return {k: (find(k), sizes[find(k)]) for k in parent}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_entities_equal_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    dim = model_jobs.dim_enterprise(spark, data_dir).collect()
    got = {r["enterprise_key"]: (r["entity_id"], r["entity_size"]) for r in entity_jobs.unique_enterprises(spark, data_dir).collect()}
    assert got == _plain_entities(dim)


def test_long_chains_and_common_names(spark):
    chain = [(f"k{i:03}", "Mill", str(100_000 + i // 2), f"Road {(i + 1) // 2}") for i in range(60)]
    common = [(f"n{i:04}", "Sri, Traders", None if i % 2 else str(i), f"No. {i}") for i in range(1500)]
    crowd = [(f"z{i:04}", " CROWD-ed ", "500001", None) for i in range(1500)]
    rows = [*chain, *common, *crowd, ("a", None, "1", "x"), ("b", None, "1", "x"), ("c", "Mill", None, " .")]
    dim = spark.createDataFrame(rows, "enterprise_key string, enterprise_name string, pincode string, communication_address string")
    got = {r["enterprise_key"]: (r["entity_id"], r["entity_size"]) for r in entities.unique_enterprises(dim).collect()}
    assert {got[k[0]] for k in chain} == {("k000", 60)} and {got[k[0]] for k in crowd} == {("z0000", 1500)}
    assert all(got[k] == (k, 1) for k in ("a", "b", "c", *[c[0] for c in common]))


def test_history_does_not_depend_on_load_order(spark):
    columns = "lg_st_code state lg_dt_code district pincode registration_date enterprise_name communication_address activities".split()
    values = {"R1": ("old road", "1"), "R2": ("old road", "1"), "R3": ("new road", "2"), "R5": ("old road", "1")}  # R4 lacks it

    def raw(runs):
        rows = []
        for load, run in enumerate(runs):
            road, code = values[run]
            for address in ("earlier in the page", road):
                row = ("7", "GOA", "70", "NORTH", None, "5/6/2026", "Mill", address,
                       f'[{{"NIC5DigitId": "{code}"}}, {{"NIC5DigitId": 1e5}}, {{"NIC5DigitId": "{code}"}}, 3, {{}}]')
                rows.append((*row, run, "GOA", f"{run}_GOA_{len(rows) % 2}", "f", len(rows) % 2, f"2026-11-{load + 1:02} 00:00:00"))
        schema = ", ".join(f"{c} string" for c in [*columns, "_run_id", "_state", "_batch_id", "_source_file"])
        return spark.createDataFrame(rows, f"{schema}, _source_offset long, _at string").withColumn("_ingested_at", F.to_timestamp("_at"))

    def found(runs):
        bronze = model.bronze(raw(runs), settings.REPORT_LOADED_AT)
        return sorted(tuple(r)[1:] for r in history.versions(history.snapshots(bronze)).collect())

    want = [(1, "R1", "R2", False, "old road", None, ["1", "1e5"]), (2, "R3", "R3", False, "new road", None, ["1e5", "2"]),
            (3, "R5", "R5", True, "old road", None, ["1", "1e5"])]
    assert found(["R1", "R2", "R3", "R5"]) == found(["R5", "R3", "R2", "R1"]) == want


def test_history_matches_a_plain_version(spark, sf_tiny):
    bronze = model.bronze(entity_jobs.raw_with_new_run(spark, sf_tiny), settings.SCHEDULED_LOADED_AT)
    states = history.snapshots(bronze).collect()
    want = []
    for key, rows in itertools.groupby(sorted(states, key=lambda r: (r["enterprise_key"], r["run_id"])), key=lambda r: r["enterprise_key"]):
        series = [(v, [r["run_id"] for r in g]) for v, g in itertools.groupby(
            rows, key=lambda r: (r["communication_address"], r["pincode"], r["nic_codes"]))]
        want += [(key, n, runs[0], runs[-1], n == len(series), *v) for n, (v, runs) in enumerate(series, 1)]
    got = [tuple(r) for r in entity_jobs.enterprise_history(spark, sf_tiny).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(r[1] > 1 for r in got)


def test_totals_equal_a_recount_after_each_refresh(spark, sf_tiny, monkeypatch):
    recounts, update = [], entity_jobs._refresh_totals

    def checked(wh, before):
        out = update(wh, before)
        fresh = totals.enterprise_totals(wh.read("dim_enterprise")).unionByName(totals.activity_totals(wh.read("bridge_enterprise_activity")))
        recounts.append(sorted(map(tuple, fresh.collect())))
        now = {name: wh.read(name) for name in before}
        assert sorted(map(tuple, update(wh, now).collect())) == sorted(map(tuple, out.collect()))  # nothing new changes nothing
        return out

    monkeypatch.setattr(entity_jobs, "_refresh_totals", checked)
    rows = entity_jobs.dashboard_totals(spark, sf_tiny).collect()
    assert [sorted(tuple(r)[1:] for r in rows if r["refresh"] == n) for n in (1, 2, 3)] == recounts


def test_run_sets_are_counted_within_two_percent(spark, sf_small):
    valid = model.valid_enterprises(model.bronze(entity_jobs.raw_with_new_run(spark, sf_small), settings.SCHEDULED_LOADED_AT))
    held = {}
    for r in valid.select("run_id", model.enterprise_key().alias("k")).distinct().collect():
        held.setdefault(r["run_id"], set()).add(r["k"])
    got = {r["runs"]: r["enterprises"] for r in entity_jobs.run_set_counts(spark, sf_small).collect()}
    assert len(got) == 7
    for runs, n in got.items():
        exact = len(set().union(*[held[r] for r in runs.split(",")]))
        assert abs(n - exact) <= 0.02 * exact


def test_indexed_searches_equal_the_name_filter(spark, tmp_path):
    names = ["Sri TRADERS", "traders", "Ra", "a ra", "KA%I_x", "kali", "M/S. Über\\Co", "İzmir Kebab", "50% off", "ΟΔΟΣ", "x\ny ka-i", "aaaa", "Q"]
    dim = spark.createDataFrame([(f"k{i}", n) for i, n in enumerate(names)] + [("null", None), ("empty", "")],
                                "enterprise_key string, enterprise_name string")
    wh = Warehouse(spark, str(tmp_path))
    name_index.update_index(wh, dim.where("enterprise_key < 'k5'"))
    name_index.update_index(wh, dim)
    name_index.update_index(wh, dim)
    assert wh.read(name_index.INDEX).where("enterprise_key = 'k0'").count() == len("Sri TRADERS")
    terms = ["traders", "TRADERS", "ra", "50%", "ka_i", "s%a", "\\c", "m/s.", "_%", "aaa", "q ", "über", "οδοσ", "none such", "x_y", "zm%ke"]
    got = {(r["term"], r["enterprise_key"]) for r in name_index.search_names(wh, terms).collect()}
    want = {(t, r["enterprise_key"]) for t in terms
            for r in search_matches(dim.where("enterprise_name <> ''"), dim, SearchFilters(name=t)).collect()}
    assert got == want
    plan = name_index.search_names(wh, ["traders"])._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(gram,", plan)


def test_indexing_moves_each_name_once(spark, tmp_path, monkeypatch):
    dim = spark.createDataFrame([("k1", "Sri TRADERS"), ("k2", "Mill")], "enterprise_key string, enterprise_name string")
    plans, append = [], Warehouse.append
    monkeypatch.setattr(Warehouse, "append", lambda wh, name, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or append(wh, name, df))
    name_index.update_index(Warehouse(spark, str(tmp_path)), dim)
    assert "Exchange" in plans[0] and "Exchange" not in plans[0].partition("Generate explode")[0]


def test_totals_do_not_copy_the_registry(spark, sf_tiny, monkeypatch):
    copied, stored = [], entity_jobs.stored
    monkeypatch.setattr(entity_jobs, "stored", lambda df, label: copied.append(stored(df, label)) or copied[-1])
    entity_jobs.dashboard_totals(spark, sf_tiny)
    (new,) = copied
    assert {r["_run_id"] for r in new.select("_run_id").distinct().collect()} == {ingest_jobs.registry_table(
        spark, sf_tiny, "api_pages").first()["run_id"]}


def test_pages_hold_every_enterprise_once_in_order(spark, tmp_path):
    rows = [(s, f"name {i * 7 % 50:02}", f"{s}{i:03}") for s, n in (("A", 95), ("B", 40), ("C", 1)) for i in range(n)] + [(None, "x", "y")]
    dim = spark.createDataFrame(rows, "state_name string, enterprise_name string, enterprise_key string")
    wh = Warehouse(spark, str(tmp_path))
    pages = {(r["state_name"], r["page"]): r for r in page_directory.write_directory(wh, dim.repartition(7)).collect()}
    assert set(pages) == {*[("A", p) for p in range(1, 6)], ("B", 1), ("B", 2), ("C", 1)}
    for state in "ABC":
        want = sorted(r for r in rows if r[0] == state)
        for k in range(0, len(want), 20):
            page = [tuple(r) for r in page_directory.open_page(wh, state, k // 20 + 1).collect()]
            entry = pages[state, k // 20 + 1]
            assert page == want[k: k + 20] and (entry["first_name"], entry["first_key"], entry["row_count"]) == (*want[k][1:], len(page))
    assert page_directory.open_page(wh, "A", 6).count() == page_directory.open_page(wh, "none", 1).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_lineage_keeps_every_enterprise(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = entity_jobs.enterprise_lineage(spark, data_dir).collect()
    assert {r["enterprise_key"] for r in rows} == {r[0] for r in model_jobs.dim_enterprise(spark, data_dir).select("enterprise_key").collect()}
    assert len(rows) == len({r["enterprise_key"] for r in rows})
    valid = model_jobs.valid_enterprises(spark, data_dir)
    assert sum(r["merged_rows"] for r in rows) == valid.count()
    plans = {r["batch_id"]: r["action"] for run in ingest_jobs.runs_in_order(spark, data_dir, "batch_manifest")
             for r in ingest_jobs.plan_load(spark, data_dir, run).collect()}
    assert all(r["action"] == plans.get(r["batch_id"]) for r in rows)


def test_audit_findings(spark):
    listed = spark.createDataFrame([(b, f"s3://x/{b}", c, n) for b, c, n in (
        ("ok", "1", 5), ("gone", "1", 5), ("changed", "2", 5), ("unsigned", None, 5), ("short", "1", 6), ("moved", "1", 5))],
        "batch_id string, batch_file string, checksum string, record_count long")
    files = [("ok", "s3://x/ok"), ("ok", "s3://y/ok"), ("changed", "s3://x/changed"), ("unsigned", "s3://x/unsigned"), ("short", "s3://x/short"),
             ("moved", "s3://y/moved"), ("new", "s3://x/new"), ("new", "s3://y/new")]
    found = spark.createDataFrame([(b, "R", f, "1", 5) for b, f in files] + [("other", "R0", "s3://x/other", "1", 5)],
                                  "batch_id string, run_id string, batch_file string, checksum string, record_count long")
    got = {r["batch_id"]: tuple(r)[2:] for r in manifest.audit_landing(listed, found, "R").collect()}
    assert got == {"ok": (5, 5, 1, "OK"), "gone": (5, None, 0, "MISSING"), "changed": (5, 5, 0, "CHANGED"), "unsigned": (5, 5, 0, "CHANGED"),
                   "short": (6, 5, 0, "ROW_COUNT"), "moved": (5, None, 1, "MISSING"), "new": (None, None, 2, "ORPHAN")}

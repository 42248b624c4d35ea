"""Landing, compaction and loading jobs on small hand-made runs."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from bizreg.plans import extract
from bizreg.schemas import API_PAGES_SCHEMA
from bizreg.session import new_work_dir
from bizreg.sources import landing
from bizreg.sources.landing import list_landed, read_batches

T0 = dt.datetime(2026, 11, 1, 1, 30, tzinfo=dt.timezone.utc)
LOADED_AT = dt.datetime(2026, 11, 21, tzinfo=dt.timezone.utc)

# Made-up records with awkward text: padding, quotes, commas, backslashes,
# line breaks, the word NULL and a missing field.
AWKWARD = [
    {"LG_ST_Code": "30", "State": "NEW STATE", "EnterpriseName": "  Alpha \"A\", Ltd  ", "Pincode": "403001.0",
     "RegistrationDate": "1/2/2026", "CommunicationAddress": "Line 1\r\nLine 2, back\\slash\\",
     "Activities": "[{\"NIC5DigitId\":\"01111\",\"Description\":\"Growing\"}]", "District": "NORTH"},
    {"LG_ST_Code": 30, "State": "NEW STATE", "EnterpriseName": "NULL", "District": "NORTH "},
    {"LG_ST_Code": "30", "State": "NEW STATE", "EnterpriseName": "Beta", "Extra": "ignored"},
]


def _pages(spark, records_by_offset, run="RUN3", state="NEW STATE", limit=2):
    rows, fid = [], 0
    total = sum(len(r) for r in records_by_offset.values())
    for offset, recs in records_by_offset.items():
        fid += 1
        rows.append((fid, run, state, offset, limit, 1, T0 + dt.timedelta(minutes=fid), 5, 0, 503, None))
        fid += 1
        body = json.dumps({"status": "ok", "count": len(recs), "total": total, "records": recs})
        rows.append((fid, run, state, offset, limit, 2, T0 + dt.timedelta(minutes=fid), 5, 0, 200, body))
    return spark.createDataFrame(rows, API_PAGES_SCHEMA)


def test_read_batches_null_rules(spark):
    root = new_work_dir(spark, "landing-test")
    manifest = extract.extract_run(spark, _pages(spark, {0: AWKWARD[:2]}), root)
    resolved = manifest.withColumn("persisted_at", F.lit(None).cast("timestamp"))
    raw = read_batches(resolved, list_landed(spark, root), LOADED_AT).orderBy("enterprise_name").collect()
    assert len(raw) == 2
    named = [r for r in raw if r["enterprise_name"] is not None][0]
    assert named["communication_address"] == "Line 1\r\nLine 2, back\\slash\\"
    assert named["lg_dt_code"] is None
    nulled = [r for r in raw if r["enterprise_name"] is None][0]
    assert nulled["district"] == "NORTH " and nulled["_batch_id"] == "RUN3_NEW STATE_0"


def test_long_manifests_do_not_shuffle_file_bytes(spark, monkeypatch):
    root = _landed_run(spark, [2, 2])
    monkeypatch.setattr(landing, "broadcast_if_small", lambda listed: listed.hint("merge"))
    rows = read_batches(extract.control(spark, root).read("batch_manifest"), list_landed(spark, root), LOADED_AT)
    assert rows.count() == 4
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    steps = rows._jdf.queryExecution().explainString(mode).split("\n\n")
    exchanges = [s for s in steps if ") Exchange" in s.strip().split("\n")[0]]
    assert exchanges and not any("content" in s for s in exchanges)


def _landed_run(spark, sizes):
    recs = {}
    offset = 0
    for n in sizes:
        recs[offset] = [{"LG_ST_Code": "1", "State": "GOA", "EnterpriseName": f"Firm {offset + i}"} for i in range(n)]
        offset += n
    root = new_work_dir(spark, "landing-test")
    attempts = _pages(spark, recs, state="GOA", limit=max(sizes))
    extract.extract_run(spark, attempts, root)
    return root


def test_landings_look_only_through_what_the_manifest_lacks(spark, monkeypatch):
    root, listed = new_work_dir(spark, "landing-test"), []
    monkeypatch.setattr(extract, "list_landed", lambda s, folders: listed.append(list(folders)) or list_landed(s, folders))
    attempts = _pages(spark, {0: AWKWARD[:2], 2: AWKWARD[2:]})

    def land(offsets):
        return extract.land_pages(spark, extract.judged(attempts.where(F.col("request_offset").isin(offsets))), root)

    extract.append_manifest(spark, root, land([0]))
    land([2])  # stops before its manifest append
    rows = land([2])
    assert [r["batch_id"] for r in rows.collect()] == ["RUN3_NEW STATE_2"]
    assert extract.append_manifest(spark, root, rows).count() == 2 and land([0, 2]).isEmpty()
    first, second, *again = listed
    assert len(first) == len(second) == 1 and first != second and all(folders == second for folders in again)

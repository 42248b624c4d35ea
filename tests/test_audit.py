"""Ingestion audit operators on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from bizreg.operators import  manifest, pages
from bizreg.schemas import API_PAGES_SCHEMA, LANDED_FILES_SCHEMA, MANIFEST_SCHEMA, \
    STATE_PROGRESS_SCHEMA

T0 = dt.datetime(2026, 11, 1, 1, 30, tzinfo=dt.timezone.utc)


def _body(records, total, status="ok"):
    return json.dumps({"status": status, "count": len(records), "total": total, "records": records})


def _attempt(fetch_id, offset, code=0, http=200, body=None, limit=3, state="GOA", minutes=0):
    return (fetch_id, "RUN", state, offset, limit, 1, T0 + dt.timedelta(minutes=minutes), 10, code, http, body)


def test_page_verdicts(spark):
    # Made-up responses, including deliberately truncated and malformed bodies.
    rec = {"EnterpriseName": "Alpha"}
    rows = [
        _attempt(1, 0, code=28), _attempt(2, 0, code=7), _attempt(3, 0, http=429), _attempt(4, 0, http=503),
        _attempt(5, 0, http=404), _attempt(6, 0, body=None), _attempt(7, 0, body='{"status": "ok", "records": ['),
        _attempt(8, 0, body=_body([rec], 10, status="error")), _attempt(9, 0, body=_body([rec, rec], 10)),
        _attempt(10, 0, body=_body([rec, rec], 2)), _attempt(11, 0, body=_body([rec, rec, rec], 10)),
        _attempt(12, 0, body='{"status": 1}'), _attempt(13, 0, body='{"status": "ok"}'),
    ]
    got = {r["fetch_id"]: (r["verdict"], r["retryable"], r["record_count"], r["total"])
           for r in pages.check_pages(spark.createDataFrame(rows, API_PAGES_SCHEMA)).collect()}
    assert got[1][:2] == ("TIMEOUT", True)
    assert got[2][:2] == ("CURL_REQUEST_FAILED", True)
    assert got[3][:2] == ("RATE_LIMITED", True)
    assert got[4][:2] == ("HTTP_5XX", True)
    assert got[5][:2] == ("HTTP_CLIENT_ERROR", False)
    assert got[6][:2] == ("INVALID_API_RESPONSE", True)
    assert got[7][:2] == ("INVALID_API_RESPONSE", True)
    assert got[8] == ("API_RESPONSE_ERROR", True, None, None)
    assert got[9] == ("SHORT_PAGE", True, 2, 10)
    assert got[10] == ("OK", False, 2, 2)
    assert got[11] == ("OK", False, 3, 10)
    assert got[12][0] == "API_RESPONSE_ERROR"
    assert got[13] == ("OK", False, 0, 0)


@pytest.mark.parametrize(("offset", "records", "verdict"), [(0, 7, "OK"), (0, 6, "SHORT_PAGE"), (14, 3, "OK"), (14, 2, "SHORT_PAGE"), (21, 0, "OK")])
def test_a_page_may_only_be_short_at_the_end(spark, offset, records, verdict):
    """Pages of 7 from a state of 17 records; all responses are made up."""
    body = json.dumps({"status": "ok", "total": 17, "records": [{}] * records})
    rows = spark.createDataFrame([_attempt(1, offset, body=body, limit=7)], API_PAGES_SCHEMA)
    assert pages.check_pages(rows).first()["verdict"] == verdict


def test_page_outcomes(spark):
    rec = {"EnterpriseName": "Alpha", "LG_ST_Code": 27, "Extra": "x"}
    rows = [
        _attempt(1, 0, http=503), _attempt(2, 0, body=_body([rec], 1), minutes=1),
        _attempt(3, 0, body=_body([rec], 1), minutes=60),
        _attempt(4, 3, http=429), _attempt(5, 3, http=503, minutes=1),
        _attempt(6, 6, http=404), _attempt(7, 6, http=503, minutes=1),
    ]
    checked = pages.check_pages(spark.createDataFrame(rows, API_PAGES_SCHEMA), keep_body=True)
    got = {r["request_offset"]: r for r in pages.page_fetch_outcomes(checked).collect()}
    assert (got[0]["outcome"], got[0]["accepted_fetch_id"], got[0]["attempts"]) == ("ACCEPTED", 2, 3)
    assert (got[3]["outcome"], got[3]["last_failure"]) == ("RETRY_EXHAUSTED", "HTTP_5XX")
    assert got[6]["outcome"] == "HTTP_CLIENT_ERROR"
    decoded = pages.decode_pages(checked).where(F.col("fetch_id") == 2).first()
    assert (decoded["lg_st_code"], decoded["enterprisename"], decoded["district"]) == ("27", "Alpha", "")


def _files(spark, entries):
    rows = [(p, T0, len(b), bytearray(b)) for p, b in entries]
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA)


def _manifest_row(batch_id, path, checksum, status="SUCCESS", offset=0, count=1, persisted=None, state="GOA"):
    return (batch_id, "RUN1", state, offset, count, path, checksum, status, persisted)


def test_artifact_reasons(spark):
    good = b"abc"
    sha = hashlib.sha256(good).hexdigest()
    base = "s3://bucket/registry/raw/run_id=RUN1/state=GOA/batches/"
    files = _files(spark, [(base + "good.csv", good), (base + "bad.csv", b"tampered"), (base + "empty.csv", b"")])
    rows = [
        _manifest_row("b1", base + "good.csv", sha), _manifest_row("b2", base + "bad.csv", sha),
        _manifest_row("b3", base + "empty.csv", sha), _manifest_row("b4", base + "absent.csv", sha),
        _manifest_row("b5", "file:///tmp/x.csv", sha), _manifest_row("b6", "s3://other/key.csv", sha),
        _manifest_row("b7", "s3://bucket", sha), _manifest_row("b8", base + "good.csv", None),
        _manifest_row("b9", None, sha),
    ]
    resolved = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    got = {r["batch_id"]: r["reason"] for r in manifest.validate_artifacts(resolved, files, "bucket").collect()}
    assert got == {"b1": None, "b2": "ChecksumMismatch", "b3": "S3ObjectEmpty", "b4": "S3ObjectNotFound",
                   "b5": "InvalidS3Uri", "b6": "UnexpectedS3Bucket", "b7": "MissingS3Object",
                   "b8": "MissingChecksum", "b9": "MissingBatchFile"}


def test_resolve_manifest(spark):
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    rows = [
        _manifest_row("b1", "f1", "c1", status="FAILED", persisted=t1),
        _manifest_row("b1", "f1", "c1", status="success", count=5, persisted=t1),
        _manifest_row("b1", "f1", "c1", count=7, persisted=t2),
        _manifest_row("b2", "f2", "c2", persisted=None),
    ]
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    got = {r["batch_id"]: (r["record_count"], r["status"]) for r in manifest.resolve_manifest(df, "RUN1").collect()}
    assert got == {"b1": (7, "SUCCESS"), "b2": (1, "SUCCESS")}
    conflict = df.unionByName(spark.createDataFrame([_manifest_row("b2", "f2", "other")], MANIFEST_SCHEMA))
    assert manifest.resolve_manifest(conflict, "RUN1").count() == 0
    assert manifest.manifest_problem(conflict, "RUN1") == "ConflictingRepeat"
    assert manifest.manifest_problem(df, "RUN9") == "NoCandidates"


def _progress(run, state, total, written, status="COMPLETED", reason=None, retries=0, http=None):
    return (run, state, total, written, written, status, reason, "API_FETCH" if reason else None, None, retries, http,
            T0 if reason else None, T0)


@pytest.mark.parametrize(("landed", "status", "reason"), [
    ((30, 12, 0), "PASSED", None), ((30, 15, 0), "PASSED_WITH_GROWTH", None), ((28, 12, 0), "FAILED", "RecordCountMismatch"),
    ((28, 14, 0), "PASSED", None)])
def test_a_run_is_judged_by_its_sums(spark, landed, status, reason):
    rows = [_progress("R7", state, total, n) for state, total, n in zip("XYZ", (30, 12, 0), landed, strict=True)]
    got = manifest.reconcile_run(spark.createDataFrame(rows, STATE_PROGRESS_SCHEMA)).first()
    assert (got["states"], got["status"], got["reason"]) == (3, status, reason)


def test_run_summary_lists_failures(spark):
    rows = [_progress("R", "A", 100, 100), _progress("R", "B", 50, 0, "FAILED", "RETRY_EXHAUSTED", 5, 503)]
    s = manifest.run_summary(spark.createDataFrame(rows, STATE_PROGRESS_SCHEMA)).first()
    assert (s["run_status"], s["failed_states"], s["completed_states"]) == ("FAILED", 1, 1)
    assert [(f["state"], f["failure_reason"], f["retry_count"], f["http_status"]) for f in s["failures"]] == \
        [("B", "RETRY_EXHAUSTED", 5, 503)]


LEDGER_CASES = [
    # ledger status, ledger matches, rows in RAW ("none", "reconciled", "partial"), expected action
    ("LOADED", False, "reconciled", "FAIL"),
    ("LOADED", True, "reconciled", "SKIP"),
    ("LOADED", True, "none", "FAIL"),
    ("LOADING", True, "none", "FAIL"),
    ("FAILED", True, "partial", "FAIL"),
    ("LOADING", True, "reconciled", "ADOPT"),
    ("FAILED", True, "reconciled", "ADOPT"),
    (None, True, "reconciled", "ADOPT"),
    ("FAILED", True, "none", "LOAD"),
    (None, True, "none", "LOAD"),
]

"""Queries without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import csv
import hashlib
import io
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bizreg.plans import ingest_jobs, serve_jobs


def _landed(data_dir):
    return pq.read_table(os.path.join(data_dir, "landed_files.parquet")).to_pylist()


def _records(content: bytes):
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    return [r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r]


def test_build_manifest_counts_and_hashes(spark, sf_small):
    expected = {}
    for f in _landed(sf_small):
        if "/batches/" in f["path"] and f["path"].endswith(".csv"):
            n = max(len(_records(f["content"])) - 1, 0) if f["content"] else 0
            expected[f["path"]] = (n, hashlib.sha256(f["content"]).hexdigest())
    got = {r["batch_file"]: (r["record_count"], r["checksum"]) for r in ingest_jobs.build_manifest(spark, sf_small).collect()}
    assert got == expected


def test_read_batches_matches_python_csv(spark, sf_small):
    resolved = {r["batch_file"]: r for r in ingest_jobs.resolve_manifest(spark, sf_small).collect()}
    expected = []
    for f in _landed(sf_small):
        if f["path"] in resolved and f["length"] > 0:
            recs = _records(f["content"])
            if all(len(r) == 9 for r in recs):
                for r in recs[1:]:
                    expected.append(tuple(None if v in ("", "NULL") else v for v in r) + (resolved[f["path"]]["batch_id"],))
    got = [tuple(r[:9]) + (r["_batch_id"],) for r in ingest_jobs.read_batches(spark, sf_small).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_summary_sketch_within_two_percent(spark, sf_small):
    exact = serve_jobs.summary_counts(spark, sf_small).first()
    approx = serve_jobs.summary_approx(spark, sf_small).first()
    for col in ("total_enterprises", "total_states", "total_districts", "total_industries"):
        assert abs(approx[col] - exact[col]) <= 0.02 * exact[col], col
    assert approx["total_industries"] == exact["total_industries"]

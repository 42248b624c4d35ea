"""The extraction monitor: stopped and restarted, with attempts in any order, it counts every attempt once."""

from __future__ import annotations

from collections import defaultdict

from bizreg.operators import pages
from bizreg.sources.tables import registry_table
from bizreg.streaming import monitor_extraction as monitor
from bizreg.warehouse import Warehouse


def test_counts_of_a_restarted_stream(spark, sf_small, tmp_path):
    attempts = registry_table(spark, sf_small, "api_pages")
    want = defaultdict(lambda: [0, 0, 0, 0, 0, False])
    verdicts = {r["fetch_id"]: r for r in pages.check_pages(attempts).collect()}
    for a in attempts.drop("body").collect():
        v, n = verdicts[a["fetch_id"]], want[a["run_id"], a["state"], a["requested_at"].replace(minute=0, second=0, microsecond=0)]
        n[0] += 1
        n[1] += v["verdict"] != "OK"
        n[2] += v["verdict"] == "RATE_LIMITED"
        n[3] += v["record_count"] if v["verdict"] == "OK" else 0
        n[4] = max(n[4], a["elapsed_ms"])
        n[5] |= v["verdict"] == "HTTP_CLIENT_ERROR" or (v["retryable"] and a["attempt"] == 5)

    wh, source = Warehouse(spark, str(tmp_path / "tables")), str(tmp_path / "attempts")
    for part in (1, 0):
        attempts.where(f"fetch_id % 2 = {part}").repartition(3).write.mode("append").parquet(source)
        monitor.monitor_extraction(spark, source, wh, str(tmp_path / "checkpoint"), max_files_per_trigger=2)
    monitor.monitor_extraction(spark, source, wh, str(tmp_path / "checkpoint"))
    got = {tuple(r)[:3]: list(r)[3:] for r in wh.read(monitor.TABLE).collect()}
    assert got == dict(want) and any(n[5] for n in got.values())

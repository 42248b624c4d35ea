"""Stored tables show whole writes only."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from bizreg.warehouse import HadoopPaths, Warehouse


def test_append_stopped_before_its_marker_stays_invisible(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "tables"), partitioning={"runs": ["run"]})
    rows = spark.createDataFrame([("007", 1), ("8", 2)], "run string, n int")
    wh.write("runs", rows)
    with monkeypatch.context() as patched:
        def stop(*_):
            raise IOError("stopped")
        patched.setattr(HadoopPaths, "write_text", stop)
        with pytest.raises(IOError):
            wh.append("runs", rows)
    assert sorted(map(tuple, wh.read("runs").collect())) == [("007", 1), ("8", 2)]
    wh.append("runs", rows.where("n = 2"))
    assert sorted(map(tuple, wh.read("runs").collect())) == [("007", 1), ("8", 2), ("8", 2)]


def test_tables_without_rows_keep_their_schema(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "tables"), partitioning={"runs": ["run"]})
    empty = spark.createDataFrame([], "run string, n int")
    wh.write("runs", empty)
    assert wh.read("runs").schema == empty.schema and wh.read("runs").isEmpty()
    wh.append("runs", spark.createDataFrame([("1", 5)], "run string, n int"))
    wh.append("runs", empty)
    assert [tuple(r) for r in wh.read("runs").collect()] == [("1", 5)]


def test_missing_part_is_an_error(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    version = wh.write("t", spark.range(2))
    part = next(p for p in (tmp_path / "t" / version.rsplit("/", 1)[1]).iterdir() if p.name.startswith("part="))
    part.rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException):
        wh.read("t").count()


def test_replaced_partitions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), {"t": ["run"]})
    wh.write("t", spark.createDataFrame([(1, "r 1"), (2, "r 2")], "n long, run string"))
    wh.append("t", spark.createDataFrame([(3, "r 1"), (4, "3")], "n long, run string"))
    before = wh.read("t")
    wh.replace_partitions("t", wh.read("t").where("run = 'r 1'").selectExpr("n * 10 as n", "run"), ["r 1"])
    assert sorted(map(tuple, wh.read("t").collect())) == [(2, "r 2"), (4, "3"), (10, "r 1"), (30, "r 1")]
    wh.replace_partitions("t", spark.createDataFrame([(5, "3")], "n long, run string"), ["3", "r 1"])
    assert sorted(map(tuple, wh.read("t").collect())) == [(2, "r 2"), (5, "3")]
    assert before.count() == 4  # a running reader is not disturbed


def test_hashed_keys_take_half_their_digits_on_disk(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "tables"))
    version = wh.write("keys", spark.range(50_000).selectExpr("md5(cast(id as string)) as enterprise_key").coalesce(1))
    (file,) = [f for f in HadoopPaths(spark).list_files(version) if f.endswith(".parquet")]
    assert spark.read.format("binaryFile").load(file).first()["length"] < 20 * 50_000

"""Column functions on small hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bizreg.functions import (
    day_month_year_date, integer_code, md5_key, name_rejection, next_refresh_date,
    refresh_display, six_digit_pincode, usable_name,
    parsed_json,
)


def _one(spark, ddl, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_integer_codes(spark):
    got = _one(spark, "c string", [("27",), ("27.0",), (" 27 ",), ("27.5",), ("",), (None,), ("NA",), ("\t27",)],
               integer_code(F.col("c")))
    assert got == [27, 27, 27, None, None, None, None, None]


def test_pincodes(spark):
    got = _one(spark, "p string", [("744105.0",), ("1234",), ("1234567",), ("NA",), (" 403001 ",)],
               six_digit_pincode(F.col("p")))
    assert got == ["744105", "001234", "123456", None, "403001"]


def test_dates(spark):
    got = _one(spark, "d string", [("01/02/2026",), ("1/2/2026",), ("31/02/2026",), ("2026-02-01",), (" 1/2/2026 ",)],
               day_month_year_date(F.col("d")))
    assert got == [dt.date(2026, 2, 1), dt.date(2026, 2, 1), None, None, dt.date(2026, 2, 1)]


def test_hashed_keys(spark):
    row = spark.range(1).select(
        md5_key(F.lit("Alpha"), F.lit(1), F.lit(2), F.lit("2026-01-01").cast("date")).alias("e"),
        md5_key(F.lit(1), F.lit(2), F.lit("403001")).alias("g"),
        md5_key(F.lit("01111")).alias("n"),
        md5_key(F.lit("A"), F.lit(None).cast("int"), F.lit(2)).alias("with_null")).first()
    assert row["e"] == "6085b814cad98071df8ccc1682ddfc27"
    assert row["g"] == "8b9a8928bff336cd7b26d91e4f530880"
    assert row["n"] == "8e88848cecf2dfe586dab1e65a48850f"
    assert row["with_null"] == spark.range(1).select(F.md5(F.lit("A||2"))).first()[0]


def test_name_rules(spark):
    names = [(None,), ("",), (".",), ("123",), ("उद्यम",), ("A1",), ("उद्यम A",), ("TWO\nLINES",)]
    kept = _one(spark, "n string", names, usable_name(F.col("n")))
    assert kept == [False, False, False, False, False, True, True, False]
    reasons = _one(spark, "n string", names, name_rejection(F.col("n")))
    assert reasons == ["NULL_NAME", "BLANK_NAME", "NO_LATIN_LETTER", "NO_LATIN_LETTER", "NO_LATIN_LETTER", None,
                       None, "MULTILINE_NAME"]


def test_refresh_schedule(spark):
    days = [(dt.date(2026, 9, 14),), (dt.date(2026, 9, 15),), (dt.date(2026, 12, 20),), (dt.date(2026, 11, 20),)]
    got = _one(spark, "d date", days, refresh_display(next_refresh_date(F.col("d"))))
    assert got == ["15-Sep-2026", "01-Oct-2026", "01-Jan-2027", "01-Dec-2026"]
    assert _one(spark, "d date", [(dt.date(2026, 11, 20),)], refresh_display(F.col("d"))) == ["20-Nov-2026"]


def test_casts_refuse_trailing_text(spark):
    assert _one(spark, "c string", [("27\n",), ("27",)], integer_code(F.col("c"))) == [None, 27]
    assert _one(spark, "p string", [("403001d",), ("403001f",), ("403001",)], six_digit_pincode(F.col("p"))) == [
        None, None, "403001"]


def test_json_must_be_one_whole_value(spark):
    texts = ["[1]", "[1] x", "[1]] x", "[1], [2]", "{}", "5", "", None]
    got = _one(spark, "t string", [(t,) for t in texts], F.to_json(parsed_json(F.col("t"))))
    assert got == ["[1]", None, None, None, "{}", "5", None, None]

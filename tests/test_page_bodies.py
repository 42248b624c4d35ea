"""API responses that are valid JSON but not usable pages, and texts that must survive decoding and parsing."""

from __future__ import annotations

from bizreg.operators.pages import check_pages, decode_pages

SCHEMA = ("fetch_id long, run_id string, state string, request_offset long, request_limit long, attempt int, "
          "requested_at timestamp, elapsed_ms long, transport_code int, http_status int, body string")


def _pages(spark, bodies):
    return spark.createDataFrame([(i, "r", "s", 0, 100, 1, None, 5, 0, 200, b) for i, b in enumerate(bodies)], SCHEMA)


def test_bodies_without_an_ok_status_are_refused(spark):
    bodies = ['{"records":[],"total":0}', "null", "[]", "5", '{"status":"ok","records":[],"total":0} x',
              '{"status":"ok","records":[],"total":0}']
    got = {r["fetch_id"]: r["verdict"] for r in check_pages(_pages(spark, bodies)).collect()}
    assert [got[i] for i in range(6)] == ["API_RESPONSE_ERROR"] * 4 + ["INVALID_API_RESPONSE", "OK"]


def test_numbers_keep_their_text(spark):
    body = '{"status":"ok","total":1,"records":[{"Pincode":744105.0,"LG_ST_Code":27.50,"LG_DT_Code":1e5,"State":"A\\"b"}]}'
    row = decode_pages(check_pages(_pages(spark, [body]), keep_body=True)).first()
    assert (row["pincode"], row["lg_st_code"], row["lg_dt_code"], row["state_field"]) == ("744105.0", "27.50", "1e5", 'A"b')
    assert row["district"] == ""

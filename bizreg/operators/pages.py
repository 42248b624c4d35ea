"""Recorded API attempts: verdicts, page outcomes and decoded records.

An attempt's body is parsed once into a VARIANT; its verdict depends only
on that attempt (transport, HTTP status, JSON shape and its own reported
total). Outcomes group attempts by page (run, state, offset), a group that
is bounded by the retry limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizreg.functions.typing import parsed_json
from bizreg.schemas import SOURCE_FIELDS

RETRYABLE = ["TIMEOUT", "CURL_REQUEST_FAILED", "RATE_LIMITED", "HTTP_5XX", "INVALID_API_RESPONSE",
             "API_RESPONSE_ERROR", "SHORT_PAGE"]
USABLE = ["OK", "SHORT_PAGE"]
TIMEOUT_CODE = 28
SERVER_ERRORS = [500, 502, 503, 504]


def _status_is_ok(body: Column) -> Column:
    status = F.try_variant_get(body, "$.status", "variant")
    is_ok = (F.schema_of_variant(status) == "STRING") & (F.try_variant_get(body, "$.status", "string") == "ok")
    return F.coalesce(is_ok, F.lit(False))  # a missing status, or a body that is no object


def judged_attempts(pages: DataFrame) -> DataFrame:
    """``pages`` with the parsed body and every attempt's verdict, retryability, record count and total.

    ``record_count`` is the length of the body's ``records`` array (not its
    ``count`` field) and ``total`` the body's total; both are set only for a
    parsed body with status "ok".
    """
    parsed = pages.withColumn("parsed", parsed_json(F.col("body")))
    ok_body = parsed.parsed.isNotNull() & _status_is_ok(F.col("parsed"))
    records = F.try_variant_get("parsed", "$.records", "array<variant>")
    size = F.when(records.isNull(), F.lit(0)).otherwise(F.size(records))
    record_count = F.when(ok_body, size).cast("bigint")
    total = F.when(ok_body, F.coalesce(F.try_variant_get("parsed", "$.total", "bigint"), F.lit(0))).cast("bigint")
    with_counts = parsed.withColumn("record_count", record_count).withColumn("total", total)
    rc, tot = F.col("record_count"), F.col("total")
    status = F.col("http_status")
    verdict = (F.when(F.col("transport_code") == TIMEOUT_CODE, "TIMEOUT")
               .when(F.col("transport_code") != 0, "CURL_REQUEST_FAILED")
               .when(status == 429, "RATE_LIMITED")
               .when(status.isin(SERVER_ERRORS), "HTTP_5XX")
               .when(status >= 400, "HTTP_CLIENT_ERROR")
               .when(F.col("parsed").isNull(), "INVALID_API_RESPONSE")
               .when(~_status_is_ok(F.col("parsed")), "API_RESPONSE_ERROR")
               .when((rc < F.col("request_limit")) & (F.col("request_offset") + rc < tot), "SHORT_PAGE")
               .otherwise("OK"))
    return with_counts.withColumn("verdict", verdict).withColumn("retryable", F.col("verdict").isin(RETRYABLE))


def check_pages(pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Verdict, retryability, record count and total of every attempt.

    With ``keep_body`` the attempt's own columns stay, and the body's records
    are kept as ``decoded``: their source fields, all text, with numbers as
    they were sent.
    """
    out = judged_attempts(pages)
    cols = ["fetch_id", "verdict", "retryable", "record_count", "total"]
    if keep_body:
        extra = [c for c in pages.columns if c not in cols and c != "body"]
        fields = ", ".join(f"`{f}`: string" for f in SOURCE_FIELDS)
        # Numbers are quoted first, so that they keep the text they were sent with.
        quoted = F.regexp_replace("body", rf'("(?:{"|".join(SOURCE_FIELDS)})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
        records = F.from_json(quoted, f"records array<struct<{fields}>>")["records"]
        # One element that is no object would cost the others; then each is read by itself.
        single = F.transform(F.from_json(quoted, "records array<string>")["records"],
                             lambda r: F.from_json(r, f"struct<{fields}>"))
        return out.select(*cols, *extra, F.coalesce(records, single).alias("decoded"))
    return out.select(*cols)


def page_fetch_outcomes(checked: DataFrame) -> DataFrame:
    """One outcome per requested page from its attempts.

    ``checked`` is ``check_pages(..., keep_body=True)``. The accepted
    attempt is the earliest OK one (by requested_at, then fetch_id); later
    good responses change nothing.
    """
    ok = F.col("verdict") == "OK"
    order = F.struct("requested_at", "fetch_id")
    grouped = checked.groupBy("run_id", "state", "request_offset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(ok, F.struct("requested_at", "fetch_id", "record_count", "total"))).alias("acc"),
        F.max(F.when(F.col("verdict") == "HTTP_CLIENT_ERROR", F.lit(1))).alias("client_error"),
        F.max(F.when(~ok, F.struct(order.alias("o"), F.col("verdict")))).alias("last_bad"))
    outcome = (F.when(F.col("acc").isNotNull(), "ACCEPTED")
               .when(F.col("client_error") == 1, "HTTP_CLIENT_ERROR")
               .otherwise("RETRY_EXHAUSTED"))
    return grouped.select("run_id", "state", "request_offset", "attempts",
                          F.col("acc.fetch_id").alias("accepted_fetch_id"), outcome.alias("outcome"),
                          F.col("acc.record_count").alias("record_count"), F.col("acc.total").alias("total"),
                          F.col("last_bad.verdict").alias("last_failure"))


def decode_pages(checked: DataFrame, verdicts: list[str] | None = None) -> DataFrame:
    """Records of usable attempts as rows of the nine source fields.

    ``checked`` is ``check_pages(..., keep_body=True)``; by default attempts
    with verdict OK or SHORT_PAGE are decoded.
    """
    use = checked.where(F.col("verdict").isin(verdicts or USABLE))
    exploded = use.select("fetch_id", "run_id", "state", "request_offset", "requested_at",
                          F.coalesce("total", F.lit(0)).alias("total"),
                          F.posexplode("decoded").alias("position", "element"))
    names = [f.lower() if f != "State" else "state_field" for f in SOURCE_FIELDS]
    return exploded.select("fetch_id", "run_id", "state", "request_offset", "requested_at", "total",
                           F.col("position").cast("int").alias("position"),
                           *[F.coalesce(F.col("element")[f], F.lit("")).alias(n) for f, n in zip(SOURCE_FIELDS, names)])


def accepted_records(checked: DataFrame) -> DataFrame:
    """Records of each page's accepted attempt, with the page's batch identity."""
    outcomes = page_fetch_outcomes(checked).where(F.col("outcome") == "ACCEPTED")
    accepted = checked.join(outcomes.select(F.col("accepted_fetch_id").alias("fetch_id")), "fetch_id", "left_semi")
    return decode_pages(accepted, ["OK"])


def state_progress(checked: DataFrame, updated_at=None) -> DataFrame:
    """Per (run, state): expected total, rows landed, next offset and status.

    The expected total is fixed by the state's first page (offset 0). A
    state fails when one of its pages ended without an accepted attempt.
    """
    outcomes = page_fetch_outcomes(checked)
    attempts = checked.groupBy("run_id", "state").agg(
        F.max("requested_at").alias("last_request"),
        F.max(F.when(F.col("verdict") != "OK", F.struct("requested_at", "fetch_id"))).alias("last_fail_key"))
    failed_page = F.col("outcome") != "ACCEPTED"
    per_state = outcomes.groupBy("run_id", "state").agg(
        F.max(F.when(F.col("request_offset") == 0, F.col("total"))).alias("total_records"),
        F.coalesce(F.sum(F.when(~failed_page, F.col("record_count"))), F.lit(0)).cast("bigint").alias("records_written"),
        F.max(F.when(~failed_page, F.col("request_offset") + F.col("record_count"))).alias("next_offset"),
        F.min(F.when(failed_page, F.struct("request_offset", "outcome", "last_failure", "attempts"))).alias("first_fail"))
    failed = F.col("first_fail").isNotNull()
    http = (checked.join(attempts.select("run_id", "state", F.col("last_fail_key.fetch_id").alias("fetch_id")),
                         "fetch_id", "left_semi")
            .select("run_id", "state", "http_status"))
    stamp = F.col("last_request") if updated_at is None else F.lit(updated_at).cast("timestamp")
    return (per_state.join(attempts, ["run_id", "state"], "left").join(http, ["run_id", "state"], "left")
            .select("run_id", "state", "total_records", "records_written",
                    F.coalesce("next_offset", F.lit(0)).cast("bigint").alias("last_completed_offset"),
                    F.when(failed, "FAILED").otherwise("COMPLETED").alias("status"),
                    F.when(failed, F.col("first_fail.outcome")).alias("failure_reason"),
                    F.when(failed, F.lit("API_FETCH")).alias("failure_stage"),
                    F.when(failed, F.col("first_fail.last_failure")).alias("failure_detail"),
                    F.when(failed, F.col("first_fail.attempts").cast("int")).otherwise(F.lit(0)).alias("retry_count"),
                    F.when(failed, F.col("http_status")).cast("int").alias("http_status"),
                    F.when(failed, F.col("last_request")).alias("failed_at"),
                    stamp.alias("updated_at")))

"""Posting payloads: one request per file from inside the tasks, retries on transient
failures, and the final reply kept per file.  The service is a made-up in-process
stand-in passed as the transport; no network is used."""

from __future__ import annotations

import json

from curatio.plans.loads import upload_payloads
from curatio.sources.upload_service import idempotency_key, post_payloads


def test_each_file_posted_with_retries(spark, data_root):
    uploads = spark.read.parquet(f"{data_root}/sf0.001/analysis_uploads.parquet")
    payloads = upload_payloads(uploads)
    attempts: dict[str, int] = {}

    def flaky_service(url, body, headers):
        # Made-up service for the test: the first attempt for each file fails with 503.
        key = headers["Idempotency-Key"]
        attempts[key] = attempts.get(key, 0) + 1
        if attempts[key] == 1:
            return 503, "busy"
        doc = json.loads(body.decode("utf-8"))
        return 201, json.dumps({"url": url, "rows": len(doc["tool_name"])})

    replies = post_payloads(payloads, "https://upload.example.org/api", send=flaky_service, backoff_s=0).collect()
    files = {r["source_file"]: r["n_rows"] for r in payloads.select("source_file", "n_rows").collect()}
    assert {r["source_file"] for r in replies} == set(files)
    for r in replies:
        assert (r["status"], r["attempts"]) == (201, 2)
        assert json.loads(r["reply"]) == {"url": "https://upload.example.org/api", "rows": files[r["source_file"]]}


def test_permanent_errors_are_kept_not_retried(spark):
    payloads = spark.createDataFrame(
        [("a.tsv", 1, '{"x":{"0":"1"}}'), ("b.tsv", 1, '{"x":{"0":"2"}}')],
        "source_file string, n_rows long, payload string",
    )

    def service(url, body, headers):
        # Made-up service for the test: rejects one file, never answers for the other.
        return (400, "bad payload") if b'"1"' in body else (0, "ConnectionRefusedError")

    got = {r["source_file"]: (r["status"], r["attempts"], r["reply"])
           for r in post_payloads(payloads, "https://upload.example.org/api", send=service,
                                  max_attempts=3, backoff_s=0).collect()}
    assert got == {"a.tsv": (400, 1, "bad payload"), "b.tsv": (0, 3, "ConnectionRefusedError")}
    assert idempotency_key("a.tsv") != idempotency_key("b.tsv")

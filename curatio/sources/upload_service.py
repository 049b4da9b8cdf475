"""Posting upload payloads to the catalog's upload service.

Each row of :func:`curatio.plans.loads.upload_payloads` is sent as one HTTP POST from
inside the tasks (``mapInPandas``), so requests spread over executors and the driver
never holds the payloads.  Every request carries an ``Idempotency-Key`` derived from the
file name: when a lost executor's task is retried, the service sees the same key again
and can answer with its first reply instead of loading the file twice.  Transient
failures (connection errors, 429 and 5xx) are retried with exponential back-off; the
final status and reply text are kept per file, never raised, so one bad file does not
fail the batch.
"""

from __future__ import annotations

import hashlib
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_SCHEMA = "source_file string, n_rows long, status int, attempts int, reply string"

Sender = Callable[[str, bytes, dict], tuple[int, str]]
"""(url, body, headers) -> (HTTP status, reply text); status 0 means no answer."""


def http_post(url: str, body: bytes, headers: dict, timeout_s: float = 30.0) -> tuple[int, str]:
    request = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, OSError) as err:
        return 0, f"{type(err).__name__}: {err}"


def _retryable(status: int) -> bool:
    return status == 0 or status == 429 or status >= 500


def idempotency_key(source_file: str) -> str:
    return hashlib.sha256(source_file.encode("utf-8")).hexdigest()


def post_payloads(
    payloads: DataFrame,
    endpoint: str,
    send: Sender | None = None,
    max_attempts: int = 4,
    backoff_s: float = 0.5,
) -> DataFrame:
    """``(source_file, n_rows, status, attempts, reply)``: the service's answer per file.

    ``send`` replaces the HTTP transport (for a different client or a test double).
    """
    transport = send or http_post

    def post_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for source_file, n_rows, payload in zip(batch["source_file"], batch["n_rows"], batch["payload"]):
                headers = {
                    "Content-Type": "application/json; charset=utf-8",
                    "Idempotency-Key": idempotency_key(source_file),
                }
                body = payload.encode("utf-8")
                attempt, status, reply = 0, 0, ""
                while attempt < max_attempts:
                    attempt += 1
                    status, reply = transport(endpoint, body, headers)
                    if not _retryable(status):
                        break
                    if attempt < max_attempts:
                        time.sleep(backoff_s * 2 ** (attempt - 1))
                out.append((source_file, int(n_rows), int(status), attempt, reply))
            yield pd.DataFrame(out, columns=["source_file", "n_rows", "status", "attempts", "reply"])

    return payloads.select("source_file", "n_rows", "payload").mapInPandas(post_batch, REPLY_SCHEMA)

"""Sources of board responses: the live HTTP API, or a log of recorded attempts."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.operators.polling import DEADLINE_MS, REQUEST_KEY
from trackside.schemas import POLL_RESPONSE
from trackside.sources.batch_log import BatchLog

Transport = Callable[[str, float], tuple[int, bytes]]
"""Takes a URL and a deadline in seconds; returns the status and the body, or raises."""

_CHUNK_BYTES = 64 << 10
# Each run gets its own response ID range; there are enough for 250 years of polling every minute.
_IDS_PER_RUN = 1 << 36
# Size of the ID range that monotonically_increasing_id() reserves for each task.
_IDS_PER_TASK = 1 << 33


class Api(Protocol):
    """A source of API responses."""

    def attempts(self, requests: DataFrame) -> DataFrame:
        """Return attempts for ``requests`` as ``POLL_RESPONSE`` rows, reusable across actions."""


@dataclass(frozen=True)
class RecordedApi:
    """Replays logged attempts to reprocess past runs without calling the API again."""

    responses: DataFrame

    def attempts(self, requests: DataFrame) -> DataFrame:
        """Return the full log. Attempts that match none of ``requests`` are ignored downstream."""
        return self.responses


def attempt_log(spark: SparkSession, path: str) -> BatchLog:
    """Open the attempt log written by ``HttpApi``, which has one batch per run."""
    return BatchLog(spark, path, POLL_RESPONSE)


def http_get(url: str, deadline_s: float) -> tuple[int, bytes]:
    """Send a GET request (the default transport). The deadline includes reading the full body."""
    # Socket timeouts reset on every read, so enforcing an overall deadline needs a second thread.
    pool = ThreadPoolExecutor(1)
    try:
        return pool.submit(_download, url, deadline_s).result(deadline_s)
    finally:
        pool.shutdown(wait=False)


def _download(url: str, deadline_s: float) -> tuple[int, bytes]:
    expires_at = time.monotonic() + deadline_s
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        response = urllib.request.urlopen(request, timeout=deadline_s)
    except urllib.error.HTTPError as http_error:
        with http_error:
            return http_error.code, b""
    with response:
        chunks = []
        while chunk := response.read1(_CHUNK_BYTES):
            if time.monotonic() > expires_at:
                raise TimeoutError(url)
            chunks.append(chunk)
        return response.status, b"".join(chunks)


def _format_error(error: Exception) -> str:
    timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
    return "timeout" if timed_out else f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class HttpApi:
    """Calls the live API from executors, with at most ``tasks * connections`` concurrent requests.

    Every attempt is persisted to ``log_path`` before it is read, because Spark would otherwise
    resend the requests for each action. The polling reports are built from that log.
    """

    base_url: str
    log_path: str
    tasks: int = 2
    connections: int = 1
    retries: int = 0
    transport: Transport = http_get

    def attempts(self, requests: DataFrame) -> DataFrame:
        """Send the requests. Failures are recorded per row and do not abort other requests."""
        log = attempt_log(requests.sparkSession, self.log_path)
        batch_number = log.latest() + 1
        id_in_task = monotonically_increasing_id() % _IDS_PER_TASK
        id_in_run = id_in_task * self.tasks + spark_partition_id()
        responses_df = (
            requests.repartition(self.tasks, *REQUEST_KEY)
            .mapInArrow(self._fetch_batches, POLL_RESPONSE)
            .withColumn("response_id", batch_number * _IDS_PER_RUN + id_in_run)
        )
        return log.read(log.write(responses_df, batch_number))

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(POLL_RESPONSE)
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                results = pool.map(self._fetch, batch.to_pylist())
                yield pa.RecordBatch.from_pylist(
                    [row for rows in results for row in rows], schema
                )

    def _fetch(self, request: dict) -> list[dict]:
        """Send a request, retrying on transport errors and 5xx responses. Return all attempts."""
        attempts = []
        for _ in range(self.retries + 1):
            attempts.append(self._attempt(request))
            if attempts[-1].get("status", 500) < 500:
                break
        return attempts

    def _attempt(self, request: dict) -> dict:
        row = {**request, "requested_at": datetime.now(timezone.utc)}
        start_time = time.monotonic()
        try:
            row["status"], body = self.transport(
                self.base_url + request["url"], DEADLINE_MS / 1000
            )
            # Invalid UTF-8 is not a transport error. The body stays null and counts as malformed.
            with suppress(UnicodeDecodeError):
                row["body"] = body.decode()
        except (OSError, HTTPException, ValueError) as error:
            row["error"] = _format_error(error)
        row["elapsed_ms"] = int((time.monotonic() - start_time) * 1000)
        return row

"""HTTP downloads as a Spark stage."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException, InvalidURL
from socket import gaierror
from ssl import SSLError
from typing import NamedTuple
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilemill.runtime import map_batches

# HTTP status codes for transient errors that should be retried.
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

# Failure codes for requests without a usable response.
BAD_SCHEME = "bad_scheme"
TOO_LARGE = "too_large"
_FAILURE_BY_EXCEPTION = {
    TimeoutError: "timeout",
    gaierror: "unknown_host",
    ConnectionRefusedError: "refused",
    SSLError: "tls",
}

_FETCH_RESULT_SCHEMA = "requested_at timestamp, http_status int, elapsed_ms int, payload binary, failure string, failure_text string"
_MAX_BUFFERED_RESULTS = 256


class ResponseTooLarge(Exception):
    """The response body exceeds the client's size limit."""


class FetchResult(NamedTuple):
    """The result of fetching one URL. `requested_at` is in epoch microseconds.

    If there is no usable response, `failure` is one of `bad_scheme`, `bad_url`, `too_large`, `timeout`,
    `unknown_host`, `refused`, `tls` or `connection`.
    """

    requested_at: int
    http_status: int | None = None
    elapsed_ms: int | None = None
    payload: bytes | None = None
    failure: str | None = None
    failure_text: str | None = None


def send_get(
    url: str, timeout: float, max_bytes: int | None
) -> tuple[int | None, bytes]:
    """Send one GET request and return its status and body. HTTP error statuses do not raise."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        first_chunk = response.read(max_bytes + 1) if max_bytes else b""
        if max_bytes and len(first_chunk) > max_bytes:
            raise ResponseTooLarge(f"the answer has more than {max_bytes} bytes")
        # Only an unbounded read raises on a truncated response.
        return response.status, first_chunk + response.read()


@dataclass(frozen=True)
class HttpClient:
    """The HTTP client used by each task. URLs come from input data, so only the listed schemes are allowed.

    Response size is unlimited by default. Set `max_bytes` to guard against untrusted hosts.
    """

    timeout_seconds: float = 10.0
    retries: int = 2
    backoff_seconds: float = 0.25
    threads: int = 16
    schemes: tuple[str, ...] = ("http", "https")
    max_bytes: int | None = None
    send: Callable[[str, float, int | None], tuple[int | None, bytes]] = send_get

    def get(self, url: str | None) -> FetchResult:
        """Fetch a URL, retrying with exponential backoff. Return the last response, or the last failure if none."""
        result = FetchResult(
            time.time_ns() // 1000,
            failure=BAD_SCHEME,
            failure_text=f"only {self.schemes} are followed",
        )
        if url is None or url.partition(":")[0].lower() not in self.schemes:
            return result
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            latest = self._attempt(url)
            result = latest if result.failure or not latest.failure else result
            if (
                latest.failure in (None, "bad_url", TOO_LARGE)
                and latest.http_status not in RETRY_STATUSES
            ):
                break
        return result

    def _attempt(self, url: str) -> FetchResult:
        requested_at = time.time_ns() // 1000
        start_time = time.monotonic()
        try:
            status, payload = self.send(url, self.timeout_seconds, self.max_bytes)
        except (
            OSError,
            HTTPException,
            ValueError,
            OverflowError,
            ResponseTooLarge,
        ) as error:
            cause = error.reason if isinstance(error, URLError) else error
            return FetchResult(
                requested_at,
                failure=_classify_failure(cause),
                failure_text=ascii(cause),
            )
        return FetchResult(
            requested_at, status, int((time.monotonic() - start_time) * 1000), payload
        )


def _classify_failure(cause: object) -> str:
    codes = {
        **_FAILURE_BY_EXCEPTION,
        ResponseTooLarge: TOO_LARGE,
        (ValueError, OverflowError, InvalidURL): "bad_url",
    }
    return next(
        (code for exc_type, code in codes.items() if isinstance(cause, exc_type)),
        "connection",
    )


def download(
    requests_df: DataFrame, client: HttpClient, deadline: float | None = None
) -> DataFrame:
    """Fetch each row's `url` and append the `FetchResult` fields as columns.

    If there is a `due` column, each request waits until that time. Requests that would start at or after
    `deadline` are skipped and their rows dropped. Both are in epoch seconds. Spark repeats the downloads
    whenever it recomputes the result, so materialize it before reuse.
    """
    result_schema = StructType.fromDDL(_FETCH_RESULT_SCHEMA)
    result_fields = to_arrow_schema(result_schema)
    is_scheduled = "due" in requests_df.columns

    def fetch_when_due(url: str | None, due_time: float) -> FetchResult | None:
        if deadline is not None and max(due_time, time.time()) >= deadline:
            return None
        time.sleep(max(0.0, due_time - time.time()))
        return client.get(url)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _MAX_BUFFERED_RESULTS)
            for batch in batches
            for offset in range(0, len(batch), _MAX_BUFFERED_RESULTS)
        )
        with ThreadPoolExecutor(client.threads) as pool:
            for chunk in chunks:
                due_times = (
                    chunk["due"].to_pylist() if is_scheduled else [0.0] * len(chunk)
                )
                results = list(
                    pool.map(fetch_when_due, chunk["url"].to_pylist(), due_times)
                )
                output_batch = chunk.filter(
                    pa.array([result is not None for result in results])
                )
                for field in result_fields:
                    values = [
                        getattr(result, field.name)
                        for result in results
                        if result is not None
                    ]
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    return map_batches(
        requests_df,
        fetch_batches,
        StructType(requests_df.schema.fields + result_schema.fields),
    )

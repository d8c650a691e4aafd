"""HTTP requests that run on the executors, with timeouts and bounded retries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

OK = 200
TOO_MANY_REQUESTS = 429
RETRYABLE_STATUSES = (TOO_MANY_REQUESTS, *range(500, 600))
MAX_ATTEMPTS = 3

_RESPONSE_SCHEMA = "requested_at TIMESTAMP, tries INT, status INT, body STRING"
_RESPONSE_ARROW_TYPES = (pa.timestamp("us", "UTC"), pa.int32(), pa.int32(), pa.string())
_REQUESTS_PER_BATCH = 256
_REDACTED_KEY = "***"
_READ_BYTES = 1 << 16


class Answer(NamedTuple):
    requested_at: datetime
    tries: int
    status: int | None
    body: str | None


def add_query_parameter(url: str, name: str, value: str | None) -> str:
    """Append a URL-encoded query parameter to `url`, or return it unchanged if `value` is None."""
    if value is None:
        return url
    parts = urlsplit(url)
    query = "&".join(filter(None, [parts.query, urlencode({name: value})]))
    return parts._replace(query=query).geturl()


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, even for HTTP errors. Raise if no response is received."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("Only http and https addresses are fetched.")
    deadline = time.monotonic() + timeout_seconds
    try:
        response = request.urlopen(url, timeout=timeout_seconds)
    except HTTPError as error_response:
        response = error_response
    body = bytearray()
    with response:
        # The socket timeout resets on every packet, so a slow response also needs an overall deadline.
        while chunk := response.read1(_READ_BYTES):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError
    return response.status, body.decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpApi:
    """Live quote API client. Runs up to `tasks` (default: one per core) times `threads` concurrent requests."""

    key_parameter: str = "apikey"
    timeout_seconds: float = 10.0
    max_tries: int = MAX_ATTEMPTS
    backoff_seconds: float = 1.0
    tasks: int | None = None
    threads: int = 8
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __post_init__(self) -> None:
        if self.max_tries < 1:
            raise ValueError("max_tries must be at least 1.")

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Request each row's `url` using its `api_key`, and replace the `api_key` column with the `Answer` fields.

        Every evaluation of the result calls the API again, so materialize it before reuse.
        """
        schema = StructType(
            requests.drop("api_key").schema.fields
            + StructType.fromDDL(_RESPONSE_SCHEMA).fields
        )
        num_partitions = (
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        return requests.repartition(num_partitions).mapInArrow(
            self._answer_batches, schema
        )

    def call(self, url: str, api_key: str | None) -> Answer:
        """Send a request, retrying on timeouts, throttling and server errors. A null status means no response."""
        for attempt in range(1, self.max_tries + 1):
            requested_at = datetime.now(UTC)
            try:
                status, body = self.get(
                    add_query_parameter(url, self.key_parameter, api_key),
                    self.timeout_seconds,
                )
            except (OSError, HTTPException, ValueError):
                # Discard the error message, since it may contain the URL and leak the API key.
                status, body = None, None
            if attempt == self.max_tries or not (
                status is None or status in RETRYABLE_STATUSES
            ):
                break
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        if status != OK and body and api_key:
            # Redact the API key, since error pages often echo the request URL.
            body = body.replace(quote_plus(api_key), _REDACTED_KEY).replace(
                api_key, _REDACTED_KEY
            )
        return Answer(requested_at, attempt, status, body)

    def _answer_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), _REQUESTS_PER_BATCH):
                    requests = batch.slice(start, _REQUESTS_PER_BATCH)
                    responses = pool.map(
                        self.call,
                        requests["url"].to_pylist(),
                        requests["api_key"].to_pylist(),
                    )
                    output_batch = requests.drop_columns("api_key")
                    for name, arrow_type, values in zip(
                        Answer._fields, _RESPONSE_ARROW_TYPES, zip(*responses)
                    ):
                        output_batch = output_batch.append_column(
                            name, pa.array(values, arrow_type)
                        )
                    yield output_batch
